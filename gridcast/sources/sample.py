"""Synthetic championship data, generated deterministically and in parallel by hashing row IDs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.formatting import lap_text
from gridcast.settings import PREDICTION_YEAR, SEED
from gridcast.sources.schemas import SCHEMAS

# The probabilities that an entry misses Q2, that an entry which reached Q2 misses Q3, and that
# a race is wet.
MISS_Q2, MISS_Q3, WET_RACES = 0.2, 0.3, 0.2


def generate_sample_tables(
    spark: SparkSession,
    seasons: int = 3,
    circuits: int = 5,
    drivers: int = 5,
    seed: int = SEED,
) -> dict[str, DataFrame]:
    """Generate tables with one entry per driver, circuit and season, ending at `PREDICTION_YEAR`."""
    row_id = F.col("id")

    def uniform(
        salt: str, low: float = 0, high: float = 1, key: Column = row_id
    ) -> Column:
        fraction = F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), key), 2**30) / 2**30
        return low + (high - low) * fraction

    def prefixed_id(prefix: str) -> Column:
        return F.concat(F.lit(prefix), row_id.cast("string"))

    def build_table(
        name: str, num_rows: int, /, **columns: Column
    ) -> tuple[str, DataFrame]:
        return name, SCHEMAS[name].conform(
            spark.range(num_rows).withColumns(columns), name
        )

    num_races = seasons * circuits
    race_id = F.floor(row_id / drivers)
    driver_id = row_id % drivers
    pace = uniform("pace")
    q1 = uniform("circuit", 80, 90, race_id % circuits) + 4 * pace - 2
    q2 = F.when(uniform("reaches q2") >= MISS_Q2, q1 - uniform("q2"))
    q3 = F.when(uniform("reaches q3") >= MISS_Q3, q2 - uniform("q3", high=0.5))
    year = (PREDICTION_YEAR - seasons + 1 + F.floor(row_id / circuits)).cast("int")
    day_offset = F.floor(row_id % circuits * 270 / circuits).cast("int")
    return dict(
        [
            build_table(
                "qualifying",
                num_races * drivers,
                qualify_id=row_id,
                race_id=race_id,
                driver_id=driver_id,
                constructor_id=F.floor(driver_id / 2),
                number=driver_id % 99 + 1,
                position=F.floor(20 * pace) + 1,
                q1=lap_text(q1),
                q2=lap_text(q2),
                q3=lap_text(q3),
            ),
            build_table(
                "races",
                num_races,
                race_id=row_id,
                year=year,
                round=row_id % circuits + 1,
                circuit_id=row_id % circuits,
                name=prefixed_id("Race "),
                date=F.date_add(F.make_date(year, F.lit(3), F.lit(1)), day_offset),
            ),
            build_table(
                "race_weather",
                num_races,
                report_id=row_id,
                circuit_id=row_id % circuits,
                race_id=row_id,
                race_prcp=F.when(uniform("rain") < WET_RACES, "2.5").otherwise("0.0"),
            ),
            build_table(
                "circuits",
                circuits,
                circuit_id=row_id,
                circuit_ref=prefixed_id("circuit_"),
                name=prefixed_id("Circuit "),
                alt=uniform("altitude", 0, 1000),
                length=uniform("length", 3000, 7000),
                type=F.lit("road"),
            ),
            build_table(
                "drivers",
                drivers,
                driver_id=row_id,
                forename=F.lit("Driver"),
                surname=prefixed_id("No"),
            ),
            build_table(
                "constructors",
                (drivers + 1) // 2,
                constructor_id=row_id,
                name=prefixed_id("Team "),
            ),
        ]
    )
