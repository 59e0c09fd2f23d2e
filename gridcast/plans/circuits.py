"""Circuit features used by the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numbers import finite
from gridcast.operators.joins import lookup
from gridcast.settings import STAGES
from gridcast.sources.schemas import DEFAULT_CIRCUIT_LENGTH, UNKNOWN_TYPE

CIRCUIT_ATTRIBUTES = ("circuit_length", "circuit_type", "altitude")

# Each circuit type is encoded as its index; all other types share the next code.
ENCODED_CIRCUIT_TYPES = ("street", "permanent", "temporary")


def with_circuit_attributes(df: DataFrame, circuits_df: DataFrame) -> DataFrame:
    """Add circuit attributes and a `listed` flag. Defaults apply only to unmatched circuits."""
    attributes_df = circuits_df.select(
        "circuit_id",
        F.lit(True).alias("listed"),
        finite(F.col("length")).alias("circuit_length"),
        F.col("type").alias("circuit_type"),
        F.col("alt").alias("altitude"),
    )
    is_listed = F.isnotnull("listed")
    defaults = {"circuit_length": DEFAULT_CIRCUIT_LENGTH, "circuit_type": UNKNOWN_TYPE}
    filled_columns = {
        name: F.when(is_listed, F.col(name)).otherwise(default)
        for name, default in defaults.items()
    }
    return lookup(df, attributes_df, ["circuit_id"]).withColumns(
        {"listed": is_listed, **filled_columns}
    )


def encode_circuit_type(circuit_type: Column) -> Column:
    known_codes = [
        F.when(circuit_type == name, code)
        for code, name in enumerate(ENCODED_CIRCUIT_TYPES)
    ]
    return F.coalesce(*known_codes, F.lit(len(ENCODED_CIRCUIT_TYPES)))


def time_stats(entries_df: DataFrame) -> DataFrame:
    """Return the mean and sample standard deviation of each stage time per circuit."""
    return (
        entries_df.filter(F.isnotnull("circuit_id"))
        .groupBy("circuit_id")
        .agg(
            F.count("*").alias("entries"),
            *(F.avg(f"{stage}_time").alias(f"avg_{stage}_time") for stage in STAGES),
            *(F.stddev_samp(f"{stage}_time").alias(f"{stage}_std") for stage in STAGES),
        )
    )
