"""Schema definitions for the input tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.settings import SESSIONS

DEFAULT_CIRCUIT_LENGTH = 5000.0
UNKNOWN_TYPE = "unknown"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Fail fast with a MissingColumnsError that lists every missing required column."""
    actual_columns = set(df.columns)
    if missing := [name for name in required if name not in actual_columns]:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )


@dataclass(frozen=True)
class TableSchema:
    """Ordered column names and types. Columns with a default are optional in input files."""

    types: Mapping[str, str]
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    def empty(self, spark: SparkSession) -> DataFrame:
        null_cols = [
            F.lit(None).cast(dtype).alias(name) for name, dtype in self.types.items()
        ]
        return spark.range(0).select(*null_cols).limit(0)

    def from_rows(self, spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
        """Create a small DataFrame from dictionaries, such as requests from the command line."""
        string_rows = [
            [None if row.get(name) is None else str(row[name]) for name in self.types]
            for row in rows
        ]
        string_schema = TableSchema(dict.fromkeys(self.types, "string"))
        return self.conform(
            spark.createDataFrame(string_rows, string_schema.ddl), "The rows"
        )

    def conform(self, df: DataFrame, table_name: str) -> DataFrame:
        """Select and cast the declared columns in order, using defaults for missing optional ones."""
        actual_types = dict(df.dtypes)
        if list(actual_types.items()) == list(self.types.items()):
            return df
        require_columns(
            df, (name for name in self.types if name not in self.defaults), table_name
        )

        def col_or_default(name: str) -> Column:
            return F.col(name) if name in actual_types else F.lit(self.defaults[name])

        return df.select(
            [
                col_or_default(name).cast(dtype).alias(name)
                for name, dtype in self.types.items()
            ]
        )


_ENTRY_COLUMNS = {
    "qualify_id": "bigint",
    "race_id": "bigint",
    "driver_id": "bigint",
    "constructor_id": "bigint",
    "number": "int",
    "position": "int",
    "q1": "string",
    "q2": "string",
    "q3": "string",
}
_SESSION_START_COLUMNS = {
    f"{session}_{suffix}": "string"
    for session in SESSIONS[1:]
    for suffix in ("date", "time")
}
_PRECIPITATION_COLUMNS = {f"{session}_prcp": "string" for session in SESSIONS}

SCHEMAS = {
    "qualifying": TableSchema(_ENTRY_COLUMNS),
    "qualifying_enhanced": TableSchema(
        {**_ENTRY_COLUMNS, "circuit_id": "bigint", "year": "int", "date": "date"},
        {"number": None},
    ),
    "qualifying_feed": TableSchema(
        {
            "change_id": "bigint",
            "changed_at": "timestamp_ntz",
            "deleted": "boolean",
            **_ENTRY_COLUMNS,
        }
    ),
    "qualifying_files": TableSchema(
        {"file_id": "bigint", "file_name": "string", "content": "string"}
    ),
    "races": TableSchema(
        {
            "race_id": "bigint",
            "year": "int",
            "round": "int",
            "circuit_id": "bigint",
            "name": "string",
            "date": "date",
            "time": "string",
            **_SESSION_START_COLUMNS,
        },
        defaults=dict.fromkeys(["round", "name", "time", *_SESSION_START_COLUMNS]),
    ),
    "circuits": TableSchema(
        {
            "circuit_id": "bigint",
            "circuit_ref": "string",
            "name": "string",
            "location": "string",
            "country": "string",
            "lat": "double",
            "lng": "double",
            "alt": "int",
            "url": "string",
            "length": "double",
            "type": "string",
        },
        defaults={
            **dict.fromkeys(["location", "country", "lat", "lng", "alt", "url"]),
            "length": DEFAULT_CIRCUIT_LENGTH,
            "type": UNKNOWN_TYPE,
        },
    ),
    "drivers": TableSchema(
        {
            "driver_id": "bigint",
            "forename": "string",
            "surname": "string",
            "nationality": "string",
        },
        defaults={"nationality": None},
    ),
    "constructors": TableSchema(
        {
            "constructor_id": "bigint",
            "constructor_ref": "string",
            "name": "string",
            "nationality": "string",
            "url": "string",
        },
        defaults=dict.fromkeys(["constructor_ref", "nationality", "url"]),
    ),
    "race_weather": TableSchema(
        {
            "report_id": "bigint",
            "circuit_id": "bigint",
            "race_id": "bigint",
            **_PRECIPITATION_COLUMNS,
        },
        defaults={
            "report_id": 0,
            **dict.fromkeys(["circuit_id", *_PRECIPITATION_COLUMNS]),
        },
    ),
    "weather_hourly": TableSchema(
        {
            "reading_id": "bigint",
            "lat": "double",
            "lng": "double",
            "obs_time": "timestamp_ntz",
            "air_temp": "double",
            "prcp": "double",
        },
        defaults={"air_temp": None},
    ),
    "lap_times": TableSchema(
        {
            "race_id": "bigint",
            "driver_id": "bigint",
            "lap": "int",
            "position": "int",
            "time": "string",
        }
    ),
    "results": TableSchema(
        {
            "result_id": "bigint",
            "race_id": "bigint",
            "driver_id": "bigint",
            "constructor_id": "bigint",
            "grid": "int",
            "position": "int",
            "points": "double",
        },
        defaults=dict.fromkeys(["grid", "position", "points"]),
    ),
    "prediction_requests": TableSchema(
        {
            "request_id": "bigint",
            "requested_at": "timestamp_ntz",
            "circuit_name": "string",
            "driver_names": "string",
            "raining": "string",
            **_PRECIPITATION_COLUMNS,
        },
        defaults=dict.fromkeys(
            ["requested_at", "driver_names", "raining", *_PRECIPITATION_COLUMNS]
        ),
    ),
    "prediction_log": TableSchema(
        {
            "session_id": "bigint",
            "driver_id": "bigint",
            "model": "string",
            "scored_at": "timestamp_ntz",
            "actual": "double",
            "predicted": "double",
        }
    ),
}
