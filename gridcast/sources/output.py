"""Writers for a job's output tables and reports."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridcast.sources import filesystem
from gridcast.sources.csv_files import write_csv
from gridcast.workspace import new_shared_path

log = logging.getLogger("gridcast")


class JobOutput:
    """A job's output directory, defaulting to a new path in the cluster's shared directory.

    Each output is written under its own name, and a rerun overwrites only those paths.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_shared_path(spark, "output")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def csv(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write a CSV table and return its location."""
        location = self.path(f"{name}.csv")
        write_csv(df, location, partition_by)
        return location

    def report(self, name: str, **metrics) -> None:
        """Log metrics and write them to `reports/<name>.json`."""
        log.info("%s: %s", name, metrics)
        filesystem.write_json(self.spark, self.path(f"reports/{name}.json"), metrics)
