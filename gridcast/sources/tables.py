"""Load a job's input tables from a folder with one `<name>.parquet` or `<name>.csv` per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.sources import filesystem
from gridcast.sources.csv_files import read_csv
from gridcast.sources.schemas import SCHEMAS


class TableLoader:
    """Lazily loads tables by name and validates them against their declared schemas.

    `multiline` is passed on to `read_csv`.
    """

    def __init__(self, spark: SparkSession, folder: str, multiline: bool | None = None):
        self.spark = spark
        self.multiline = multiline
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame | None] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if (table := self._open(name)) is None:
            raise FileNotFoundError(
                f"{self.folder} holds neither {name}.parquet nor {name}.csv"
            )
        return table

    def __contains__(self, name: str) -> bool:
        return self._open(name) is not None

    def require(self, *names: str) -> None:
        """Fail fast if any of the tables does not exist or is missing columns."""
        for name in names:
            self[name]

    def fingerprint(self, *names: str) -> int | None:
        """Hash the tables' file metadata without reading contents; None if there are no files."""
        paths = (
            f"{self.folder}/{name}.{ext}"
            for name in names
            for ext in ("parquet", "csv")
        )
        existing_paths = [path for path in paths if filesystem.exists(self.spark, path)]
        if not existing_paths:
            return None
        files = self.spark.read.load(
            existing_paths, "binaryFile", recursiveFileLookup=True
        )
        return files.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def or_empty(self, name: str) -> DataFrame:
        """Return an optional input table, or an empty DataFrame if it does not exist."""
        table = self._open(name)
        return SCHEMAS[name].empty(self.spark) if table is None else table

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's Parquet files as a stream, in arrival order."""
        reader = self.spark.readStream.schema(SCHEMAS[name].ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source only accepts a single file as a glob pattern, hence the braces.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def _open(self, name: str) -> DataFrame | None:
        if name not in self._opened:
            stem = f"{self.folder}/{name}"
            schema = SCHEMAS[name]
            table = None
            if filesystem.exists(self.spark, f"{stem}.parquet"):
                table = schema.conform(self.spark.read.parquet(f"{stem}.parquet"), name)
            elif filesystem.exists(self.spark, f"{stem}.csv"):
                table = read_csv(self.spark, f"{stem}.csv", schema, self.multiline)
            self._opened[name] = table
        return self._opened[name]
