"""The append-only commit log through which all changes to stored data are published."""

from bisect import bisect_left

from pyspark.sql import SparkSession

from gridcast.sources import filesystem


class CommitLog:
    """A log of small, immutable JSON records, written atomically and numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def __contains__(self, number: int) -> bool:
        return filesystem.exists(self._spark, self._file(number))

    def __len__(self) -> int:
        """Count commits with an exponential search, which avoids listing the directory."""
        upper_bound = 1
        while upper_bound in self:
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda number: number not in self
        )

    def read(self, number: int) -> dict:
        return filesystem.read_json(self._spark, self._file(number))

    def publish(self, number: int, record: dict) -> None:
        """Write a commit. Raises FileExistsError if another writer already committed `number`."""
        filesystem.publish_json(self._spark, self._file(number), record)

    def _file(self, number: int) -> str:
        return f"{self._folder}/{number}.json"
