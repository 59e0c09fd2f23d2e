"""Path helpers for files that tasks read and write directly on storage shared by all executors."""

from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

from gridcast.sources import filesystem

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of an output folder, raising if it is not empty."""
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return filesystem.qualify_path(spark, folder)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop URI."""
    scheme, _, path = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}"
    )
