"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import json
import threading
import uuid

from pyspark.sql import SparkSession

_publish_lock = threading.Lock()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def get_default_work_dir(spark: SparkSession) -> str:
    """Return `hadoop.tmp.dir` as a fully qualified path on the default file system."""
    return qualify_path(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's children, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each child of a directory, summing subdirectories recursively."""
    fs, path = _get_fs_and_path(spark, folder)
    children = (
        [status.getPath() for status in fs.listStatus(path)] if fs.exists(path) else []
    )
    return {
        child.getName(): fs.getContentSummary(child).getLength() for child in children
    }


def get_total_size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of a file, directory or glob pattern."""
    fs, path = _get_fs_and_path(spark, location)
    statuses = fs.globStatus(path) or ()
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def write_json(spark: SparkSession, location: str, document) -> None:
    """Write a small document, such as a report or model config, as a single JSON file."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(json.dumps(document, indent=1, default=str).encode()))
    finally:
        stream.close()


def publish_json(spark: SparkSession, location: str, document) -> None:
    """Atomically create a JSON file by writing a temporary file and renaming it.

    If threads write concurrently, only one succeeds. The same holds across processes on file
    systems where a rename never overwrites, such as HDFS.
    """
    fs, path = _get_fs_and_path(spark, location)
    temp_location = f"{location}.{uuid.uuid4().hex}"
    write_json(spark, temp_location, document)
    with _publish_lock:
        if not fs.exists(path) and fs.rename(
            _get_fs_and_path(spark, temp_location)[1], path
        ):
            return
    if fs.exists(path):
        raise FileExistsError(f"{location} has been written by someone else")
    raise OSError(f"{temp_location} could not be renamed to {location}")


def read_json(spark: SparkSession, location: str):
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class ScratchFolder:
    """A temporary directory created by this process and deleted on release or Spark shutdown."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.name = location.rpartition("/")[2]
        self._system, self._path = _get_fs_and_path(spark, location)
        if self._system.exists(self._path):
            raise FileExistsError(
                f"A scratch folder must be new, but {location} exists"
            )
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def release(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
