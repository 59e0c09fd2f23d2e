"""A versioned registry for multi-file artifacts, such as models.

    <registry>/versions/<id>/...      the immutable files of one version
    <registry>/published/<n>.json     the commit record that publishes them as version n

A version becomes visible only when its commit record is written, and the highest number is current.
Publishing is therefore atomic, an interrupted publish has no effect, and loaded versions remain
valid. Nothing is ever deleted; retention of old directories is left to the storage layer.
"""

import uuid
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from gridcast.sources import filesystem
from gridcast.sources.commits import CommitLog


@dataclass(frozen=True)
class Version:
    """A published version. `parts` maps each child of `folder` to its size in bytes. Times are UTC."""

    number: int
    folder: str
    published_at: datetime
    in_force_from: datetime
    parts: Mapping[str, int]
    details: Mapping[str, object]

    def path(self, part: str) -> str:
        return f"{self.folder}/{part}"


class Registry:
    """Manages the versions in one directory. `artifact_type` is used in error messages."""

    def __init__(self, spark: SparkSession, folder: str, artifact_type: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._holds = artifact_type
        self._log = CommitLog(spark, f"{self.folder}/published")

    def __len__(self) -> int:
        return len(self._log)

    def draft(self) -> str:
        """Return a new staging path for a version's files, invisible to readers until `publish`."""
        return f"{self.folder}/versions/{uuid.uuid4().hex}"

    def publish(
        self, draft_path: str, in_force_from: datetime | None = None, **details
    ) -> Version:
        """Commit a finished draft as the current version, effective from `in_force_from` or now."""
        now = datetime.now(UTC).replace(tzinfo=None)
        record = {
            "id": draft_path.rpartition("/")[2],
            "published_at": now.isoformat(),
            "in_force_from": (in_force_from or now).isoformat(),
            "parts": filesystem.sizes(self.spark, draft_path),
            "details": details,
        }
        if not record["parts"]:
            raise FileNotFoundError(f"Nothing has been written to {draft_path}")
        while True:
            number = len(self)
            with suppress(FileExistsError):
                self._log.publish(number, record)
                return self._read(number)

    def restore(self, number: int) -> Version:
        """Roll back by republishing an earlier version under a new number, without copying files."""
        target = self.get(number)
        return self.publish(target.folder, **{**target.details, "restores": number})

    def versions(self) -> list[Version]:
        return [self._read(number) for number in range(len(self))]

    def get(self, number: int | None = None) -> Version:
        """Return the given version (default: current) after checking that its parts are intact."""
        if not (count := len(self)):
            raise FileNotFoundError(
                f"No {self._holds} is saved at {self.folder}: no version has been published"
            )
        if number is not None and not 0 <= number < count:
            raise FileNotFoundError(
                f"{self.folder} has versions 0 to {count - 1}, not {number}"
            )
        version = self._read(count - 1 if number is None else number)
        if missing := self.missing_parts(version):
            raise FileNotFoundError(
                f"Version {version.number} at {self.folder} has lost {', '.join(missing)}"
            )
        return version

    def missing_parts(self, version: Version) -> list[str]:
        """Return the parts that are missing or have changed size since they were published."""
        actual_sizes = filesystem.sizes(self.spark, version.folder)
        return sorted(
            name
            for name, size in version.parts.items()
            if actual_sizes.get(name) != size
        )

    def _read(self, number: int) -> Version:
        record = self._log.read(number)
        timestamps = (
            datetime.fromisoformat(record[name])
            for name in ("published_at", "in_force_from")
        )
        folder = f"{self.folder}/versions/{record['id']}"
        return Version(number, folder, *timestamps, record["parts"], record["details"])
