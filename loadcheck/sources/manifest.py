"""Version history and load tracking for warehouse tables.

The catalog is the source of truth for a table's current state. The manifest, a directory of small immutable
files, stores its history. Each load creates a marker there before writing data, so version expiration can
distinguish the directories of running loads from orphaned ones.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from loadcheck.operators.tally import union_all
from loadcheck.sources import storage

# Matches the column=value segments that Spark appends to form a partition path.
_PARTITION_SUFFIX_PATTERN = "(/[^/=]+=[^/]*){%d}$"


@dataclass(frozen=True)
class Snapshot:
    """A table's schema and data locations at a point in time.

    ``partitions`` maps each partition location to its values. ``derived`` maps each derived partition column
    to its SQL expression.
    """

    schema: dict
    location: str
    partition_columns: list[str]
    partitions: dict[str, list[str | None]]
    derived: dict[str, str] = field(default_factory=dict)

    @property
    def data_locations(self) -> list[str]:
        """The directories that contain the data files."""
        return list(self.partitions) if self.partition_columns else [self.location]

    def load_folder(self, location: str) -> str:
        """Return the base directory of the load that wrote a partition."""
        return re.sub(
            _PARTITION_SUFFIX_PATTERN % len(self.partition_columns), "", location
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the snapshot directly from its Parquet files."""
        schema = StructType.fromJson(self.schema)
        if not self.partition_columns:
            return spark.read.schema(schema).parquet(self.location)
        locations_by_load, dfs = defaultdict(list), []
        for location in self.partitions:
            locations_by_load[self.load_folder(location)].append(location)
        for load_dir, locations in locations_by_load.items():
            df = (
                spark.read.schema(schema)
                .option("basePath", load_dir)
                .parquet(*locations)
            )
            # A partition attached from an arbitrary directory has its values in the catalog, not in its path.
            values = zip(self.partition_columns, self.partitions.get(load_dir, []))
            dfs.append(
                df.withColumns(
                    {
                        name: lit(value).cast(schema[name].dataType)
                        for name, value in values
                    }
                )
            )
        return union_all(dfs or [spark.createDataFrame([], schema)])

    def read_unshared(self, spark: SparkSession, other: Snapshot) -> DataFrame:
        """Read only the data files that the ``other`` snapshot does not reference."""
        if not self.partition_columns and other.data_locations == [self.location]:
            return self.read(spark).limit(0)
        unshared = {
            path: values
            for path, values in self.partitions.items()
            if path not in other.partitions
        }
        return replace(self, partitions=unshared).read(spark)


@dataclass(frozen=True)
class Version:
    """A table version, numbered from 1. It has no run ID or written row count unless a load recorded it."""

    number: int
    snapshot: Snapshot
    run_id: str | None = None
    written_rows: int | None = None


class Manifest:
    """A directory of versions and load markers. Assumes a single writer per table; expiration may run concurrently."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def versions(self, current: Snapshot) -> list[Version]:
        """List all versions, including expired ones, ending with the table's ``current`` snapshot."""
        recorded = [
            self._read_version(file)
            for file in storage.find(self.spark, self.folder, "*.version")
        ]
        is_recorded = recorded and recorded[-1].snapshot == current
        return (
            recorded
            if is_recorded
            else [*recorded, Version(len(recorded) + 1, current)]
        )

    def record(
        self,
        snapshot: Snapshot,
        run_id: str | None = None,
        written_rows: int | None = None,
    ) -> Version:
        """Record a snapshot as a new version, or return the latest version if it already matches."""
        files = storage.find(self.spark, self.folder, "*.version")
        if (
            files
            and (latest_version := self._read_version(files[-1])).snapshot == snapshot
        ):
            return latest_version
        version = Version(len(files) + 1, snapshot, run_id, written_rows)
        storage.write_json(
            self.spark, f"{self.folder}/{version.number:010}.version", asdict(version)
        )
        return version

    def last_expired(self) -> int:
        """Return the highest expired version number, or 0 if no version has expired."""
        files = storage.find(self.spark, self.folder, "*.expired")
        return storage.read_json(self.spark, files[-1]) if files else 0

    def expire_through(self, version: int) -> None:
        """Mark all versions up to and including ``version`` as expired. This cannot be undone."""
        if version > self.last_expired():
            storage.write_json(
                self.spark, f"{self.folder}/{version:010}.expired", version
            )

    def announce_restore(self, version: int) -> None:
        """Write a restore marker that protects a version's files from expiration until a new version is recorded."""
        with suppress(FileExistsError):
            storage.write_json(
                self.spark,
                f"{self.folder}/{self._recorded_count():010}-{version}.restore",
                version,
            )

    def being_restored(self) -> list[int]:
        """List the version numbers marked for restore since the latest version was recorded."""
        files = storage.find(
            self.spark, self.folder, f"{self._recorded_count():010}-*.restore"
        )
        return [storage.read_json(self.spark, file) for file in files]

    @contextmanager
    def running_load(self, load_dir: str) -> Iterator[None]:
        """Mark a load as started on entering the ``with`` block, and as aborted if the block raises."""
        storage.write_json(
            self.spark,
            self._marker(load_dir, "load"),
            storage.qualify_path(self.spark, load_dir),
        )
        try:
            yield
        except Exception:
            self.give_up(load_dir)
            raise

    def load_folders(self) -> list[str]:
        """List the directories of all loads ever started."""
        return [
            storage.read_json(self.spark, file)
            for file in storage.find(self.spark, self.folder, "*.load")
        ]

    def last_activity(self, load_dir: str) -> float:
        """Return the time a load started or last wrote a file, whichever is later, in epoch seconds."""
        return max(
            storage.get_last_modified_time(self.spark, p)
            for p in (load_dir, self._marker(load_dir, "load"))
        )

    def give_up(self, load_dir: str) -> None:
        """Mark a load as aborted, meaning it must not be committed as a version."""
        with suppress(FileExistsError):
            storage.write_json(self.spark, self._marker(load_dir, "given-up"), True)

    def is_given_up(self, load_dir: str) -> bool:
        """Return whether a load was marked as aborted because it failed or was abandoned."""
        return storage.exists(self.spark, self._marker(load_dir, "given-up"))

    def _recorded_count(self) -> int:
        return len(storage.find(self.spark, self.folder, "*.version"))

    def _marker(self, load_dir: str, extension: str) -> str:
        return f"{self.folder}/{storage.base_name(load_dir)}.{extension}"

    def _read_version(self, file: str) -> Version:
        metadata = storage.read_json(self.spark, file)
        return Version(**metadata | {"snapshot": Snapshot(**metadata["snapshot"])})
