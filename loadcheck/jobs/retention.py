"""Read, diff and restore warehouse table versions, and expire them to reclaim storage.

Versions expire only when ``expire_versions`` is called. It considers only folders that this library wrote for
the table, and deletes only those written by the current process. Folders written by other processes are
reported as ``left``: they are no longer referenced and must be deleted with the storage system's own tools.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from loadcheck.functions.names import column
from loadcheck.jobs.checks import CheckResult
from loadcheck.operators.tally import SIDE_COLUMN, is_from_side, union_sides
from loadcheck.runtime import create_small_df
from loadcheck.sources import storage, warehouse
from loadcheck.sources.manifest import Manifest, Snapshot, Version

log = logging.getLogger(__name__)

VERSIONS_SCHEMA = "version int, run_id string, state string, written_rows bigint"

# An empty relative path, which refers to the entire folder.
_ROOT_PATH_PARTS = ()


@dataclass(frozen=True)
class ExpirationResult:
    """The newly expired version numbers, and the size in bytes of each folder that was removed or left in place."""

    expired: list[int]
    removed: dict[str, int]
    left: dict[str, int]

    @property
    def bytes_reclaimed(self) -> int:
        """The total size of the removed folders."""
        return sum(self.removed.values())

    def __str__(self) -> str:
        return (
            f"expired {len(self.expired)} versions and reclaimed {self.bytes_reclaimed} bytes; "
            f"{sum(self.left.values())} bytes in {len(self.left)} folders of other processes can be deleted"
        )


def list_versions(spark: SparkSession, table: str) -> DataFrame:
    """Return one ``VERSIONS_SCHEMA`` row per table version, with state 'current', 'retained' or 'expired'."""
    manifest, versions = _read_version_history(spark, table)
    last_expired = manifest.last_expired()
    states = [
        "expired" if version.number <= last_expired else "retained"
        for version in versions[:-1]
    ] + ["current"]
    rows = [
        (version.number, version.run_id, state, version.written_rows)
        for version, state in zip(versions, states)
    ]
    return create_small_df(spark, rows, VERSIONS_SCHEMA)


def read_version(spark: SparkSession, table: str, version_number: int) -> DataFrame:
    """Read a table as of the given version. Raises ``ValueError`` if the version has expired or never existed."""
    return _get_retained_snapshot(spark, table, version_number).read(spark)


def diff_versions(
    spark: SparkSession, table: str, old_version: int, new_version: int
) -> DataFrame:
    """Diff two versions, returning each ``row``, its ``change`` ('added' or 'removed') and the number of ``copies``.

    An update appears as one removed and one added row, and a column missing from one version is null there.
    Partitions shared by both versions are skipped, and identical rows are pre-aggregated before the shuffle.
    """
    old, new = (
        _get_retained_snapshot(spark, table, number)
        for number in (old_version, new_version)
    )
    combined_df = union_sides(
        {"older": old.read_unshared(spark, new), "newer": new.read_unshared(spark, old)}
    )
    row_struct = struct(*map(column, combined_df.drop(SIDE_COLUMN).columns)).alias(
        "row"
    )
    diff_df = combined_df.groupBy(row_struct).agg(
        F.sum(when(is_from_side("newer"), 1).otherwise(-1)).alias("gain")
    )
    change_type = when(col("gain") > 0, "added").otherwise("removed")
    return diff_df.filter(col("gain") != 0).select(
        "row", change_type.alias("change"), F.abs("gain").alias("copies")
    )


def restore_version(
    spark: SparkSession, table: str, version_number: int
) -> CheckResult:
    """Restore an earlier version without copying data, and check the table's row count against that version.

    The restore creates a new version, so it can itself be rolled back. Both versions share their files, so rows
    appended later appear in both. An interruption leaves each partition either unchanged or restored, and a retry
    completes the restore. Tables with job progress properties are rejected, as the jobs would not reload the lost rows.
    """
    table_info = warehouse.require_table(spark, table)
    manifest = warehouse.open_manifest(spark, table)
    if table_info.progress_properties:
        raise ValueError(
            f"a restore of {table} would contradict {', '.join(table_info.progress_properties)}"
        )
    _get_retained_snapshot(spark, table, version_number)
    manifest.record(warehouse.capture_snapshot(spark, table, table_info))
    manifest.announce_restore(version_number)
    # Expiration marks versions before it checks for restores, so in a race at least one detects the other.
    snapshot = _get_retained_snapshot(spark, table, version_number)
    expected_count = snapshot.read(spark).count()
    warehouse.show_snapshot(spark, table, snapshot)
    manifest.record(
        warehouse.capture_snapshot(spark, table),
        f"restore_{version_number}",
        written_rows=0,
    )
    return CheckResult(
        table, expected_count, warehouse.read_table(spark, table).count()
    )


def expire_versions(
    spark: SparkSession,
    table: str,
    keep: int,
    abandoned_after: timedelta = timedelta(days=1),
) -> ExpirationResult:
    """Expire all but the latest ``keep`` versions, and clean up their folders and those of abandoned loads.

    A partition is kept while a retained version or an in-progress restore references it. An unfinished load's folder
    is kept until the load has been idle for ``abandoned_after``; the load is then blocked from committing. Versions
    are marked expired before any file is deleted, which prevents partial reads. A retry completes an interrupted run.
    """
    if keep < 1:
        raise ValueError("at least the current version has to be kept")
    manifest, versions = _read_version_history(spark, table)
    load_dirs = {
        storage.base_name(folder): folder for folder in manifest.load_folders()
    }
    referenced_paths = _get_referenced_paths_by_folder(versions)
    unfinished_dirs = (
        folder for name, folder in load_dirs.items() if name not in referenced_paths
    )
    abandoned_loads = {
        storage.base_name(folder)
        for folder in unfinished_dirs
        if _is_abandoned_load(manifest, folder, abandoned_after)
    }
    if abandoned_loads:
        # An abandoned load may have swapped some partitions just before it failed.
        _, versions = _read_version_history(spark, table)
    last_expired = manifest.last_expired()
    cutoff_version = max(last_expired, len(versions) - keep)
    manifest.expire_through(cutoff_version)

    # A restore that is no longer in progress has become a version, so read in-progress restores before the history.
    restoring, (_, versions) = manifest.being_restored(), _read_version_history(
        spark, table
    )
    retained = [
        version
        for version in versions
        if version.number > cutoff_version or version.number in restoring
    ]
    expired_paths = _get_referenced_paths_by_folder(versions[:cutoff_version])
    retained_paths = _get_referenced_paths_by_folder(retained)
    # Batches are written under their table's location and attached without a load marker.
    batch_dirs = {
        storage.base_name(folder): folder
        for folder in storage.find(spark, versions[-1].snapshot.location, "*")
    }
    managed_dirs = batch_dirs | load_dirs
    result = ExpirationResult(list(range(last_expired + 1, cutoff_version + 1)), {}, {})
    for name in sorted((expired_paths.keys() | abandoned_loads) & managed_dirs.keys()):
        unreferenced = (
            expired_paths.get(name, set()) - retained_paths[name] - {_ROOT_PATH_PARTS}
            if name in retained_paths
            else {_ROOT_PATH_PARTS}
        )
        for partition in sorted(unreferenced):
            if storage.exists(
                spark, path := "/".join([managed_dirs[name], *partition])
            ):
                size = storage.get_dir_size(spark, path)
                (
                    result.removed
                    if storage.release(spark, managed_dirs[name], partition)
                    else result.left
                )[path] = size
    log.info("%s: %s", table, result)
    return result


def list_stale_folders(spark: SparkSession, table: str) -> list[str]:
    """List all locations that may still hold rows no longer in the table, regardless of who wrote them."""
    *previous, current = (
        version.snapshot for version in _read_version_history(spark, table)[1]
    )
    unreferenced = {
        path for snapshot in previous for path in snapshot.data_locations
    } - set(current.data_locations)
    superseded_dirs = warehouse.list_superseded_dirs(spark, table)
    return superseded_dirs + sorted(
        path
        for path in unreferenced
        if not path.startswith(tuple(superseded_dirs)) and storage.exists(spark, path)
    )


def _get_retained_snapshot(
    spark: SparkSession, table: str, version_number: int
) -> Snapshot:
    manifest, versions = _read_version_history(spark, table)
    if not manifest.last_expired() < version_number <= len(versions):
        raise ValueError(
            f"{table} has the versions {manifest.last_expired() + 1} to {len(versions)}, not {version_number}"
        )
    return versions[version_number - 1].snapshot


def _read_version_history(
    spark: SparkSession, table: str
) -> tuple[Manifest, list[Version]]:
    manifest = warehouse.open_manifest(spark, table)
    current = warehouse.capture_snapshot(spark, table)
    while True:
        versions = manifest.versions(current)
        latest = warehouse.capture_snapshot(spark, table)
        # A load that committed between the two reads would make the stale snapshot look like the latest version.
        if latest == current:
            return manifest, versions
        current = latest


def _get_referenced_paths_by_folder(
    versions: list[Version],
) -> dict[str, set[tuple[str, ...]]]:
    """Map each load folder name to the relative paths that the versions reference, as tuples of path components."""
    paths_by_folder = {}
    for snapshot in (version.snapshot for version in versions):
        for location in [snapshot.location, *snapshot.partitions]:
            folder = snapshot.load_folder(location)
            paths_by_folder.setdefault(storage.base_name(folder), set()).add(
                tuple(location[len(folder) :].split("/")[1:])
            )
    return paths_by_folder


def _is_abandoned_load(
    manifest: Manifest, folder: str, abandoned_after: timedelta
) -> bool:
    if time.time() - manifest.last_activity(folder) >= abandoned_after.total_seconds():
        manifest.give_up(folder)
    return manifest.is_given_up(folder)
