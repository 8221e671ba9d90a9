"""LSM-style index of all line hashes seen so far, stored as levelled, sorted runs.

A run is a Parquet table bucketed and sorted by hash, so a batch can be sort-merge joined against it without
shuffling or re-sorting the run. Each batch adds a run to level 0. When that level is full, it is compacted
into the single level 1 run, which is compacted into level 2 once it is ``fan_in`` times as large, and so on
(O'Neil et al., "The log-structured merge-tree", 1996). Hashes are unique across runs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from loadcheck.operators.tally import union_all
from loadcheck.runtime import session_settings
from loadcheck.sources import storage, warehouse

# The two halves of a 128-bit hash. At a trillion distinct lines, 64-bit collisions would cause false duplicates.
LINE_HASH_COLUMNS = ["hash_high", "hash_low"]

_RUN_NAME_PATTERN = re.compile("run_([0-9]+)_([0-9]+)_([0-9]+)")
_BUCKETED_SCAN_SETTINGS = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # Otherwise Spark treats a union of runs as bucketed without merging buckets, and writes a file per input bucket.
    "spark.sql.unionOutputPartitioning": "false",
}


@dataclass(frozen=True, order=True)
class Run:
    """A sorted run of the hashes first seen in batches ``first`` (inclusive) to ``end`` (exclusive)."""

    level: int
    first: int
    end: int

    def replaces(self, other: Run) -> bool:
        """Return whether ``other`` was compacted into this run."""
        return (
            self.level > other.level
            and self.first <= other.first
            and other.end <= self.end
        )


class SortedRuns:
    """The sorted runs in one catalog database. Always open them with the same number of ``buckets``."""

    def __init__(
        self, spark: SparkSession, database: str, buckets: int, fan_in: int = 3
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark = spark
        self.database = database
        self.buckets = buckets
        self.fan_in = fan_in

    def runs(self) -> list[Run]:
        """List the active runs, excluding superseded runs left behind by an interrupted compaction."""
        tables = self.spark.sql(
            f"SHOW TABLES IN {warehouse.quote_identifier(self.database)}"
        ).collect()
        runs = [
            Run(*map(int, match.groups()))
            for table in tables
            if (match := _RUN_NAME_PATTERN.fullmatch(table.tableName))
        ]
        return sorted(
            run for run in runs if not any(other.replaces(run) for other in runs)
        )

    def batch_count(self) -> int:
        """Return the number of batches added so far."""
        return max((run.end for run in self.runs()), default=0)

    def add_unseen(self, entries: DataFrame) -> None:
        """Write the next batch's unseen hashes as a level 0 run. ``entries`` must have one row per hash."""
        unseen = entries
        for run in self.runs():
            unseen = unseen.join(
                self._read(run).select(LINE_HASH_COLUMNS).hint("merge"),
                LINE_HASH_COLUMNS,
                "anti",
            )
        batch_no = self.batch_count()
        self._write(unseen, Run(0, batch_no, batch_no + 1))

    def entries_with(self, batch_no: int) -> DataFrame:
        """Read the run that contains the entries added by the given batch."""
        return self._read(
            next(run for run in self.runs() if run.first <= batch_no < run.end)
        )

    def compact(self) -> None:
        """If level 0 is full, merge it and any levels that would overflow into the first level with capacity."""
        runs = self.runs()
        input_runs = [run for run in runs if run.level == 0]
        if len(input_runs) < self.fan_in:
            return
        for level in count(1):
            input_runs += [run for run in runs if run.level == level]
            output_run = Run(
                level,
                min(run.first for run in input_runs),
                max(run.end for run in input_runs),
            )
            if output_run.end - output_run.first < self.fan_in ** (level + 1):
                break
        self._write(union_all(map(self._read, input_runs)), output_run)
        for run in input_runs:
            location = warehouse.describe_table(self.spark, self._table(run)).location
            self.spark.sql(f"DROP TABLE {warehouse.quote_identifier(self._table(run))}")
            storage.release(self.spark, location)

    def _table(self, run: Run) -> str:
        return f"{self.database}.run_{run.level}_{run.first}_{run.end}"

    def _read(self, run: Run) -> DataFrame:
        return warehouse.read_table(self.spark, self._table(run))

    def _write(self, entries: DataFrame, run: Run) -> None:
        """Write one sorted file per bucket. The run becomes visible only after all files are written."""
        location = storage.new_dir_path(
            warehouse.default_location(self.spark, f"{self.database}.runs"), "run"
        )
        writer = entries.repartition(self.buckets, *LINE_HASH_COLUMNS).write.bucketBy(
            self.buckets, *LINE_HASH_COLUMNS
        )
        with session_settings(self.spark, _BUCKETED_SCAN_SETTINGS):
            writer.sortBy(*LINE_HASH_COLUMNS).saveAsTable(
                self._table(run), "parquet", path=location
            )
