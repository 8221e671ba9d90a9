"""A write-ahead log that records the plan and outcome of each job run.

A run persists its plan before making any changes. Reusing a run ID returns the saved plan instead of creating
a new one, so a retry does the same work even if new data has arrived.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loadcheck.functions.names import validate_batch_id
from loadcheck.sources import storage, warehouse

# Table property that stores the path of the table's ledger directory.
LEDGERS_PROPERTY = "loadcheck.ledgers"


class UnfinishedRunError(RuntimeError):
    """Raised when the previous run must be retried to completion before a new one can start."""


@dataclass(frozen=True)
class Run:
    """A single job run, numbered from 1. Its plan and outcome are small JSON objects."""

    ledger: Ledger
    number: int
    run_id: str

    @cached_property
    def plan(self) -> dict:
        """The plan saved when the run started."""
        return storage.read_json(self.ledger.spark, self.file("plan"))

    @property
    def outcome(self) -> dict | None:
        """The outcome saved when the run finished, or ``None`` if it is unfinished."""
        return storage.read_json(self.ledger.spark, self.file("outcome"))

    @property
    def is_finished(self) -> bool:
        """Whether the run has finished."""
        return storage.exists(self.ledger.spark, self.file("outcome"))

    def finish(self, **outcome) -> None:
        """Save the outcome, marking the run as finished."""
        storage.write_json(self.ledger.spark, self.file("outcome"), outcome)

    def file(self, extension: str) -> str:
        """Return the path of the run's plan or outcome file."""
        return f"{self.ledger.folder}/{self.number:010}_{self.run_id}.{extension}"


@dataclass(frozen=True)
class Ledger:
    """The run history of one job. Its directory must be retained as long as the runs' output."""

    spark: SparkSession
    folder: str

    @classmethod
    def of_table(cls, spark: SparkSession, table: str, job: str) -> Ledger:
        """Open a job's ledger for an existing table. A dropped and recreated table gets a new ledger."""
        ledger_dir = warehouse.require_table(spark, table).properties.get(
            LEDGERS_PROPERTY
        )
        if ledger_dir is None:
            ledger_dir = new_ledger_dir(spark, table)
            warehouse.set_property(spark, table, LEDGERS_PROPERTY, ledger_dir)
        return cls(spark, f"{ledger_dir}/{job}")

    def runs(self) -> list[Run]:
        """List the runs in the order they started."""
        plan_files = storage.find(self.spark, self.folder, "*.plan")
        name_parts = (
            storage.base_name(file).removesuffix(".plan").split("_", 1)
            for file in plan_files
        )
        return [Run(self, int(number), run_id) for number, run_id in name_parts]

    def begin(
        self,
        run_id: str,
        make_plan: Callable[[Run | None], dict] | None = None,
        in_turn: bool = True,
    ) -> Run:
        """Get or create the run with this ID. A new run saves the plan ``make_plan`` builds from the previous run.

        Use ``in_turn`` when each run depends on the previous one: starting a new run then raises
        ``UnfinishedRunError`` if the previous run has not finished.
        """
        runs = self.runs()
        if matching_runs := [run for run in runs if run.run_id == run_id]:
            return matching_runs[0]
        previous_run = runs[-1] if runs else None
        if in_turn and previous_run and not previous_run.is_finished:
            raise UnfinishedRunError(
                f"the run {previous_run.run_id} has not ended; repeat it before {run_id}"
            )
        run = Run(self, len(runs) + 1, validate_batch_id(run_id))
        storage.write_json(
            self.spark, run.file("plan"), make_plan(previous_run) if make_plan else {}
        )
        return run

    def keep(self, df: DataFrame) -> str:
        """Write plan data that is too large for JSON as Parquet and return its directory."""
        output_dir = storage.new_dir_path(self.folder, "rows")
        df.write.parquet(output_dir)
        return output_dir


def new_ledger_dir(spark: SparkSession, table: str) -> str:
    """Generate a unique directory path for a table's ledgers."""
    return storage.new_dir_path(
        warehouse.default_location(spark, table, "ledgers"), "table"
    )
