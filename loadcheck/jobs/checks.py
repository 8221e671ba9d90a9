"""Row count checks between a source and its target.

Only counts are compared, so a missing row offset by a duplicate still passes. Use the comparisons in
``operators.reconcile`` to detect those cases.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadcheck.operators.tables import above_mark, preview, row_count, suffix_columns
from loadcheck.operators.tally import union_all
from loadcheck.runtime import side_by_side, create_small_df
from loadcheck.sources import warehouse

log = logging.getLogger(__name__)

# Loads a check's source or target. Called inside the check so that read failures are reported.
Loader = Callable[[], DataFrame]

REPORT_SCHEMA = "check_name string, source_count bigint, target_count bigint, status string, error string"


class CheckFailed(RuntimeError):
    """Raised when a check required by a job does not pass."""


@dataclass(frozen=True)
class CheckResult:
    """Source and target counts that should match, or the error that prevented counting."""

    check_name: str
    source_count: int | None = None
    target_count: int | None = None
    error: str | None = None

    @classmethod
    def of_error(cls, check_name: str, error: Exception) -> CheckResult:
        """Build an error result from an exception's message, omitting the JVM stack trace."""
        log.debug("%s could not run", check_name, exc_info=error)
        is_jvm_error = isinstance(error, Py4JJavaError)
        message = (
            error.java_exception.toString()
            if is_jvm_error
            else f"{type(error).__name__}: {error}"
        )
        return cls(check_name, error=message.splitlines()[0].strip())

    @property
    def status(self) -> str:
        """The check's outcome: 'pass', 'fail' or 'error'."""
        if self.error is not None:
            return "error"
        return "pass" if self.source_count == self.target_count else "fail"

    def __str__(self) -> str:
        detail = self.error or f"source {self.source_count}, target {self.target_count}"
        return f"{self.check_name}: {self.status} ({detail})"


@dataclass(frozen=True)
class CountCheck:
    """A named comparison of the row counts of two tables."""

    name: str
    source: Loader
    target: Loader
    show_source: bool = False

    def run(self) -> CheckResult:
        """Compare source and target row counts, returning any exception as an error result."""
        try:
            source_df = self.source()
            if self.show_source:
                preview(source_df).show(truncate=False)
            return compare_counts(self.name, source_df, self.target())
        except Exception as error:
            return CheckResult.of_error(self.name, error)


def collect_counts(*count_dfs: DataFrame) -> list[int]:
    """Collect single-value DataFrames in one action so that Spark evaluates them in parallel."""
    indexed_dfs = (
        df.toDF("count").withColumn("position", lit(index))
        for index, df in enumerate(count_dfs)
    )
    return [
        row["count"]
        for row in sorted(
            union_all(indexed_dfs).collect(), key=lambda row: row.position
        )
    ]


def compare_counts(
    name: str, source_df: DataFrame, target_df: DataFrame
) -> CheckResult:
    """Compare the row counts of two DataFrames."""
    return CheckResult(
        name, *collect_counts(row_count(source_df), row_count(target_df))
    )


def full_load_check(
    source: Loader, target: Loader, name: str = "full_load"
) -> CountCheck:
    """Build a check of total row counts. Source columns get the ``_new`` suffix, as when staged with the target's."""
    return CountCheck(name, lambda: suffix_columns(source()), target)


def incremental_load_check(
    source: Loader,
    target: Loader,
    key: str,
    watermark,
    name: str = "incremental_load",
    show: bool = False,
) -> CountCheck:
    """Build a count check for rows whose key is strictly above the watermark. ``show`` prints 20 source rows."""
    return CountCheck(
        name,
        lambda: above_mark(source(), key, watermark),
        lambda: above_mark(target(), key, watermark),
        show,
    )


def run_checks(
    spark: SparkSession, checks: Sequence[CountCheck], report_table: str | None = None
) -> list[CheckResult]:
    """Run checks concurrently and independently, writing the results to ``report_table`` if given."""
    results = side_by_side(spark, CountCheck.run, checks)
    for result in results:
        log.info("%s", result)
    if report_table:
        warehouse.overwrite_table(report(spark, results).coalesce(1), report_table)
    return results


def report(spark: SparkSession, results: Iterable[CheckResult]) -> DataFrame:
    """Convert check results to a DataFrame with ``REPORT_SCHEMA``."""
    rows = [
        (
            result.check_name,
            result.source_count,
            result.target_count,
            result.status,
            result.error,
        )
        for result in results
    ]
    return create_small_df(spark, rows, REPORT_SCHEMA)


def require_pass(*results: CheckResult) -> None:
    """Log the results, and raise ``CheckFailed`` unless all of them passed."""
    for result in results:
        log.info("%s", result)
    failures = [str(result) for result in results if result.status != "pass"]
    if failures:
        raise CheckFailed("; ".join(failures))


def count_table_rows(
    spark: SparkSession, table: str, condition: Column | str | None = None
) -> DataFrame:
    """Count the rows in a catalog table, optionally filtered by ``condition``."""
    df = warehouse.read_table(spark, table)
    return row_count(df if condition is None else df.filter(condition))
