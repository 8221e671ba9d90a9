"""Spark session utilities for jobs: shared scratch storage, configuration and concurrency."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadcheck.sources import storage

Item = TypeVar("Item")
Result = TypeVar("Result")

# Target size of compressed input per task.
_BYTES_PER_TASK = 32 << 20

# Directories written by ``materialize`` within this thread's innermost ``releasing_scratch`` scope.
_scratch_dirs: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "scratch", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session in local mode may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        spark.conf.get("spark.checkpoint.dir", None) is None
        and sc.getCheckpointDir() is None
    ):
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadcheck-"))
    return (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    ).rstrip("/")


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so they are computed once and survive executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark size statistics.
    The ``partition_by`` columns come last in the result, and filters on them use partition pruning.
    """
    path = storage.new_dir_path(get_shared_dir(rows.sparkSession), "loadcheck")
    rows.write.partitionBy(*partition_by).parquet(path)
    if (tracked_dirs := _scratch_dirs.get()) is not None:
        tracked_dirs.append((rows.sparkSession, path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On success, delete the directories written by ``materialize`` in a ``with`` block or decorated function."""
    with _track_scratch_dirs([]) as tracked_dirs:
        yield
    for spark, path in tracked_dirs:
        storage.release(spark, path)


def materialize_step(
    build: Callable[[], DataFrame],
    write: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Build and write one step of a long job, then delete the intermediate data materialized by ``build``.

    A chain of steps therefore needs scratch space for only one step at a time. ``build`` must not retain
    any DataFrame other than the one it returns. Nothing is deleted if the step fails.
    """
    outer_dirs = _scratch_dirs.get()
    with releasing_scratch():
        df = build()
        with _track_scratch_dirs(outer_dirs):
            return write(df)


def repartition_small_input(
    rows: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input to one partition per core before CPU-heavy work.

    A few compressed megabytes are read as one split regardless of parsing cost. Inputs with enough
    bytes or files to use every core are not shuffled. A stream has no size estimate, so it is
    returned unchanged unless ``sized_like`` provides its input as a batch DataFrame.
    """
    sizing_df = rows if sized_like is None else sized_like
    if sizing_df.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        estimate_size_bytes(sizing_df) < num_cores * _BYTES_PER_TASK
        and len(sizing_df.inputFiles()) < num_cores
    )
    return rows.repartition(num_cores) if is_small else rows


def estimate_shuffle_partitions(rows: DataFrame) -> int:
    """Estimate the partition count for a shuffle that AQE cannot tune, capped at ``spark.sql.shuffle.partitions``."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(rows) // _BYTES_PER_TASK,
    )
    return min(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few report rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def side_by_side(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Submit Spark jobs for independent items concurrently and return the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``. For file sources, this is the compressed size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_auto_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


@contextmanager
def _track_scratch_dirs(made: list | None) -> Iterator[list | None]:
    token = _scratch_dirs.set(made)
    try:
        yield made
    finally:
        _scratch_dirs.reset(token)
