"""Helpers for running vectorised code on DataFrames and joining the results back to their documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, shiftrightunsigned, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadcheck.functions.names import column
from loadcheck.llm.arrays import ByteStringArray, split_by_size, find_segment_offsets
from loadcheck.runtime import materialize, materialize_step, session_settings

# Composite key, since ids may be null or duplicated. Rows that match on both columns get the same results.
ROW_KEY = ["id_key", "text_hash"]
_NULL_ID_KEY = -(1 << 63)

# Vectorised code is several times faster on blocks that fit in the CPU cache.
BLOCK_BYTES = 1 << 18
_ROW_OVERHEAD_BYTES = 128

_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each running task holds two off-heap copies of a batch: one in the JVM and one in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize an intermediate result to shared storage and clean up its upstream shuffle files."""
    with session_settings(rows.sparkSession, _STAGE_SETTINGS):
        return materialize(rows, partition_by)


def staged(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to ``stage`` its result and then delete any intermediate results it wrote."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        return materialize_step(partial(step, *args, **kwargs), stage)

    return wrapper


def select_keyed_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each document's ``ROW_KEY``, text and any ``extra_cols``."""
    return docs.select(*_row_key_columns(), "text", *extra_cols)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Select each document's ``ROW_KEY`` and nest all its columns in a ``doc`` struct to avoid name collisions."""
    return docs.select(*_row_key_columns(), F.struct("*").alias("doc"))


def hash_uniform(*cols: str | Column) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 12) / 2.0**52


def sample_rows(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Sample at most ``count`` rows by the hash of ``key``, in pseudorandom order.

    A limit alone would send ``count`` rows from every task to a single task, so the input is first
    filtered to a modest oversample.
    """
    fraction = (2 * count + 100) / max(rows.count(), 1)
    return (
        rows.where(hash_uniform(key) < fraction)
        .orderBy(hash_uniform(key), key)
        .limit(count)
    )


def unused_column_name(rows: DataFrame) -> str:
    """Return a name that does not collide with any existing column."""
    return "_" * (max(map(len, rows.columns)) + 1)


def unpack_documents(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``doc`` struct and append ``results``, dropping any fields with the same names."""
    names = [
        name
        for name in rows.schema["doc"].dataType.names
        if name.lower() not in map(str.lower, results)
    ]
    return rows.select(
        *(F.col("doc")[name].alias(name) for name in names),
        *(value.alias(name) for name, value in results.items()),
    )


def iter_blocks(
    batches: Iterable[pa.RecordBatch], text: str, size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks with about ``size`` bytes in the column named by ``text``."""
    for batch in batches:
        for start, end in split_by_size(
            ByteStringArray.of(batch[text]).lengths + _ROW_OVERHEAD_BYTES, size
        ):
            yield batch.slice(start, end - start)


def map_blocks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks sized by the ``text`` column. It returns columns with any number of rows."""
    return map_batches(
        rows, lambda batches: map(func, iter_blocks(batches, "text", size)), schema
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Repartition by integer keys and apply ``func`` to batches of complete groups, sorted by key.

    This avoids per-group call overhead when there are many small groups. The caller must bound the group size.
    """

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            last_group_start = find_segment_offsets(
                *(batch[key].to_numpy() for key in keys)
            )[-2]
            pending_group = batch.slice(last_group_start)
            if last_group_start:
                yield from func(batch.slice(0, last_group_start))
        if pending_group is not None:
            yield from func(pending_group)

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(
        rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys),
        process_partition,
        schema,
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It yields one sequence of columns per output batch."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)
    return rows.mapInArrow(
        lambda batches: (
            _to_record_batch(cols, arrow_schema) for cols in func(batches)
        ),
        struct,
    )


def append_columns(
    rows: DataFrame,
    input_cols: Sequence[str | Column],
    func: Callable[..., Sequence],
    schema: str,
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Append the columns that ``func`` computes from blocks of ``input_cols``. The first input must be text."""
    new_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(new_schema)
    names = [
        name
        for name in rows.columns
        if name.lower() not in map(str.lower, new_schema.names)
    ]
    extra_cols = [
        col for col in input_cols if not (isinstance(col, str) and col in names)
    ]
    # Positional aliases avoid name collisions. A pass-through column that is also an input is serialised only once.
    input_df = rows.select(*map(column, names), *extra_cols)
    input_df = input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns))))
    extra_names = iter(input_df.columns[len(names) :])
    input_names = [
        f"_{names.index(x)}" if isinstance(x, str) and x in names else next(extra_names)
        for x in input_cols
    ]
    passthrough = input_df.columns[: len(names)]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, input_names[0], size):
            results = _to_record_batch(
                func(*(block[name] for name in input_names)), arrow_schema
            )
            yield pa.record_batch(
                [*block.select(passthrough).columns, *results.columns],
                [*passthrough, *arrow_schema.names],
            )

    result_df = input_df.mapInArrow(
        process_partition,
        StructType([*input_df.schema.fields[: len(names)], *new_schema.fields]),
    )
    return result_df.toDF(*names, *new_schema.names)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def _row_key_columns() -> list[Column]:
    id_key = coalesce(F.col("doc_id").cast("long"), lit(_NULL_ID_KEY))
    return [id_key.alias("id_key"), xxhash64("text").alias("text_hash")]
