"""Incremental deduplication of lines shared by many documents, such as menus and licence notices.

A line's key is its ASCII-lowercased text with leading and trailing ASCII whitespace removed. Each batch is
anti-joined with the sorted runs of all previously seen keys. Each new key is permanently assigned to the
largest ``doc_id`` in the batch that contains it. Occurrences in other documents are recorded as duplicates
in the ``repeats`` table, and are dropped once the key appears in enough documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    lit,
    percentile_approx,
)
from xxhash import xxh3_128_digest

from loadcheck.llm.arrays import (
    ByteStringArray,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from loadcheck.llm.frames import (
    ROW_KEY,
    append_columns,
    select_keyed_texts,
    map_blocks,
    pack_documents,
    stage,
    unpack_documents,
)
from loadcheck.llm.line_runs import LINE_HASH_COLUMNS, SortedRuns
from loadcheck.operators.joins import salted_join
from loadcheck.runtime import repartition_small_input
from loadcheck.sources.batched import BatchedTable
from loadcheck.sources.workspace import Workspace

_LINE_SCHEMA = "id_key long, text_hash long, line_no int, hash_high long, hash_low long"
_WHITESPACE = " \t\n\v\f\r"
_BLOCK_BYTES = 1 << 22


class LineIndex:
    """An incremental index of the lines in a corpus, stored in one catalog database.

    Keys shorter than ``min_length`` code points are never indexed or dropped. Always reopen an index with
    the same ``buckets`` and ``min_length``.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        buckets: int,
        min_length: int = 20,
        fan_in: int = 3,
    ):
        self.runs = SortedRuns(spark, database, buckets, fan_in)
        self.repeats = BatchedTable.ensure(spark, f"{database}.repeats", _LINE_SCHEMA)
        self.min_length = min_length

    def add_documents(self, docs: DataFrame, batch_no: int) -> None:
        """Index the next batch, numbered from 0. Retries are idempotent and complete a partially indexed batch."""
        self.add_lines(stage(hash_lines(docs, self.min_length)), batch_no)

    def add_lines(self, lines: DataFrame, batch_no: int) -> None:
        """Index a batch of line hashes produced by ``hash_lines``."""
        if batch_no and not self.repeats.has_batch(str(batch_no - 1)):
            raise ValueError(
                f"batch {batch_no - 1} has to be added before batch {batch_no}"
            )
        if batch_no == self.runs.batch_count():
            self.runs.compact()
            self.runs.add_unseen(
                lines.groupBy(*LINE_HASH_COLUMNS).agg(F.max("id_key").alias("id_key"))
            )
        # Including the id in the join key avoids skew from lines that appear in most documents.
        duplicates = lines.join(
            self.runs.entries_with(batch_no), [*LINE_HASH_COLUMNS, "id_key"], "anti"
        )
        self.repeats.append(duplicates, str(batch_no))

    def common_lines(self, min_documents: int) -> DataFrame:
        """Return each document's ``line_nos`` to drop: duplicates of keys in at least ``min_documents`` documents."""
        duplicates = self.repeats.read()
        doc_counts = duplicates.groupBy(*LINE_HASH_COLUMNS).agg(
            (count_distinct("id_key") + 1).alias("documents")
        )
        common_keys = stage(
            doc_counts.filter(col("documents") >= min_documents).select(
                LINE_HASH_COLUMNS
            )
        )
        lines_to_drop = salted_join(duplicates, common_keys, LINE_HASH_COLUMNS, "semi")
        return stage(
            lines_to_drop.groupBy(*ROW_KEY).agg(
                collect_set("line_no").alias("line_nos")
            )
        )


def deduplicate_lines(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    num_batches: int = 5,
    fan_in: int = 3,
) -> DataFrame:
    """Drop lines whose key appears in at least ``min_documents`` documents, except in the largest such ``doc_id``.

    The corpus is indexed in batches of descending id; ``num_batches`` does not affect the result. See
    ``drop_lines`` for the output format. Rows that share an id count as one document, and null is the smallest id.
    """
    spark = docs.sparkSession
    lines = hash_lines(docs, min_length)
    lines = stage(
        lines.withColumn("batch_no", _batch_by_descending_id(docs, num_batches)),
        ["batch_no"],
    )
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with Workspace(spark) as workspace:
        index = LineIndex(spark, workspace.database, buckets, min_length, fan_in)
        for batch_no in range(num_batches):
            index.add_lines(
                lines.filter(col("batch_no") == batch_no).drop("batch_no"), batch_no
            )
        return drop_lines(docs, index.common_lines(min_documents))


def hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the ``ROW_KEY``, zero-based ``line_no`` and key hash of each line.

    Lines whose key is shorter than ``min_length`` code points are skipped.
    """

    def hash_keys(block: pa.RecordBatch) -> list:
        lines, offsets = _split_lines(block["text"])
        keys = pc.ascii_lower(pc.ascii_trim(lines, _WHITESPACE))
        line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        hashes = np.frombuffer(
            b"".join(map(xxh3_128_digest, ByteStringArray.of(keys.take(line_indices)))),
            "<i8",
        )
        row_ids = offsets_to_segment_ids(offsets)[line_indices]
        return [
            *block.select(ROW_KEY).take(row_ids).columns,
            line_indices - offsets[row_ids],
            hashes[::2],
            hashes[1::2],
        ]

    return map_blocks(
        repartition_small_input(select_keyed_texts(docs)),
        hash_keys,
        _LINE_SCHEMA,
        _BLOCK_BYTES,
    )


def drop_lines(docs: DataFrame, common_lines: DataFrame) -> DataFrame:
    """Remove ``common_lines`` from ``text`` and add ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are split on line feeds. Null or empty text counts as one empty line and is left unchanged. If
    every line is removed, the text becomes an empty string.
    """
    marked_docs = unpack_documents(
        salted_join(pack_documents(docs), common_lines, ROW_KEY, "left"),
        n_dropped=col("line_nos"),
    )
    schema = "text string, n_lines long, n_dropped long"
    return append_columns(
        marked_docs, ["text", "n_dropped"], _remove_lines, schema, _BLOCK_BYTES
    )


def _batch_by_descending_id(docs: DataFrame, num_batches: int) -> Column:
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = (
        select_keyed_texts(docs).agg(percentile_approx("id_key", quantiles)).first()[0]
        or []
    )
    return sum(((col("id_key") <= bound).cast("int") for bound in bounds[:-1]), lit(0))


def _split_lines(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flattened array of all lines and each text's offsets into it."""
    lines = pc.split_pattern(pc.fill_null(column, ""), "\n")
    return lines.flatten(), lengths_to_offsets(pc.list_value_length(lines).to_numpy())


def _remove_lines(column: pa.Array, line_nos: pa.Array) -> list:
    lines, offsets = _split_lines(column)
    n_dropped = pc.fill_null(pc.list_value_length(line_nos), 0).to_numpy()
    keep_mask = np.ones(len(lines), bool)
    keep_mask[np.repeat(offsets[:-1], n_dropped) + line_nos.flatten().to_numpy()] = (
        False
    )
    remaining_lines = pa.LargeListArray.from_arrays(
        lengths_to_offsets(segment_sums(keep_mask, offsets)), lines.filter(keep_mask)
    )
    cleaned_texts = pc.binary_join(remaining_lines, pa.scalar("\n", column.type))
    return [
        pc.if_else(column.is_null(), column, cleaned_texts),
        np.diff(offsets),
        n_dropped,
    ]
