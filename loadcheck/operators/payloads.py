"""Parsing of fetched JSON bodies into records and messages.

Only the first JSON value in a body is used. An object yields one record, and an array of objects yields
one per element. A null or blank body and ``[]`` yield none. Anything else yields one corrupt record, so
that malformed responses are still included in every count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    forall,
    from_json,
    get_json_object,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    unhex,
    unix_millis,
    when,
)

from loadcheck.functions import json_scanner, json_text, json_values, large_json
from loadcheck.functions.buckets import utc_day
from loadcheck.functions.json_values import let
from loadcheck.functions.names import column, is_valid_topic
from loadcheck.operators.joins import lookup_join
from loadcheck.runtime import repartition_small_input

_BLANK_PATTERN = r"\A[ \t\r\n]*+\z"
_OBJECT_START_PATTERN = r"\A[ \t\r\n]*+\{"
_CLASSIFICATION_FIELDS = ("shape", "record_count", "oversized")


def classify(payloads: DataFrame) -> DataFrame:
    """Add each body's ``shape`` (failed, blank, object, array or corrupt) and ``record_count``.

    ``oversized`` flags valid bodies that exceed the limits of Spark's fast parser. Field values are not extracted.
    """
    return _with_classification(repartition_small_input(payloads))


def count_records(payloads: DataFrame) -> DataFrame:
    """Return the total number of records across all bodies as ``record_count``."""
    return classify(payloads.select("body")).agg(
        coalesce(F.sum("record_count"), lit(0)).alias("record_count")
    )


def validate(payloads: DataFrame) -> DataFrame:
    """Classify bodies and add ``trailing_text``, which flags valid bodies ending in text that ingestion ignores."""
    shape = col("shape")
    is_single_value = when(shape == "object", large_json.is_single_object("body"))
    is_single_value = is_single_value.when(
        shape == "array", large_json.is_single_array("body")
    ).otherwise(True)
    return (
        classify(payloads)
        .withColumn("trailing_text", ~is_single_value)
        .drop("oversized")
    )


def records(
    payloads: DataFrame, fields: Sequence[str] | None = None, for_printing: bool = False
) -> DataFrame:
    """Return one row per record, replacing ``body`` with ``record_no``, ``record`` and ``corrupt_body``.

    ``record`` is a VARIANT object. For a corrupt record it is null and ``corrupt_body`` holds the raw body.
    Pass the required top-level ``fields`` to support records of any size; see ``large_json.records``.
    ``for_printing`` keeps ``80.0`` from printing as ``80``, at the cost of an extra pass over the text.
    """
    text_column = "_text" if for_printing else "body"
    prepared = repartition_small_input(payloads).withColumn(
        "_text", json_values.preserve_zero_fractions(col("body"))
    )
    return _records(
        prepared,
        payloads.drop("body").columns,
        text_column,
        large_json.records(text_column, fields),
    )


def record_messages(payloads: DataFrame) -> DataFrame:
    """Return one row per record, with ``record_no``, a ``corrupt`` flag and the message in ``value``.

    A message is the record as compact JSON, with null fields omitted and value types preserved. Bodies are read
    twice, by ``fast_path_messages`` and ``verbatim_messages``; jobs with no oversized bodies need only the former.
    """
    classified = classify(payloads)
    return fast_path_messages(classified).unionByName(
        verbatim_messages(classified.filter("oversized"))
    )


def fast_path_messages(classified: DataFrame) -> DataFrame:
    """Build messages by copying JSON tokens in the JVM, skipping oversized bodies."""
    json_values.require_duplicate_keys_allowed(classified)
    body, shape = col("body"), col("shape")
    record_texts = (
        when(col("oversized"), None)
        .when(shape == "array", from_json(body, "array<string>"))
        .when(shape == "object", array(get_json_object(body, "$")))
        .when(shape == "corrupt", array(_corrupt_record()))
    )
    flagged = classified.withColumn("corrupt", shape == "corrupt")
    messages = _explode_with_record_no(
        flagged,
        flagged.drop("body", *_CLASSIFICATION_FIELDS).columns,
        record_texts,
        "value",
    )
    return messages.withColumn("value", json_values.drop_null_fields(col("value")))


def verbatim_messages(classified: DataFrame) -> DataFrame:
    """Build messages from bodies of any size, preserving field names, strings and numbers exactly as fetched."""
    is_corrupt = col("shape") == "corrupt"
    column_updates = {
        "corrupt": is_corrupt,
        "body": when(is_corrupt, _corrupt_record()).otherwise(col("body")),
    }
    bodies = (
        classified.filter(col("record_count") > 0)
        .withColumns(column_updates)
        .drop(*_CLASSIFICATION_FIELDS)
    )
    return json_scanner.scan_bodies(
        bodies, json_scanner.messages, "record_no int, value string"
    )


def preview_messages(payloads: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` fast-path messages for display, reading only as many bodies as needed."""
    return (
        fast_path_messages(_with_classification(payloads.select("body")))
        .select("value")
        .limit(limit)
    )


def inferred_messages(payloads: DataFrame) -> DataFrame:
    """Like ``record_messages``, but with fields sorted and typed using a schema inferred per body.

    Within a body, integers mixed with other numbers widen to doubles, and any other type conflict yields strings.
    """
    return _explode_texts(payloads, json_text.inferred_messages, "value")


def salvage_records(payloads: DataFrame) -> DataFrame:
    """Recover every complete object into ``record_text``, even from truncated, mixed or line-delimited bodies."""
    return _explode_texts(payloads, json_text.complete_objects, "record_text")


def record_contents(payloads: DataFrame) -> DataFrame:
    """Return each record's ``record_no`` and ``content`` digest, as computed by ``json_text.record_contents``."""
    return _explode_texts(payloads, json_text.record_contents, "content").withColumn(
        "content", unhex("content")
    )


def schema_drift(payloads: DataFrame) -> DataFrame:
    """Report the record count and first and last seen times per feed, top-level field and JSON type."""
    payloads = payloads.select("feed_id", "fetched_at", "body")
    fast_path_types = (
        _records(
            repartition_small_input(payloads),
            ["feed_id", "fetched_at"],
            "body",
            if_oversized=lit(None),
        )
        .select(
            "*",
            explode(col("record").try_cast("map<string, variant>")).alias(
                "field_name", "value"
            ),
        )
        .select(
            "feed_id",
            "fetched_at",
            "field_name",
            json_values.json_type(col("value")).alias("json_type"),
        )
    )
    oversized = classify(payloads).filter("oversized").drop(*_CLASSIFICATION_FIELDS)
    oversized_types = json_scanner.scan_bodies(
        oversized, json_scanner.field_types, "field_name string, json_type string"
    )
    return (
        fast_path_types.union(oversized_types)
        .groupBy("feed_id", "field_name", "json_type")
        .agg(
            count("*").alias("record_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def fetch_health(payloads: DataFrame) -> DataFrame:
    """Count fetches, errors by type and records per feed and UTC day."""
    shape = col("shape")
    return (
        validate(payloads.select("feed_id", "fetched_at", "body"))
        .groupBy("feed_id", utc_day(unix_millis("fetched_at")).alias("fetch_day"))
        .agg(
            count("*").alias("fetch_count"),
            *(
                count_if(shape == error_type).alias(f"{error_type}_count")
                for error_type in ("failed", "blank", "corrupt")
            ),
            count_if("trailing_text").alias("partly_read_count"),
            F.sum("record_count").alias("record_count"),
        )
    )


def route(payloads: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add the ``topic`` of each payload's feed, and a ``reason`` if the payload cannot be published.

    The join is skew-aware, so a high-volume feed stays distributed across partitions.
    """
    topic = col("topic")
    reason = when(topic.isNull(), "unknown_feed").when(
        ~is_valid_topic(topic), "invalid_topic"
    )
    return lookup_join(
        payloads, feeds.select("feed_id", "topic"), ["feed_id"], "left"
    ).withColumn("reason", reason)


def _with_classification(payloads: DataFrame) -> DataFrame:
    classified = payloads.withColumn(
        "_verdict", let(large_json.parse_outline_fast("body"), _classification_struct)
    )
    return classified.select("*", "_verdict.*").drop("_verdict")


def _classification_struct(fast_outline: Column) -> Column:
    """Build a struct of ``_CLASSIFICATION_FIELDS``. Only bodies rejected by the fast parser are reparsed."""
    body = col("body")

    def classify_outline(outline: Column) -> Column:
        is_valid = forall(outline, lambda element: element.isNotNull()).eqNullSafe(True)
        shape = (
            when(body.isNull(), "failed")
            .when(
                is_valid & (size(outline) == 1) & body.rlike(_OBJECT_START_PATTERN),
                "object",
            )
            .when(is_valid, "array")
            .when(body.rlike(_BLANK_PATTERN), "blank")
            .otherwise("corrupt")
        )
        record_count = (
            when(is_valid, size(outline))
            .when(shape == "corrupt", 1)
            .otherwise(0)
            .cast("bigint")
        )
        field_values = shape, record_count, is_valid & fast_outline.isNull()
        return struct(
            *(
                value.alias(name)
                for value, name in zip(field_values, _CLASSIFICATION_FIELDS)
            )
        )

    return let(
        coalesce(fast_outline, large_json.parse_outline("body")), classify_outline
    )


def _records(
    payloads: DataFrame, keep_columns: list[str], text_column: str, if_oversized: Column
) -> DataFrame:
    """Parse, classify and split each body in a single expression to avoid copying it between steps."""

    def split_records(value: Column) -> Column:
        def build_record_array(classification: Column) -> Column:
            return (
                when(classification["oversized"], if_oversized)
                .when(
                    classification["shape"] == "array", value.try_cast("array<variant>")
                )
                .when(classification["shape"] == "object", array(value))
                .when(
                    classification["shape"] == "corrupt",
                    array(lit(None).cast("variant")),
                )
            )

        # The cast turns every element that is not an object into null.
        outline = when(json_values.is_object(value), array(struct())).otherwise(
            value.try_cast("array<struct<>>")
        )
        return let(let(outline, _classification_struct), build_record_array)

    def with_corrupt_body(record: Column) -> Column:
        return struct(
            when(record.isNull(), col("body")).alias("corrupt_body"),
            record.alias("record"),
        )

    json_values.require_duplicate_keys_allowed(payloads)
    parsed_records = transform(
        let(large_json.parse_variant_fast(text_column), split_records),
        with_corrupt_body,
    )
    return (
        _explode_with_record_no(payloads, keep_columns, parsed_records, "_found")
        .select("*", "_found.*")
        .drop("_found")
    )


def _corrupt_record() -> Column:
    return to_json(struct(col("body").alias(json_text.CORRUPT_FIELD)))


def _explode_texts(
    payloads: DataFrame, parse_body: Callable[[str], list[str]], output_column: str
) -> DataFrame:
    return _explode_with_record_no(
        repartition_small_input(payloads),
        payloads.drop("body").columns,
        json_text.per_body(parse_body, col("body")),
        output_column,
    )


def _explode_with_record_no(
    rows: DataFrame, keep_columns: list[str], items: Column, output_column: str
) -> DataFrame:
    exploded = rows.select(
        *map(column, keep_columns), posexplode(items).alias("record_no", output_column)
    )
    return exploded.withColumn("record_no", col("record_no") + 1)
