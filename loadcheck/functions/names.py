"""Helpers for quoting, validating and generating column, topic, table and batch names."""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

# Valid Kafka topic names.
_TOPIC_PATTERN = "[A-Za-z0-9._-]{1,249}"
# Table names that every Spark catalog accepts unquoted, with optional database and catalog.
_TABLE_PATTERN = r"[A-Za-z0-9_]{1,128}(\.[A-Za-z0-9_]{1,128}){0,2}"
# Batch and run IDs, which are used in directory and partition names.
_BATCH_ID_PATTERN = "[A-Za-z0-9][A-Za-z0-9._-]{0,127}"


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column whose name may contain special characters."""
    return col(quoted(name))


def is_valid_topic(topic: Column) -> Column:
    """Check whether a value is a valid Kafka topic name. Null is invalid."""
    return coalesce(topic.rlike(rf"\A{_TOPIC_PATTERN}\z"), lit(False))


def validate_topic_name(name: str) -> str:
    """Return ``name`` if it is a valid topic name, else raise ``ValueError``."""
    return _validate_name("topic name", _TOPIC_PATTERN, name)


def validate_table_name(name: str) -> str:
    """Return ``name`` if it is a valid table name, else raise ``ValueError``."""
    return _validate_name("table name", _TABLE_PATTERN, name)


def validate_batch_id(name: str) -> str:
    """Return ``name`` if it is a valid batch or run ID, else raise ``ValueError``."""
    return _validate_name("batch id", _BATCH_ID_PATTERN, name)


def generate_unique_id(prefix: str) -> str:
    """Generate a unique batch or run ID that starts with ``prefix``."""
    return f"{validate_batch_id(prefix)}-{uuid.uuid4().hex}"


def short_digest(text: str) -> str:
    """Return the first 16 hex digits of the text's SHA-256 hash, for use in identifiers."""
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def table_for_topic(topic: str) -> str:
    """Return the name of the table that stores a topic.

    Catalogs are case-insensitive and reject most punctuation, so a name that needs sanitizing gets a
    hash suffix to prevent collisions between topics such as ``a.b``, ``a-b`` and ``A_B``.
    """
    sanitized = re.sub("[^a-z0-9_]", "_", topic.lower())[:100]
    if sanitized and sanitized == topic:
        return sanitized
    return f"{sanitized}_{short_digest(topic)}"


def _validate_name(label: str, pattern: str, name: str) -> str:
    if not re.fullmatch(pattern, name):
        raise ValueError(f"invalid {label} {name!r}: it must match {pattern}")
    return name
