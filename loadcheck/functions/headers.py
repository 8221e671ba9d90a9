"""Column expressions for building and reading string-valued message headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_position, get, lit, struct


def headers(**values: Column) -> Column:
    """Build an array of message headers, encoding each value as a UTF-8 string."""
    encoded_values = {
        key: value.cast("string").cast("binary") for key, value in values.items()
    }
    return array(
        *(
            struct(lit(key).alias("key"), value.alias("value"))
            for key, value in encoded_values.items()
        )
    )


def get_header(key: str) -> Column:
    """Return a record's header value as a string, or null if the header is missing."""
    return get(
        "headers.value", (array_position("headers.key", key) - 1).cast("int")
    ).cast("string")
