"""HTTP source that fetches a table of URLs on the executors."""

from __future__ import annotations

import http.client
import sys
import urllib.parse
import urllib.request
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from loadcheck.sources import warehouse

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEB_SCHEMES = ("http", "https")

# URLs fetched per connection before the responses are yielded, which bounds a task's memory use.
_FETCHES_PER_CONNECTION = 8


def fetch_payloads(
    urls: DataFrame,
    table: str,
    url_column: str = "url",
    timeout: float = 30.0,
    schemes: Collection[str] = WEB_SCHEMES,
    num_tasks: int | None = None,
    connections_per_task: int = 4,
    run_id: str = "fetch",
) -> DataFrame:
    """GET every URL once, without authentication, pagination or retries, and write the responses to ``table``.

    The result is read from that table, so downstream steps never refetch. It has the columns of
    ``urls`` plus ``body``, ``error`` and ``fetched``. A failed fetch has a null body and does not
    affect the others. URLs are untrusted input, so other schemes, such as ``file``, must be listed in ``schemes``.
    Concurrent requests are limited to ``num_tasks`` (one per core by default) times ``connections_per_task``.
    """
    spark = urls.sparkSession
    schema = StructType(
        [
            *urls.schema,
            StructField("body", StringType()),
            StructField("error", StringType()),
        ]
    )
    chunk_size = connections_per_task * _FETCHES_PER_CONNECTION

    def fetch(url: str | None) -> tuple[str | None, str | None]:
        return _fetch_url(url, timeout, schemes)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(connections_per_task) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk_size):
                    chunk = batch.slice(start, chunk_size)
                    bodies, errors = zip(
                        *pool.map(fetch, chunk[url_column].to_pylist())
                    )
                    chunk = chunk.append_column("body", pa.array(bodies, pa.string()))
                    yield chunk.append_column("error", pa.array(errors, pa.string()))

    # URLs are small but slow to fetch, so size-based input splits do not reflect the workload.
    repartitioned_df = urls.repartition(
        num_tasks or spark.sparkContext.defaultParallelism
    )
    responses = repartitioned_df.mapInArrow(fetch_batches, schema).withColumn(
        "fetched", col("error").isNull()
    )
    warehouse.overwrite_table(responses, table, run_id=run_id)
    return warehouse.read_table(spark, table)


def _fetch_url(
    url: str | None, timeout: float, schemes: Collection[str]
) -> tuple[str | None, str | None]:
    """Return ``(body, None)`` on success or ``(None, error_message)`` on failure."""
    try:
        if urllib.parse.urlsplit(url or "").scheme not in schemes:
            return None, f"the URL's scheme is not one of {', '.join(schemes)}"
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return (
                response.read().decode(
                    response.headers.get_content_charset("utf-8"), "replace"
                ),
                None,
            )
    except (OSError, ValueError, LookupError, http.client.HTTPException) as error:
        return None, f"{type(error).__name__}: {error}"
