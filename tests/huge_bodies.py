"""Payload bodies over 128 MiB, read in a separate SparkSession with a small heap. All claims are synthetic."""

from __future__ import annotations

import sys
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from loadcheck.operators import payloads
from tests.support import write_parquet_file


def _round_trip_body(spark: SparkSession, path: Path, body: str) -> DataFrame:
    write_parquet_file(path, [(body,)], "body string")
    return spark.read.parquet(str(path))
