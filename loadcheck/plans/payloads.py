"""Validation, parsing and schema inference for the response bodies in ``api_payloads``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcheck.jobs.ingest import classify_and_quarantine_payloads
from loadcheck.operators import claims, inference, payloads
from loadcheck.sources import dataset
from loadcheck.sources.workspace import Workspace


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every payload, and quarantine those that are malformed or would be only partially parsed."""
    classified_df = classify_and_quarantine_payloads(
        _payloads(spark, data_dir), Workspace(spark).table("quarantine")
    )
    return classified_df.select("payload_id", "shape", "record_count", "trailing_text")


def feed_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed fetches and unusable responses per feed and day, to identify unhealthy endpoints."""
    return payloads.fetch_health(_payloads(spark, data_dir))


def infer_payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every field path from all payloads."""
    return inference.infer_field_types(_payloads(spark, data_dir))


def read_inferred_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every record as a typed row, using the schema inferred from all payloads."""
    return inference.read_json_records(_payloads(spark, data_dir))


def parse_claim_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every record with the explicit claim schema, retaining corrupt payloads so they can be counted."""
    return claims.parse_claim_records(_payloads(spark, data_dir))


def salvage_payload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the raw text of every complete record, including those that standard ingestion drops."""
    recovered_df = payloads.salvage_records(
        _payloads(spark, data_dir).select("payload_id", "body")
    )
    parsed_df = claims.with_record(recovered_df, "record_text")
    return parsed_df.select(*recovered_df.columns, claims.claim_field("claim_id"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per feed: when each field was added, was removed or changed type."""
    return payloads.schema_drift(_payloads(spark, data_dir))


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.read(spark, data_dir, "api_payloads")
