"""Test each exact query against a SQL or brute-force reference on sample, edge-case and empty tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter
from pathlib import Path

import pytest

from loadcheck.cli.queries import QUERIES
from loadcheck.plans import (
    claims,
    claims_sql,
    ingest,
    ingest_sql,
    loads,
    loads_sql,
    payloads,
    reconciliation,
    reconciliation_sql,
    schedules,
    schedules_sql,
    streams,
    streams_sql,
    topics,
    topics_sql,
    upkeep,
    upkeep_sql,
    wide_tables,
    wide_tables_sql,
)
from tests import brute_force
from tests.support import assert_rows_equal, collect, physical_plan

SQL_REFERENCE_QUERIES = {
    upkeep.expire_table_versions: upkeep_sql.VERSIONS_AFTER_EXPIRY_SQL,
    upkeep.partitioned_table_refresh: upkeep_sql.PARTITION_ACTIONS_SQL,
    upkeep.table_version_changes: upkeep_sql.VERSION_CHANGES_SQL,
    upkeep.restore_table_version: upkeep_sql.RESTORED_PEOPLE_SQL,
    upkeep.load_change_history: upkeep_sql.CHANGE_HISTORY_SQL,
    upkeep.bulk_load_wide_table: upkeep_sql.PEOPLE_AS_CELLS_SQL,
    schedules.load_topic_offset_ranges: schedules_sql.LOADED_OFFSET_RANGES,
    loads.check_full_load: loads_sql.FULL_LOAD_CHECK,
    loads.check_incremental_load: loads_sql.INCREMENTAL_LOAD_CHECK,
    loads.warehouse_table_read: loads_sql.WAREHOUSE_ROWS,
    loads.warehouse_count_above_mark: loads_sql.WAREHOUSE_COUNT_ABOVE_WATERMARK,
    loads.source_row_count: loads_sql.SOURCE_ROW_COUNT,
    loads.rows_above_mark: loads_sql.ROWS_ABOVE_WATERMARK,
    loads.preview_new_rows: loads_sql.NEW_ROWS_PREVIEW,
    loads.suffix_columns: loads_sql.SUFFIXED_COLUMNS,
    loads.full_load_overwrite: loads_sql.SOURCE_ROWS,
    loads.multi_table_full_load: loads_sql.SALES_TABLE_COUNTS,
    loads.incremental_load_append: loads_sql.TABLE_AFTER_APPEND,
    loads.incremental_load_daily: loads_sql.DAILY_LOAD_REPORT,
    loads.merge_extracts_upsert: loads_sql.TABLE_AFTER_MERGE,
    loads.warehouse_repair: loads_sql.REPAIRED_KEYS,
    reconciliation.load_counts_by_key_range: reconciliation_sql.COUNTS_BY_KEY_RANGE,
    reconciliation.load_mismatch_drilldown: reconciliation_sql.MISMATCH_DRILLDOWN,
    reconciliation.load_control_totals: reconciliation_sql.CONTROL_TOTALS,
    reconciliation.load_key_diff: reconciliation_sql.KEY_DIFFERENCES,
    reconciliation.load_row_diff: reconciliation_sql.ROW_DIFFERENCES,
    reconciliation.load_column_mismatches: reconciliation_sql.COLUMN_MISMATCHES,
    reconciliation.load_profile_comparison: reconciliation_sql.PROFILE_COMPARISON,
    reconciliation.load_reload_ranges: reconciliation_sql.RELOAD_RANGES,
    reconciliation.learned_load_rules: reconciliation_sql.RULE_VIOLATIONS,
    reconciliation.duplicate_key_occurrences: reconciliation_sql.DUPLICATE_KEY_OCCURRENCES,
    reconciliation.source_wide_copy_check: reconciliation_sql.WIDE_COPY_DIFFERENCES,
    reconciliation.wide_copy_value_check: reconciliation_sql.WIDE_COPY_MISMATCHES,
    ingest.publish_table_rows: ingest_sql.PUBLISHED_PEOPLE,
    ingest.topic_to_cell_store: ingest_sql.STORED_CELLS,
    ingest.store_then_audit: ingest_sql.STORED_TOPIC_FINDINGS,
    topics.read_topic_messages: topics_sql.DECODED_MESSAGES_SQL,
    topics.message_row_keys: topics_sql.MESSAGE_ROW_KEYS_SQL,
    topics.row_key_collisions: topics_sql.ROW_KEY_COLLISIONS_SQL,
    topics.topic_offset_audit: topics_sql.OFFSET_AUDIT_SQL,
    topics.topic_duplicate_messages: topics_sql.DUPLICATE_MESSAGES_SQL,
    topics.ingest_volume_anomalies: topics_sql.VOLUME_CHECKS_SQL,
    claims.topic_store_reconcile: claims_sql.LOG_AND_STORE_DIFFERENCES,
    claims.ingest_store_lag: claims_sql.STORE_LAG,
    claims.stored_row_key_check: claims_sql.ROW_KEY_PROBLEMS,
    claims.claim_store_deduplicate: claims_sql.DEDUPLICATED_MESSAGES,
    claims.claim_store_backfill: claims_sql.BACKFILLED_PUTS,
    claims.row_key_range_scan: claims_sql.CELLS_IN_KEY_RANGE,
    wide_tables.wide_table_row_count: wide_tables_sql.ROW_COUNTS_SQL,
    wide_tables.wide_table_audit: wide_tables_sql.SCAN_FINDINGS_SQL,
    wide_tables.cell_store_audit: wide_tables_sql.STORE_FINDINGS_SQL,
    wide_tables.scan_wide_rows: wide_tables_sql.SCANNED_ROWS_SQL,
    wide_tables.put_cells_upsert: wide_tables_sql.CURRENT_CELLS_SQL,
    wide_tables.cell_store_compaction: wide_tables_sql.COMPACTION_REPORT_SQL,
    wide_tables.cell_changes_since_mark: wide_tables_sql.CHANGED_CELLS_SQL,
    wide_tables.cell_column_profile: wide_tables_sql.COLUMN_PROFILE_SQL,
    wide_tables.rows_missing_required_cells: wide_tables_sql.ROWS_MISSING_REQUIRED_CELLS_SQL,
    wide_tables.largest_wide_rows: wide_tables_sql.LARGEST_ROWS_SQL,
    wide_tables.non_empty_wide_rows: wide_tables_sql.NON_EMPTY_ROWS_SQL,
    wide_tables.decode_wide_cells: wide_tables_sql.DECODED_CELLS_SQL,
    wide_tables.empty_wide_cells: wide_tables_sql.EMPTY_SCANNED_CELLS_SQL,
    wide_tables.wide_row_ordinals: wide_tables_sql.ROW_ORDINALS_SQL,
    wide_tables.duplicate_row_conflicts: wide_tables_sql.ROW_CONFLICTS_SQL,
    wide_tables.wide_rows_to_table: wide_tables_sql.TYPED_PEOPLE_SQL,
    streams.stream_topic_silences: streams_sql.TOPIC_SILENCES,
    streams.stream_offset_gaps: streams_sql.OFFSET_GAPS_SQL,
    streams.stream_empty_cell_monitor: streams_sql.EMPTY_CELLS_SQL,
}

PYTHON_REFERENCE_QUERIES = [
    upkeep.load_claims_with_person_as_of,
    upkeep.propagate_source_deletes,
    schedules.publish_runs_with_ledger,
    schedules.load_evolving_schema,
    payloads.payload_validation,
    payloads.feed_fetch_health,
    payloads.infer_payload_schema,
    payloads.parse_claim_records,
    payloads.salvage_payload_records,
    payloads.payload_schema_drift,
    ingest.publish_inferred_messages,
    ingest.ingest_rerun_report,
    topics.ingest_count_check,
    claims.claim_delivery_trace,
    claims.claims_without_person,
    claims.claims_table_from_store,
    claims.stored_claim_field_audit,
    streams.stream_claims_upsert,
    streams.stream_delivery_alerts,
    streams.stream_hourly_topic_health,
]

INDIVIDUALLY_TESTED_QUERIES = [
    schedules.republish_lost_records,
    loads.load_check_suite,
    reconciliation.load_checksums_by_key_range,
    ingest.ingest_claims,
    streams.stream_payloads_to_topic,
    streams.stream_distinct_messages,
]


@pytest.fixture(scope="module")
def result_of(spark, tables):
    """Provide query results, prefetched in threads because Spark planning dominates the runtime of small queries."""

    def run_query(query):
        result_df = query(spark, tables.folder)
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
            physical_plan(result_df),
        )
        return result_df.toArrow()

    pool = ThreadPoolExecutor(6)
    futures = {
        query: pool.submit(run_query, query)
        for query in [
            *SQL_REFERENCE_QUERIES,
            *PYTHON_REFERENCE_QUERIES,
            *INDIVIDUALLY_TESTED_QUERIES,
        ]
    }
    yield lambda query: (
        run_query(query) if futures[query].cancel() else futures[query].result()
    )
    pool.shutdown(cancel_futures=True)


def with_message_reread(row):
    return row | {"message": brute_force.canonicalize_message(row["message"])}


@pytest.mark.parametrize(
    "query", SQL_REFERENCE_QUERIES, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(result_of, tables, query):
    result = result_of(query)
    expected = tables.sql(SQL_REFERENCE_QUERIES[query])
    assert result.column_names == expected.column_names
    assert_rows_equal(result, expected)


@pytest.mark.parametrize(
    "query", PYTHON_REFERENCE_QUERIES, ids=lambda query: query.__name__
)
def test_query_matches_brute_force(result_of, tables, query):
    assert_rows_equal(result_of(query), getattr(brute_force, query.__name__)(tables))


def test_check_suite_continues_after_missing_table(result_of, tables):
    report = collect(result_of(loads.load_check_suite))
    (error_row,) = [row for row in report if row["check_name"] == "missing_target"]
    assert (
        error_row["status"],
        error_row["source_count"],
        error_row["target_count"],
    ) == ("error", None, None)
    assert "not_loaded" in error_row["error"]
    assert_rows_equal(
        [row for row in report if row is not error_row],
        tables.sql(loads_sql.READABLE_CHECKS),
    )


def test_checksums_match_iff_rows_match(result_of, tables):
    key_ranges = collect(result_of(reconciliation.load_checksums_by_key_range))
    for row in key_ranges:
        source_checksum = row.pop("source_checksum")
        target_checksum = row.pop("target_checksum")
        assert (source_checksum == target_checksum) == (row["status"] == "pass")
        assert (source_checksum is None, target_checksum is None) == (
            row["source_count"] == 0,
            row["target_count"] == 0,
        )
    assert_rows_equal(key_ranges, tables.sql(reconciliation_sql.CONTENTS_BY_KEY_RANGE))


def test_ingest_stores_one_row_per_record(result_of, tables):
    stored_rows = collect(result_of(ingest.ingest_claims))
    assert len({row["row_key"] for row in stored_rows}) == len(stored_rows)
    for row in stored_rows:
        assert re.match(
            rf"[0-9]+-{brute_force.string_hash(row['message'])}-", row["row_key"]
        )
    expected = [
        (
            "cf",
            "column",
            brute_force.to_canonical_json(record.plain()),
            brute_force.claim_id(record),
            not record.spelling,
        )
        for payload in tables.rows("api_payloads")
        for record in brute_force.parse_all_records(payload["body"])
    ]
    assert_rows_equal(
        [list(row.values())[1:] for row in map(with_message_reread, stored_rows)],
        expected,
    )


def test_stream_publishes_each_record_to_its_topic(result_of, tables):
    published_rows = collect(result_of(streams.stream_payloads_to_topic))
    assert_rows_equal(
        map(with_message_reread, published_rows), brute_force.routed_messages(tables)
    )


def test_republishes_only_lost_records(result_of, tables):
    published_rows = collect(result_of(schedules.republish_lost_records))
    assert_rows_equal(
        map(with_message_reread, published_rows), brute_force.lost_messages(tables)
    )


def test_stream_deduplicates_messages(result_of, tables):
    deduplicated_rows = collect(result_of(streams.stream_distinct_messages))
    records = [
        record
        for record in tables.rows("topic_records")
        if record["msg_value"] is not None
    ]
    get_dedup_key = itemgetter("topic", "msg_value")
    assert_rows_equal(
        map(get_dedup_key, deduplicated_rows), set(map(get_dedup_key, records))
    )
    source_rows = {
        (row["topic"], row["msg_value"], row["partition_id"], row["msg_offset"])
        for row in records
    }
    assert {tuple(row.values()) for row in deduplicated_rows} <= source_rows


def test_inferred_records_match_spark_json_reader(spark, sample_tables):
    bodies = [
        row["body"]
        for row in sample_tables.rows("api_payloads")
        if row["body"] is not None
    ]
    expected_df = spark.read.json(spark.sparkContext.parallelize(bodies, 2))
    result_df = payloads.read_inferred_records(spark, sample_tables.folder)
    assert result_df.schema == expected_df.schema
    assert_rows_equal(result_df, expected_df)


def test_every_query_can_be_run_by_name():
    assert {*SQL_REFERENCE_QUERIES, *PYTHON_REFERENCE_QUERIES} < set(QUERIES.values())


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
