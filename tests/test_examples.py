"""Small test cases with hand-computed expected results. All rows are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.types import StructType

from loadcheck import schemas
from loadcheck.jobs import models, store
from loadcheck.operators import inference, reconcile, topics
from loadcheck.operators.audit import summarize
from loadcheck.runtime import create_small_df
from tests.support import assert_rows_equal, timestamp_at


def make_bodies_df(spark, *texts):
    return create_small_df(spark, zip(texts), "body string")


def keys(spark, *values):
    return create_small_df(spark, zip(values), "id long")


def test_scan_audit_reports_empty_cells_duplicate_keys_and_row_count(spark):
    rows = [
        (1, b"r1", [(b"cf", b"column", b'{"id":1}')]),
        (2, b"r10", [(b"cf", b"a", b""), (b"cf", b"b", b" ")]),
        (3, b"r2", []),
        (4, b"r3", [(b"cf", b"a", None), (b"cg", b"a", b"null")]),
        (5, b"r3", [(b"cf", b"a", b"x")]),
        (6, b"r3", [(b"cf", b"a", "é".encode())]),
        (7, b"\xfe", [(b"cf", b"a", b"y")]),
        (8, b"\xff", [(b"cf", b"a", b"z")]),
    ]
    findings_df = store.audit(create_small_df(spark, rows, schemas.SCANNED_ROWS_SCHEMA))
    expected = [
        ("empty_cell", 2, "r10", "cf", "a"),
        ("empty_cell", 3, "r3", "cf", "a"),
        ("duplicate_key", 4, "r3", None, None),
        ("duplicate_key", 5, "r3", None, None),
        ("duplicate_key", 7, "\N{REPLACEMENT CHARACTER}", None, None),
        ("row_count", 7, None, None, None),
    ]
    assert_rows_equal(findings_df, expected)
    assert_rows_equal(summarize(findings_df), [(7, 3, 2)])


def test_puts_audit_checks_only_latest_cell_versions(spark):
    puts = [
        (b"r2", b"cf", b"a", b"", 1, 1),
        (b"r2", b"cf", b"a", b"filled later", 2, 2),
        (b"r10", b"cf", b"a", None, 5, 3),
        (b"r10", b"cf", b"a", b"arrives late", 4, 4),
    ]
    expected = [("empty_cell", 1, "r10", "cf", "a"), ("row_count", 2, None, None, None)]
    assert_rows_equal(
        store.audit(create_small_df(spark, puts, schemas.PUTS_SCHEMA)), expected
    )


@pytest.mark.parametrize(
    ("body", "layout", "rows"),
    [
        ("[]", "struct<>", 0),
        ('{"data":[{"a":1},{"a":2}]}', "struct<data:array<struct<a:bigint>>>", 1),
        ('{"a":1}\n{"a":2}', "struct<a:bigint>", 1),
        ('[{"b":1,"a":[]},{"b":2.5,"a":null}]', "struct<a:array<string>,b:double>", 2),
        ('[{"a":{"b":1}},{"a":"x"}]', "struct<a:string>", 2),
        ('[{"a":1},3]', "struct<_corrupt_record:string>", 1),
    ],
)
def test_json_schema_inference_and_record_count(spark, body, layout, rows):
    records_df = inference.read_json_records(make_bodies_df(spark, body))
    assert (records_df.schema.simpleString(), records_df.count()) == (layout, rows)


def test_explicit_schema_preserves_corrupt_records(spark):
    schema = StructType.fromDDL("a bigint, _corrupt_record string")
    records_df = inference.read_json_records(
        make_bodies_df(spark, '[{"a":1,"b":2},{}]', '{"a":', None), schema
    )
    assert_rows_equal(records_df, [(1, None), (None, None), (None, '{"a":')])


def test_drilldown_misses_ranges_with_offsetting_mismatches(spark):
    mismatches_df = reconcile.mismatch_drilldown(
        keys(spark, 11, 25, 123), keys(spark, 12, 123), "id", levels=3
    )
    assert_rows_equal(mismatches_df, [(100, 0, 2, 1), (10, 2, 1, 0), (1, 25, 1, 0)])


def test_reload_ranges_split_only_at_loaded_source_keys(spark):
    ranges_df = reconcile.reload_ranges(
        keys(spark, 1, 5, 5, 90, 100, 200, None), keys(spark, 50, 100), "id"
    )
    assert_rows_equal(ranges_df, [(1, 90, 3, 4, False), (200, 200, 1, 1, True)])


def test_checksums_detect_column_shifts_and_changed_duplicate_rows(spark):
    schema = "id long, a string, b string"
    source_df = create_small_df(
        spark,
        [(0, "ab", "c"), (1, None, "x"), (2, "", None), (3, "p", "q"), (3, "p", "q")],
        schema,
    )
    target_df = create_small_df(
        spark,
        [(0, "a", "bc"), (1, "x", None), (2, None, ""), (3, "r", "s"), (3, "r", "s")],
        schema,
    )
    assert {
        row.status
        for row in reconcile.checksums_by_key_range(
            source_df, target_df, "id", 1
        ).collect()
    } == {"fail"}


def test_offset_audit_handles_large_offset_gap(spark):
    timestamp_by_offset = {
        5: timestamp_at(seconds=9),
        6: timestamp_at(seconds=1),
        100_000: timestamp_at(seconds=8),
        100_001: timestamp_at(seconds=9),
    }
    rows = [
        (None, None, "t", 0, offset, timestamp, 0)
        for offset, timestamp in timestamp_by_offset.items()
    ]
    audit_df = topics.offset_audit(
        create_small_df(spark, rows, schemas.TOPIC_RECORDS_SCHEMA)
    )
    assert_rows_equal(audit_df, [("t", 0, 4, 5, 100_001, 99_993, 1, 2, 8000)])


def test_flags_outage_and_volume_spike_in_holdout_period(spark, workspace):
    # 1 March 2025 is a Saturday. Low weekend volume is part of the baseline, so it is not flagged.
    volumes = [(10 if day % 7 < 2 else 50) + day % 3 for day in range(28)]
    volumes[23], volumes[25] = 0, 200
    days = [day for day, volume in enumerate(volumes) for _ in range(volume)]
    rows = [
        (None, None, "claims", 0, offset, timestamp_at(days=day), 0)
        for offset, day in enumerate(days)
    ]
    rows += [
        (None, None, "steady", 0, day, timestamp_at(days=day), 0) for day in range(28)
    ]
    scored_df = models.flag_unusual_volumes(
        create_small_df(spark, rows, schemas.TOPIC_RECORDS_SCHEMA),
        workspace.table("usual"),
    )
    anomalies_df = scored_df.filter("verdict <> 'normal'").select(
        "topic", "scored_day", "verdict"
    )
    assert_rows_equal(
        anomalies_df,
        [("claims", date(2025, 3, 24), "low"), ("claims", date(2025, 3, 26), "high")],
    )
    baseline_df = spark.table(workspace.table("usual")).select(
        "topic", "weekday_mean", "weekend_mean"
    )
    assert_rows_equal(baseline_df, [("claims", 51.0, 11.0), ("steady", 1.0, 1.0)])
