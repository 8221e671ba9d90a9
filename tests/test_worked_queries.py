"""Test queries on a small synthetic dataset against expected results calculated by hand, independently of SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from loadcheck.cli.queries import QUERIES
from loadcheck.plans.loads import SALES_TABLES
from tests.support import Tables, assert_rows_equal, timestamp_at

ANA = (7, "Ana", "a@x", "Oslo", Decimal("1.50"), date(2025, 1, 2), timestamp_at())
BO = (15, "Bo", None, "Rome", Decimal("-0.50"), date(2025, 2, 3), timestamp_at(hours=1))
CY = (120, "C" * 21, "", "Oslo", None, None, timestamp_at(hours=2))
ALL_NULL_PERSON = (None,) * 7
STALE_BO = (15, "Bo", "", "rome", *BO[4:])
DELETED_PERSON = (
    3,
    "Di",
    "d@x",
    "Oslo",
    Decimal("9.00"),
    date(2025, 1, 9),
    timestamp_at(),
)
LATE_PERSON = (50, "Ed", None, None, None, None, None)
OLD_ANA = (7, "Old", None, None, None, None, timestamp_at(days=-1))

# Epoch milliseconds of 1 and 22 March 2025. "Aa" and "BB" both hash to 2112.
START, MARK = 1740787200000, 1742601600000
LATER = START + 31 * 60_000
LAST = START + 61 * 60_000
SOUND_KEY = b"1741305600000-2112"
WRONG_KEY = b"1741392000000-7"
MESSAGE = (b"cf", b"column")
KIND = (b"cf", b"kind")
STATUS = (b"cf", b"status")
NOTE = (b"doc", b"note")

TABLES = {
    "people": [ANA, BO, CY, ALL_NULL_PERSON],
    "people_copy": [ANA, ANA, STALE_BO, DELETED_PERSON],
    "people_extracts": [
        (1, *BO),
        (1, *CY),
        (2, *LATE_PERSON),
        (2, *ALL_NULL_PERSON),
        (2, *OLD_ANA),
    ],
    **dict.fromkeys(SALES_TABLES, [(1, "twice")] * 2),
    "topic_records": [
        (None, b"Aa", "t", 0, 0, timestamp_at(), 0),
        (None, b"BB", "t", 0, 1, timestamp_at(), 0),
        (None, b"Aa", "t", 1, 5, timestamp_at(minutes=31), 0),
        (None, None, "t", 0, 4, timestamp_at(minutes=61), 0),
    ],
    "claim_store": [
        (SOUND_KEY, *MESSAGE, b"Aa", START + 500, 1),
        (WRONG_KEY, *MESSAGE, b"Aa", START + 900, 2),
        (b"by hand", *MESSAGE, b"x", START, 3),
    ],
    "cell_puts": [
        (b"p1", *KIND, b"old", MARK, 1),
        *[(b"p1", *KIND, b"new", MARK + 1, 2)] * 2,
        (b"p1", *STATUS, b"", MARK - 1, 3),
        (b"p2", *NOTE, b"\xff", MARK + 2, 4),
    ],
    "scanned_rows": [
        (1, b"r15", [(b"info", b"name", b"Bo"), (b"acct", b"balance", b"-0.5")]),
        (2, b"r7", [(b"info", b"city", b"")]),
        (3, b"r7", [(b"info", b"name", b"Ana"), (b"log", b"x", b"\xff")]),
        (4, b"r120", []),
    ],
}

EXPECTED = {
    "check_full_load": [("full_load", 4, 4, "pass", None)],
    "check_incremental_load": [("incremental_load", 2, 1, "fail", None)],
    "warehouse_table_read": [ANA, ANA, STALE_BO, DELETED_PERSON],
    "warehouse_count_above_mark": [(1,)],
    "source_row_count": [(4,)],
    "rows_above_mark": [BO, CY],
    "preview_new_rows": [(15, "Bo", None, "Rome"), (120, "C" * 17 + "...", "", "Oslo")],
    "suffix_columns": [ANA, BO, CY, ALL_NULL_PERSON],
    "full_load_overwrite": [ANA, BO, CY, ALL_NULL_PERSON],
    "multi_table_full_load": [(name, 2, 2, "pass") for name in SALES_TABLES],
    "incremental_load_append": [ANA, ANA, STALE_BO, DELETED_PERSON, CY],
    "incremental_load_daily": [(1, 15, 2, 1, 0, 5), (2, 120, 3, 0, 1, 5)],
    "merge_extracts_upsert": [
        (*DELETED_PERSON, 0),
        (*ANA, 0),
        (*BO, 1),
        (*CY, 1),
        (*LATE_PERSON, 2),
    ],
    "warehouse_repair": [
        (3, "delete", 1, 0),
        (7, "replace", 2, 1),
        (15, "replace", 1, 1),
        (120, "insert", 0, 1),
        (None, "insert", 0, 1),
    ],
    "load_counts_by_key_range": [
        (0, 2, 4, "fail"),
        (1, 1, 0, "fail"),
        (None, 1, 0, "fail"),
    ],
    "load_mismatch_drilldown": [
        *((width, 0, 3, 4) for width in (1_000_000, 100_000, 10_000, 1000)),
        *[(100, 0, 2, 4), (10, 0, 1, 3), (1, 3, 0, 1), (1, 7, 1, 2)],
        *[(100, 1, 1, 0), (10, 12, 1, 0), (1, 120, 1, 0)],
    ],
    "load_control_totals": [
        ("2025-01", 1, 3, Decimal("1.5"), 12, "fail"),
        ("2025-02", 1, 1, Decimal("-0.5"), Decimal("-0.5"), "pass"),
        ("unknown", 2, 0, 0, 0, "fail"),
        ("all", 4, 4, 1, Decimal("11.5"), "fail"),
    ],
    "load_key_diff": [
        (3, 0, 1, "unexpected"),
        (7, 1, 2, "too_many"),
        (120, 1, 0, "missing"),
        (None, 1, 0, "missing"),
    ],
    "load_row_diff": [
        (*ANA, 1, 2),
        (*BO, 1, 0),
        (*STALE_BO, 0, 1),
        (*CY, 1, 0),
        (*ALL_NULL_PERSON, 1, 0),
        (*DELETED_PERSON, 0, 1),
    ],
    "load_column_mismatches": [(15, "email", None, ""), (15, "city", "Rome", "rome")],
    "load_profile_comparison": [
        ("people_id", 1, 0, 0, 0, 3, 3, "fail"),
        ("full_name", 1, 0, 0, 0, 3, 3, "fail"),
        ("email", 2, 0, 1, 1, 2, 3, "fail"),
        ("city", 1, 0, 0, 0, 2, 2, "fail"),
        ("balance", 2, 0, 0, 0, 2, 3, "fail"),
        ("joined", 2, 0, 0, 0, 2, 3, "fail"),
        ("updated_at", 1, 0, 0, 0, 3, 2, "fail"),
    ],
    "load_reload_ranges": [(120, 120, 1, 1, True)],
    "learned_load_rules": [
        ("balance_range", 4, 1, "fail"),
        ("city_known", 4, 1, "fail"),
        *(
            (rule, 4, 0, "pass")
            for rule in (
                "joined_range",
                "updated_at_range",
                "full_name_length",
                "email_length",
            )
        ),
    ],
    "duplicate_key_occurrences": [(7, 2, timestamp_at(), Decimal("1.5"))],
    "source_wide_copy_check": [(b"r7", 1, 2, "too_many"), (b"r120", 1, 0, "missing")],
    "wide_copy_value_check": [
        *[
            (b"r15", "city", "Rome", None),
            (b"r15", "balance", "-0.50", None),
            (b"r15", "joined", "2025-02-03", None),
        ],
        *[(b"r7", "email", "a@x", None), (b"r7", "city", "Oslo", None)],
        *[(b"r7", "balance", "1.50", None), (b"r7", "joined", "2025-01-02", None)],
    ],
    "publish_table_rows": [
        (
            '{"people_id":7,"full_name":"Ana","email":"a@x","city":"Oslo","balance":1.50,"joined":"2025-01-02",'
            '"updated_at":"2025-03-01T00:00:00.000Z"}',
        ),
        (
            '{"people_id":15,"full_name":"Bo","city":"Rome","balance":-0.50,"joined":"2025-02-03",'
            '"updated_at":"2025-03-01T01:00:00.000Z"}',
        ),
        (
            '{"people_id":120,"full_name":"CCCCCCCCCCCCCCCCCCCCC","email":"","city":"Oslo",'
            '"updated_at":"2025-03-01T02:00:00.000Z"}',
        ),
        ("{}",),
    ],
    "topic_to_cell_store": [
        ("t", f"{START}-2112-0-0", "cf", "column", "Aa", START, 0),
        ("t", f"{START}-2112-0-1", "cf", "column", "BB", START, 1),
        ("t", f"{LATER}-2112-1-5", "cf", "column", "Aa", LATER, 5),
        ("t", f"{LAST}-0-0-4", "cf", "column", None, LAST, 4),
    ],
    "store_then_audit": [
        ("t", "empty_cell", 4, f"{LAST}-0-0-4"),
        ("t", "row_count", 4, None),
    ],
    "read_topic_messages": [
        ("t", 0, 0, timestamp_at(), "Aa"),
        ("t", 0, 1, timestamp_at(), "BB"),
        ("t", 1, 5, timestamp_at(minutes=31), "Aa"),
        ("t", 0, 4, timestamp_at(minutes=61), None),
    ],
    "message_row_keys": [
        ("t", 0, 0, 2112, f"{START}-2112"),
        ("t", 0, 1, 2112, f"{START}-2112"),
        ("t", 1, 5, 2112, f"{LATER}-2112"),
        ("t", 0, 4, 0, f"{LAST}-0"),
    ],
    "row_key_collisions": [("t", f"{START}-2112", 2, 2, 1)],
    "topic_duplicate_messages": [
        ("t", b"Aa", 2, 2, timestamp_at(), timestamp_at(minutes=31))
    ],
    "topic_store_reconcile": [("BB", 1, 0, "missing"), ("x", 0, 1, "unexpected")],
    "ingest_store_lag": [(date(2025, 3, 1), 2, 1, 500, 500)],
    "stored_row_key_check": [(WRONG_KEY, "wrong_hash"), (b"by hand", "bad_key")],
    "claim_store_deduplicate": [(SOUND_KEY, b"Aa", 2), (b"by hand", b"x", 1)],
    "claim_store_backfill": [(b"%d-2112-t-0-1" % START, *MESSAGE, b"BB", START, 1)],
    "row_key_range_scan": [(SOUND_KEY, *MESSAGE, b"Aa", START + 500)],
    "wide_table_row_count": [("cell_puts", 2), ("claim_store", 3), ("scanned_rows", 3)],
    "scan_wide_rows": [
        (b"p1", 2, [(*KIND, b"new"), (*STATUS, b"")]),
        (b"p2", 1, [(*NOTE, b"\xff")]),
    ],
    "put_cells_upsert": [
        (b"p1", *KIND, b"new", MARK + 1, 2),
        (b"p1", *STATUS, b"", MARK - 1, 3),
        (b"p2", *NOTE, b"\xff", MARK + 2, 4),
    ],
    "cell_store_compaction": [(b"cf", 4, 1, 1, 2, 9, 3), (b"doc", 1, 0, 0, 1, 1, 1)],
    "cell_changes_since_mark": [
        (b"p1", *KIND, "changed", b"old", b"new", MARK + 1),
        (b"p2", *NOTE, "added", None, b"\xff", MARK + 2),
    ],
    "cell_column_profile": [
        (*KIND, 1, 1, 0, 0, 1, 3),
        (*STATUS, 1, 1, 1, 0, 1, 0),
        (*NOTE, 1, 1, 0, 1, 1, 1),
    ],
    "rows_missing_required_cells": [
        (b"p1", ["holder", "premium"], ["status"]),
        (b"p2", ["holder", "kind", "premium", "status"], []),
    ],
    "largest_wide_rows": [(1, b"p1", 2, 3, 3), (2, b"p2", 1, 1, 1)],
    "non_empty_wide_rows": TABLES["scanned_rows"][:3],
    "decode_wide_cells": [
        (1, 1, "r15", "info", "name", "Bo", True),
        (1, 2, "r15", "acct", "balance", "-0.5", True),
        (2, 1, "r7", "info", "city", "", True),
        (3, 1, "r7", "info", "name", "Ana", True),
        (3, 2, "r7", "log", "x", "�", False),
    ],
    "empty_wide_cells": [(2, 1, b"r7", b"info", b"city")],
    "wide_row_ordinals": [(1, b"r15", 1), (2, b"r7", 2), (3, b"r7", 3)],
    "duplicate_row_conflicts": [("r7", 2, 2, 1, 2, "conflict")],
    "wide_rows_to_table": [
        (b"r15", "Bo", None, None, None, None, 0),
        (b"r7", "Ana", None, None, None, None, 1),
    ],
    "stream_topic_silences": [("t", timestamp_at(), timestamp_at(minutes=31), 1860)],
    "stream_offset_gaps": [("t", 0, 2, 3, 2)],
    "stream_empty_cell_monitor": [(b"p1", *STATUS, MARK - 1, 3, False)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield result futures keyed by query name. The queries are small, so they run concurrently."""
    data_dir = Tables.write(tmp_path_factory.mktemp("worked"), TABLES, files=2).folder

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_rows_equal(results[name].result(), EXPECTED[name])
