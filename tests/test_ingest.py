"""Tests for fetching, publishing and storing, including crashes between steps. All claims are synthetic."""

from __future__ import annotations

import io
import urllib.request
from email.message import Message
from http.client import IncompleteRead
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark.sql.functions import col

from loadcheck import schemas
from loadcheck.jobs import ingest
from loadcheck.jobs.checks import CheckFailed
from loadcheck.jobs.ingest import IngestReport
from loadcheck.jobs.topic_stores import TopicStores, store_and_audit, store_topics
from loadcheck.plans.ingest import ingest_claims
from loadcheck.runtime import create_small_df
from loadcheck.sources import dataset, endpoints
from loadcheck.sources.cell_table import CellTable, ensure_cell_table
from loadcheck.sources.endpoints import fetch_payloads
from loadcheck.sources.message_log import TableLog
from tests.support import (
    SimulatedCrash,
    Tables,
    assert_rows_equal,
    timestamp_at,
    to_multiset,
    collect,
    physical_plan,
    stop,
)

BODY = """[{"claim_id":1,"holder":"Ana","amount":120.5,"policy":{"kind":"auto"},"tags":["new"]},
{"claim_id":2,"holder":"","amount":80}, {"claim_id":3,"holder":null,"amount":null},
{"claim_id":3,"holder":null,"amount":null}, {}]"""

EXTERNAL_PUT = (b"by hand", b"cf", b"column", b"{}", 1, 1)

INFERRED_MESSAGES = [
    '{"amount":120.5,"claim_id":1,"holder":"Ana","policy":{"kind":"auto"},"tags":["new"]}',
    '{"amount":80.0,"claim_id":2,"holder":""}',
    '{"claim_id":3}',
    '{"claim_id":3}',
    "{}",
]


@pytest.fixture
def log(spark, workspace):
    return TableLog(spark, workspace.table("message_log"))


@pytest.fixture
def endpoint(tmp_path):
    path = tmp_path / "claims.json"
    path.write_text(BODY)
    return path


def test_fetch_preserves_bodies_and_isolates_failures(spark, workspace, tmp_path):
    bodies = ["", "\ufeffa\r\nb\r \t🚗\n", "x" * 3_000_000, *["same"] * 200]
    for index, body in enumerate(bodies):
        (tmp_path / str(index)).write_bytes(body.encode())
    valid_urls = [(tmp_path / str(index)).as_uri() for index in range(len(bodies))]
    invalid_urls = [
        (tmp_path / "absent").as_uri(),
        tmp_path.as_uri(),
        "not a url",
        "file://[",
        "ftp://example.invalid/x",
        None,
    ]
    urls_df = create_small_df(spark, zip(valid_urls + invalid_urls), "address string")
    fetched_df = fetch_payloads(
        urls_df, workspace.table("payloads"), "address", timeout=5, schemes=["file"]
    )
    (tmp_path / "0").write_text("changed after the fetch")
    expected = [(url, body, True) for url, body in zip(valid_urls, bodies)] + [
        (url, None, False) for url in invalid_urls
    ]
    assert_rows_equal(fetched_df.select("address", "body", "fetched"), expected)
    assert fetched_df.filter(col("error").isNotNull()).count() == len(invalid_urls)


def test_fetch_rejects_file_urls_by_default(spark, workspace, endpoint):
    urls_df = create_small_df(spark, [(endpoint.as_uri(),)], "url string")
    (row,) = collect(fetch_payloads(urls_df, workspace.table("payloads")))
    assert (row["body"], row["fetched"]) == (None, False)


@pytest.mark.parametrize(
    "step",
    [(TableLog, "publish"), (TopicStores, "catch_up"), (ingest, "collect_counts")],
    ids=lambda step: step[1],
)
def test_ingest_restart_is_idempotent(
    spark, workspace, log, endpoint, monkeypatch, step
):
    urls_df = create_small_df(spark, [(endpoint.as_uri(),)], "url string")
    table = workspace.table("claims")

    def run_ingest():
        return ingest.ingest(
            urls_df, log, "claims", table, "monday", schemes=["file"], infer_types=True
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*step, stop)
        run_ingest()
    endpoint.write_text("[]")
    assert run_ingest() == IngestReport(
        fetched_count=5, prior_count=0, topic_count=5, stored_count=5
    )
    assert_rows_equal(
        CellTable.open(spark, table).read().select(col("cell_value").cast("string")),
        zip(INFERRED_MESSAGES),
    )
    assert log.read().filter(col("msg_key").isNotNull()).isEmpty()


@pytest.mark.parametrize(
    ("topic", "table"), [(" claims", "claims"), ("claims", "my claims")]
)
def test_ingest_validates_names_before_creating_tables(
    spark, workspace, log, topic, table
):
    with pytest.raises(ValueError, match="invalid"):
        ingest.ingest(
            create_small_df(spark, [], "url string"),
            log,
            topic,
            workspace.table(table),
            "monday",
        )
    assert [
        table_info.name for table_info in spark.catalog.listTables(workspace.database)
    ] == ["message_log"]


def test_report_fails_when_table_has_extra_rows(spark, workspace, log):
    table = ensure_cell_table(spark, workspace.table("claims"))
    table.append(create_small_df(spark, [EXTERNAL_PUT], schemas.PUTS_SCHEMA), "by_hand")
    payloads_df = create_small_df(spark, [(BODY,)], "body string")
    report = ingest.ingest_payloads(
        payloads_df, log, "claims", table.name, "monday", show=False
    )
    assert (report.topic_count, report.stored_count) == (5, 6)
    with pytest.raises(CheckFailed):
        report.require_pass()


def test_malformed_bodies_are_quarantined_unchanged(spark, workspace):
    bodies = [BODY, None, " ", "<html>", '{"a":1}\n{"a":2}']
    payloads_df = create_small_df(
        spark, enumerate(bodies), "payload_id long, body string"
    )
    ingest.classify_and_quarantine_payloads(payloads_df, workspace.table("bad"))
    assert_rows_equal(
        spark.table(workspace.table("bad")),
        [(3, bodies[3], "corrupt"), (4, bodies[4], "trailing_text")],
    )


def test_store_topics_rerun_adds_only_new_records(spark, workspace, awkward_tables):
    records_df = dataset.read(spark, awkward_tables.folder, "topic_records").filter(
        "topic IN ('motor', 'Motor', '')"
    )
    store_topics(
        records_df.filter("msg_offset % 2 = 0"),
        TopicStores.in_database(spark, workspace.database),
    )
    stores = TopicStores.in_database(spark, workspace.database)
    assert {result.status for result in store_topics(records_df, stores)} == {"pass"}
    puts = to_multiset(stores.puts(["motor", "Motor", ""]))
    assert puts.total() == records_df.count()
    store_topics(records_df, stores)
    assert to_multiset(stores.puts(["motor", "Motor", ""])) == puts


def test_store_and_audit_detects_externally_written_row(
    spark, workspace, awkward_tables
):
    stores = TopicStores.in_database(spark, workspace.database)
    stores.table("a.b").append(
        create_small_df(spark, [EXTERNAL_PUT], schemas.PUTS_SCHEMA), "by_hand"
    )
    with pytest.raises(CheckFailed, match="source 9, target 10"):
        store_and_audit(
            dataset.read(spark, awkward_tables.folder, "topic_records").filter(
                "topic = 'a.b'"
            ),
            stores,
        )


def test_valid_json_with_corrupt_record_field_is_not_flagged(spark, tmp_path):
    bodies = ['{"_corrupt_record":"x"}', "x", '[{"claim_id":4}]']
    tables = Tables.write(
        tmp_path,
        {
            "api_payloads": [
                (payload_id, 1, timestamp_at(), body)
                for payload_id, body in enumerate(bodies)
            ]
        },
    )
    claims_df = ingest_claims(spark, tables.folder).select(
        "message", "claim_id", "corrupt"
    )
    assert_rows_equal(
        claims_df,
        [
            (bodies[0], None, False),
            (bodies[0], None, True),
            ('{"claim_id":4}', 4, False),
        ],
    )


@pytest.mark.parametrize(
    ("content_type", "answer", "body", "error"),
    [
        ("application/json", "é".encode(), "é", None),
        ("application/json; charset=ISO-8859-1", b"\xe9", "é", None),
        ("application/json", b"a\xff", "a\ufffd", None),
        ("text/plain; charset=unheard-of", b"a", None, "LookupError"),
        (
            "",
            HTTPError(
                "https://feeds.example", 503, "Service Unavailable", Message(), None
            ),
            None,
            "HTTP Error 503",
        ),
        ("", TimeoutError("timed out"), None, "TimeoutError"),
        ("", IncompleteRead(b"[{"), None, "IncompleteRead"),
    ],
)
def test_fetch_url_returns_body_or_error(
    monkeypatch, content_type, answer, body, error
):
    def fake_urlopen(url, timeout):
        assert timeout == 2.5
        if isinstance(answer, Exception):
            raise answer
        headers = Message()
        headers["Content-Type"] = content_type
        return addinfourl(io.BytesIO(answer), headers, url)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    actual_body, actual_error = endpoints._fetch_url(
        "https://feeds.example", 2.5, endpoints.WEB_SCHEMES
    )
    assert actual_body == body
    assert error in actual_error if error else actual_error is None


def test_publish_uses_python_fallback_only_for_oversized_bodies(
    spark, workspace, log, monkeypatch
):
    plans, original_publish = [], log.publish
    monkeypatch.setattr(
        log,
        "publish",
        lambda df, *args: plans.append(physical_plan(df))
        or original_publish(df, *args),
    )
    nested_json = '{"a":' * 1500 + "1" + "}" * 1500
    for run_id, bodies, expected_counts in [
        ("monday", [BODY, nested_json[:-1]], (6, 0, 6, 6)),
        ("tuesday", [nested_json], (1, 6, 7, 7)),
    ]:
        payloads_df = create_small_df(spark, zip(bodies), "body string")
        assert (
            ingest.ingest_payloads(
                payloads_df, log, "claims", workspace.table("claims"), run_id
            ).counts
            == expected_counts
        )
    assert ["Arrow" in plan or "Python" in plan for plan in plans] == [
        False,
        False,
        True,
    ]
