"""Test that entry points configure the Spark session and operators never modify it. The claim data is synthetic."""

from __future__ import annotations

import pytest

from loadcheck import schemas
from loadcheck.functions.json_values import ALLOW_DUPLICATE_KEYS_CONF
from loadcheck.operators import payloads
from loadcheck.plans import ingest, upkeep
from loadcheck.runtime import session_settings, create_small_df
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    stopping_at,
    write_parquet_file,
)

PAYLOAD_ROWS = [
    (1, 1, timestamp_at(), '{"claim_id":1,"note":"old","note":null,"claim_id":2}')
]


@pytest.fixture
def unprepared(spark):
    with session_settings(spark, {ALLOW_DUPLICATE_KEYS_CONF: "false"}):
        yield spark


@pytest.mark.parametrize("operator", [payloads.records, payloads.record_messages])
def test_operator_rejects_session_that_disallows_duplicate_json_keys(
    unprepared, operator
):
    with pytest.raises(RuntimeError, match=ALLOW_DUPLICATE_KEYS_CONF):
        operator(create_small_df(unprepared, PAYLOAD_ROWS, schemas.PAYLOADS_SCHEMA))
    assert unprepared.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "false"


def test_first_query_in_session_handles_duplicate_json_keys(unprepared, tmp_path):
    write_parquet_file(
        tmp_path / "api_payloads.parquet", PAYLOAD_ROWS, schemas.PAYLOADS_SCHEMA
    )
    assert_rows_equal(
        ingest.ingest_claims(unprepared, str(tmp_path)).select("message"),
        [('{"claim_id":2}',)],
    )


def test_query_that_only_mounts_log_also_configures_session(unprepared, empty_tables):
    with stopping_at(upkeep, "load_claims_as_of"):
        upkeep.load_claims_with_person_as_of(unprepared, empty_tables.folder)
    assert unprepared.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "true"
