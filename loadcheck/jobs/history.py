"""Load temporal tables: SCD Type 2 history, and claims joined to their claimant as of the message time.

Both jobs store every received state in a companion ``<table>_states`` table, because a late-arriving row can make
a previously redundant state relevant. Each load recomputes only its incoming keys and rewrites only their
partitions, so loads are idempotent and order-independent. A load is identified by its ``run_id``; an
interrupted load must be rerun before the next one can start.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from loadcheck.functions.names import column
from loadcheck.jobs.checks import CheckFailed, CheckResult, collect_counts, require_pass
from loadcheck.jobs.extracts import EXTRACT_NO
from loadcheck.jobs.partitions import replace_keys, read_rows_by_keys
from loadcheck.jobs.topic_loads import plan_ranges, get_offset_ranges, read_ranges
from loadcheck.operators.claims import with_claim_fields
from loadcheck.operators.joins import lookup_join
from loadcheck.operators.tables import row_count
from loadcheck.operators.timelines import (
    UNKNOWN,
    as_of_join,
    find_invalid_histories,
    build_validity_intervals,
)
from loadcheck.operators.versions import get_latest_records
from loadcheck.runtime import materialize, releasing_scratch, repartition_small_input
from loadcheck.sources import warehouse
from loadcheck.sources.batched import VersionedTable, quarantine_rejects
from loadcheck.sources.ledger import Ledger
from loadcheck.sources.message_log import MessageLog

POSITION_COLUMNS = ["topic", "partition_id", "msg_offset"]
MESSAGE_DAY_PARTITIONING = {
    "msg_day": "date_from_unix_date(cast(floor(unix_seconds(msg_ts) / 86400) AS int))"
}

_PERSON, _CHANGED_AT = "people_id", "updated_at"


@releasing_scratch()
def load_history(
    rows: DataFrame,
    table: str,
    rejects: str,
    key: str,
    changed_at: str,
    run_id: str,
    partitioning: warehouse.Partitioning = (),
) -> None:
    """Merge extracted rows into a history table with ``valid_from`` and ``valid_to`` for each version of each key.

    Rows with the same key and timestamp are deduplicated by highest ``extract_no``, then by the other columns. A
    late-arriving row is inserted in time order and may split a version. Absence from an extract never closes a
    version. Rows with a null key or timestamp go to ``rejects``. Raises ``CheckFailed`` if a written history has
    a gap or an overlap.
    """
    spark = rows.sparkSession
    states_table = _ensure_history_table(table, rows, key, changed_at)
    run = Ledger.of_table(spark, states_table.name, "history").begin(run_id)
    if run.is_finished:
        return
    reject_reason = when(column(key).isNull(), "no_key").when(
        column(changed_at).isNull(), "no_change_time"
    )
    states_table.append(
        quarantine_rejects(rows.withColumn("reason", reject_reason), rejects, run_id),
        run_id,
    )

    keys_df = materialize(
        states_table.read_batch(run_id).select(column(key)).distinct()
    )
    versions_df = materialize(
        build_validity_intervals(
            _get_history_for_keys(states_table, keys_df), key, changed_at
        )
    )
    replace_keys(versions_df, table, [key], partitioning, run_id)
    if invalid_histories := find_invalid_histories(
        read_rows_by_keys(keys_df, table), key
    ).take(5):
        raise CheckFailed(
            f"{table} has gaps or overlaps in the history of {[row[0] for row in invalid_histories]}"
        )
    run.finish()


@releasing_scratch()
def load_claims_as_of(
    message_log: MessageLog,
    topics: Sequence[str] | None,
    people: DataFrame,
    table: str,
    quarantine: str,
    run_id: str,
) -> None:
    """Load unread claims, joining each to its claimant's row as of the message timestamp.

    ``people`` holds the rows received since the last run, each with its ``extract_no``; rows with a null ID or
    ``updated_at`` are ignored. Existing claims are updated if these rows change their claimant's row. Invalid
    claims go to ``quarantine``. Raises ``CheckFailed`` unless the two tables together account for every record read.
    """
    spark = people.sparkSession
    states_table = _ensure_history_table(table, people, _PERSON, _CHANGED_AT)
    ledger = Ledger.of_table(spark, states_table.name, "claims")
    run = ledger.begin(run_id, partial(plan_ranges, message_log, topics))
    if run.is_finished:
        return
    states_table.append(people.dropna(subset=[_PERSON, _CHANGED_AT]), run_id)
    records_df = read_ranges(message_log, get_offset_ranges(run))
    claims_df = _extract_valid_claims(records_df, quarantine, run_id)

    if warehouse.recover_and_describe_table(spark, table) is None:
        changes_df = _with_claimant(claims_df, states_table)
    else:
        affected_df = _find_affected_claims(
            states_table.read_batch(run_id), warehouse.read_table(spark, table)
        )
        # Deduplicate, because an interrupted run may have already written some of the new claims.
        enriched_df = _with_claimant(
            materialize(
                claims_df.union(affected_df.select(claims_df.columns)).distinct()
            ),
            states_table,
        )
        changes_df = enriched_df.exceptAll(affected_df.select(enriched_df.columns))
    # A record's timestamp never changes, so including it in the key prunes the lookup to that day's partition.
    replace_keys(
        materialize(changes_df),
        table,
        [*POSITION_COLUMNS, "msg_ts"],
        MESSAGE_DAY_PARTITIONING,
        run_id,
    )

    counts = (
        row_count(df)
        for df in (
            records_df,
            *(warehouse.read_table(spark, name) for name in (table, quarantine)),
        )
    )
    read_count, written_count, rejected_count = collect_counts(*counts)
    read_count += (
        ledger.runs()[run.number - 2].outcome["records"] if run.number > 1 else 0
    )
    require_pass(CheckResult(table, read_count, written_count + rejected_count))
    run.finish(records=read_count)


def _ensure_history_table(
    table: str, rows: DataFrame, key: str, changed_at: str
) -> VersionedTable:
    name, schema = f"{table}_states", rows.schema
    return VersionedTable.ensure_keyed(
        rows.sparkSession, name, schema, [key, changed_at], [EXTRACT_NO]
    )


def _get_history_for_keys(states_table: VersionedTable, keys: DataFrame) -> DataFrame:
    """Return the history of the given keys, deduplicated to the latest record per key and timestamp."""
    return get_latest_records(
        lookup_join(states_table.read(), keys, keys.columns, "semi"),
        states_table.keys,
        states_table.version,
    ).drop(EXTRACT_NO)


def _extract_valid_claims(
    records: DataFrame, quarantine: str, run_id: str
) -> DataFrame:
    messages_df = repartition_small_input(
        records.select(*POSITION_COLUMNS, "msg_ts", "msg_value")
    )
    parsed_df = with_claim_fields(
        messages_df, "msg_value", ["claim_id", _PERSON]
    ).withColumnRenamed("rejection", "reason")
    # From here on, the raw message value is only needed for rejected records.
    validated_df = materialize(
        parsed_df.withColumn(
            "msg_value", when(col("reason").isNotNull(), col("msg_value"))
        )
    )
    return quarantine_rejects(validated_df, quarantine, run_id).drop("msg_value")


def _find_affected_claims(
    people_updates_df: DataFrame, written: DataFrame
) -> DataFrame:
    """Return existing claims whose updated claimant was previously unknown or changed at or before the claim time."""
    earliest_changes_df = materialize(
        people_updates_df.groupBy(_PERSON).agg(F.min(_CHANGED_AT).alias("_since"))
    )
    is_affected = (col("msg_ts") >= col("_since")) | (col("outcome") == UNKNOWN)
    return materialize(
        lookup_join(written, earliest_changes_df, [_PERSON])
        .filter(is_affected)
        .drop("_since")
    )


def _with_claimant(claims: DataFrame, states_table: VersionedTable) -> DataFrame:
    claimants_df = materialize(
        _get_history_for_keys(
            states_table, materialize(claims.select(_PERSON).distinct())
        )
    )
    return as_of_join(claims, claimants_df, _PERSON, "msg_ts", _CHANGED_AT)
