"""Temporal operators over keyed state history: validity intervals and as-of joins.

Ordered operations use range slices by key and time, so a hot key is distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit, struct, when

from loadcheck.functions.names import column
from loadcheck.operators.ordering import (
    SLICE_COLUMN,
    slice_by_range,
    with_preceding_aggregates,
)
from loadcheck.operators.tally import count_by_side, union_all
from loadcheck.runtime import materialize

MATCHED = "matched"
TOO_EARLY = "too_early"
UNKNOWN = "unknown"


def build_validity_intervals(states_df: DataFrame, key: str, time: str) -> DataFrame:
    """Build SCD Type 2 versions over [``valid_from``, ``valid_to``) from states unique by key and time.

    A new version starts at a key's first state and whenever any other column differs from the previous state.
    The latest version of each key has a null ``valid_to``.
    """
    value_columns = [
        column(name) for name in states_df.columns if name not in (key, time)
    ]
    state = struct(column(time).alias("at"), struct(*value_columns).alias("values"))
    sliced_df = slice_by_range(states_df, [key, time]).withColumn(
        "_own_slice", col(SLICE_COLUMN)
    )
    lagged_df = with_preceding_aggregates(
        sliced_df, [key], [time], {"_before": (F.max, state)}
    )
    changes_df = lagged_df.filter(
        ~col("_before.values").eqNullSafe(state["values"])
    ).drop("_before")
    starts_df = materialize(changes_df.withColumnRenamed("_own_slice", SLICE_COLUMN))
    intervals_df = with_preceding_aggregates(
        starts_df, [key], [time], {"_next": (F.min, column(time))}, backwards=True
    )
    return intervals_df.select(
        column(key),
        *value_columns,
        column(time).alias("valid_from"),
        col("_next").alias("valid_to"),
    )


def find_invalid_histories(versions_df: DataFrame, key: str) -> DataFrame:
    """Return keys whose versions have gaps or overlaps, or that do not have exactly one open version.

    No sort is needed: in a valid history, start times are unique and each but the first ends exactly one version.
    """
    start, end, start_count, end_count = map(
        col, ("valid_from", "valid_to", "starts", "ends")
    )
    boundaries = {
        "starts": versions_df.select(column(key), start.alias("_at")),
        "ends": versions_df.filter(end > start).select(column(key), end.alias("_at")),
        "open": versions_df.filter(end.isNull()).select(
            column(key), start.alias("_at")
        ),
    }
    is_valid = (
        bool_and((start_count == 1) & (end_count <= 1))
        & (count_if(end_count == 0) == 1)
        & (F.sum("open") == 1)
    )
    validity_df = (
        count_by_side(boundaries, [key, "_at"])
        .groupBy(column(key))
        .agg(is_valid.alias("_is_chain"))
    )
    return validity_df.filter(~col("_is_chain")).select(column(key))


def as_of_join(
    events_df: DataFrame,
    states_df: DataFrame,
    key: str,
    event_time: str,
    state_time: str,
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time, and add an ``outcome``.

    Ties on time go to the state with the greatest remaining columns. Unmatched events get null state columns and
    the outcome ``TOO_EARLY`` if the key has later states, otherwise ``UNKNOWN``. Null keys and times never match.
    Events and states are sorted into a single timeline, so each event matches at most one state.
    """
    states_df = states_df.filter(
        column(key).isNotNull() & column(state_time).isNotNull()
    )
    state_columns = [name for name in states_df.columns if name != key]
    state = struct(*map(column, dict.fromkeys([state_time, *state_columns]))).alias(
        "_own"
    )
    event = struct(*map(column, events_df.columns)).alias("_event")
    timeline_dfs = [
        # One sentinel row per key that has states. Its null time sorts first, ahead of all the key's events.
        states_df.select(column(key)).distinct().withColumn("_turn", lit(0)),
        states_df.select(
            column(key), column(state_time).alias("_at"), lit(0).alias("_turn"), state
        ),
        events_df.select(
            column(key), column(event_time).alias("_at"), lit(1).alias("_turn"), event
        ),
    ]
    running_aggs = {
        "_state": (F.max, col("_own")),
        "_first_turn": (F.min, col("_turn")),
    }
    sliced_df = slice_by_range(union_all(timeline_dfs), [key, "_at", "_turn"])
    joined_df = with_preceding_aggregates(
        sliced_df, [key], ["_at", "_turn"], running_aggs
    ).filter(col("_turn") == 1)
    outcome = (
        when(col("_state").isNotNull(), MATCHED)
        .when(col("_first_turn") == 0, TOO_EARLY)
        .otherwise(UNKNOWN)
    )
    return joined_df.select(
        "_event.*",
        *(col("_state")[name].alias(name) for name in state_columns),
        outcome.alias("outcome"),
    )
