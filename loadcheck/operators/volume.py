"""Daily volume baselines and anomaly detection per topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    sort_array,
    sqrt,
    unix_millis,
    var_pop,
    weekday,
    when,
)

from loadcheck.functions.buckets import utc_day
from loadcheck.operators.tally import union_all
from loadcheck.runtime import materialize


def daily_volumes(records: DataFrame, recent_days: int = 7) -> DataFrame:
    """Count records per topic for every UTC day on which any topic has data, including zero counts.

    ``is_recent`` flags the last ``recent_days`` of those days.
    """
    counts_df = materialize(
        records.groupBy("topic", utc_day(unix_millis("msg_ts")).alias("day")).count()
    )
    # One entry per calendar day, newest first.
    days = counts_df.agg(sort_array(collect_set("day"), asc=False)).scalar()
    topics_df = counts_df.select("topic").distinct().withColumn("days", days)
    date_spine_df = topics_df.select("topic", posexplode("days").alias("age", "day"))
    return (
        union_all([counts_df, date_spine_df])
        .groupBy("topic", "day")
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("message_count"),
            (F.max("age") < recent_days).alias("is_recent"),
        )
    )


def learn_volumes(volumes_df: DataFrame) -> DataFrame:
    """Fit a baseline per topic: ``weekday_mean``, ``weekend_mean`` and the pooled standard deviation ``spread``."""
    day_type_stats_df = volumes_df.groupBy("topic", _is_weekend().alias("weekend")).agg(
        count("*").alias("days"),
        avg("message_count").alias("mean"),
        var_pop("message_count").alias("variance"),
    )
    return day_type_stats_df.groupBy("topic").agg(
        F.max(when(~col("weekend"), col("mean"))).alias("weekday_mean"),
        F.max(when(col("weekend"), col("mean"))).alias("weekend_mean"),
        sqrt(F.sum(col("variance") * col("days")) / F.sum("days")).alias("spread"),
    )


def score_volumes(
    volumes_df: DataFrame, baseline_df: DataFrame, tolerance: float = 3.0
) -> DataFrame:
    """Label days 'low' or 'high' beyond ``tolerance`` standard deviations, 'unknown' with no mean, else 'normal'."""
    expected = when(_is_weekend(), col("weekend_mean")).otherwise(col("weekday_mean"))
    # The epsilon prevents floating-point error from flagging a count that is exactly at the threshold.
    deviation = col("message_count") - expected
    threshold = tolerance * col("spread") * (1 + 1e-12)
    verdict = (
        when(expected.isNull(), "unknown")
        .when(deviation < -threshold, "low")
        .when(deviation > threshold, "high")
        .otherwise("normal")
    )
    return volumes_df.join(baseline_df, "topic", "left").select(
        "topic",
        col("day").alias("scored_day"),
        "message_count",
        expected.alias("expected"),
        "spread",
        verdict.alias("verdict"),
    )


def _is_weekend() -> Column:
    return weekday("day") >= 5
