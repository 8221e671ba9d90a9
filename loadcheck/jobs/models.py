"""Learn data quality baselines, save them to tables, and validate new data against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, struct

from loadcheck.operators import volume
from loadcheck.operators.rules import Rule, apply_rules, learn_bounds, learn_values
from loadcheck.operators.sketches import daily_row_sketches
from loadcheck.sources.warehouse import overwrite_table, read_table


def learn_rules(baseline_df: DataFrame, rules: Sequence[Rule], model_name: str) -> None:
    """Learn rules from a trusted baseline and save them to ``<model_name>_bounds`` and ``<model_name>_values``."""
    rules_array = array(
        *(
            struct(lit(rule.column).alias("column"), lit(rule.kind).alias("kind"))
            for rule in rules
        )
    )
    overwrite_table(learn_values(baseline_df, rules), f"{model_name}_values")
    overwrite_table(
        learn_bounds(baseline_df, rules).withColumn("rules", rules_array),
        f"{model_name}_bounds",
    )


def check_rules(df: DataFrame, model_name: str) -> DataFrame:
    """Count the rows that violate each rule saved by ``learn_rules`` under ``model_name``."""
    bounds_df, values_df = (
        read_table(df.sparkSession, f"{model_name}_{suffix}")
        for suffix in ("bounds", "values")
    )
    rules = [
        Rule(**rule.asDict()) for rule in bounds_df.select("rules").collect()[0].rules
    ]
    return apply_rules(df, rules, bounds_df, values_df)


def flag_unusual_volumes(
    records_df: DataFrame,
    model_table: str,
    recent_days: int = 7,
    tolerance: float = 3.0,
) -> DataFrame:
    """Score the recent days against a daily volume baseline learned from earlier days and saved to ``model_table``."""
    daily_volumes_df = volume.daily_volumes(records_df, recent_days)
    overwrite_table(
        volume.learn_volumes(daily_volumes_df.filter(~col("is_recent"))), model_table
    )
    return volume.score_volumes(
        daily_volumes_df.filter("is_recent"),
        read_table(records_df.sparkSession, model_table),
        tolerance,
    )


def save_row_sketches(puts_df: DataFrame, table: str) -> DataFrame:
    """Save and return one sketch per day. The sketches can be merged into an estimate for any date range."""
    overwrite_table(daily_row_sketches(puts_df), table)
    return read_table(puts_df.sparkSession, table)
