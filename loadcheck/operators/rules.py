"""Validation rules that are learned from a trusted baseline table and applied to later loads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from loadcheck.functions.names import column
from loadcheck.functions.text import to_lossless_string
from loadcheck.operators.tally import (
    is_from_side,
    union_sides,
    union_all,
    pass_fail_status,
)
from loadcheck.runtime import create_small_df


@dataclass(frozen=True)
class Rule:
    """A validation rule for a column's non-null values.

    'range' checks the value, and 'length' its length in code points, against the minimum and
    maximum in the baseline. 'known' requires the value to appear in the baseline.
    """

    column: str
    kind: str

    def __post_init__(self):
        if self.kind not in ("range", "length", "known"):
            raise ValueError(f"unknown kind of rule: {self.kind!r}")

    @property
    def name(self) -> str:
        """The rule's name in reports."""
        return f"{self.column}_{self.kind}"

    @property
    def measure(self) -> Column:
        """The expression to validate: the column's value or its length."""
        return (
            length(column(self.column))
            if self.kind == "length"
            else column(self.column)
        )


def learn_bounds(baseline: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Learn the bounds for range and length rules as one row, with a struct of ``low`` and ``high`` per rule."""
    bounds = [
        struct(
            F.min(rule.measure).alias("low"), F.max(rule.measure).alias("high")
        ).alias(rule.name)
        for rule in rules
        if rule.kind != "known"
    ]
    return baseline.agg(count("*").alias("learned_from"), *bounds)


def learn_values(baseline: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Learn the allowed values for 'known' rules: one row per ``rule_name`` and ``value``, with no cardinality limit."""
    return _unpivot_values(baseline, rules).distinct()


def apply_rules(
    rows: DataFrame, rules: Sequence[Rule], bounds: DataFrame, allowed_values: DataFrame
) -> DataFrame:
    """Count checked rows and violations per rule. A rule with no baseline values rejects every non-null value."""
    zero_counts = [(rule.name, 0, 0) for rule in rules]
    partial_counts = [
        create_small_df(
            rows.sparkSession, zero_counts, "rule_name string, checked long, kept long"
        ),
        _check_bounds(rows, [rule for rule in rules if rule.kind != "known"], bounds),
        _check_values(rows, rules, allowed_values),
    ]
    return (
        union_all(counts for counts in partial_counts if counts is not None)
        .groupBy("rule_name")
        .agg(
            F.sum("checked").alias("checked_count"),
            (F.sum("checked") - F.sum("kept")).alias("violation_count"),
        )
        .withColumn("status", pass_fail_status(col("violation_count") == 0))
    )


def _check_bounds(
    rows: DataFrame, rules: Sequence[Rule], bounds: DataFrame
) -> DataFrame | None:
    def build_rule_counts(rule: Rule) -> Column:
        rule_bounds = col("_bounds")[rule.name]
        valid_count = count_if(
            rule.measure.between(rule_bounds["low"], rule_bounds["high"])
        )
        return struct(
            lit(rule.name).alias("rule_name"),
            count(rule.measure).alias("checked"),
            valid_count.alias("kept"),
        )

    if not rules:
        return None
    with_bounds = rows.withColumn("_bounds", bounds.select(struct("*")).scalar())
    return with_bounds.agg(array(*map(build_rule_counts, rules)).alias("rules")).select(
        inline("rules")
    )


def _check_values(
    rows: DataFrame, rules: Sequence[Rule], allowed_values: DataFrame
) -> DataFrame:
    """Check values against the allowed values in a single aggregation, so frequent values do not cause skew."""
    checked_count = count_if(is_from_side("rows"))
    return (
        union_sides({"rows": _unpivot_values(rows, rules), "known": allowed_values})
        .groupBy("rule_name", "value")
        .agg(
            checked_count.alias("checked"),
            when(bool_or(is_from_side("known")), checked_count).alias("kept"),
        )
        .drop("value")
    )


def _unpivot_values(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    pairs = [
        struct(
            lit(rule.name),
            to_lossless_string(rule.measure, rows.schema[rule.column].dataType),
        )
        for rule in rules
        if rule.kind == "known"
    ]
    return rows.select(
        inline(array(*pairs).cast("array<struct<rule_name: string, value: string>>"))
    ).dropna()
