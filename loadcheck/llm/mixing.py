"""Mix sources to target weights with Pareto order sampling, using only built-in DataFrame functions.

Each document first gets one copy per full epoch in its source's target. The remainder of the target is
filled by a sample with a fixed word count: documents are ranked by random odds divided by inclusion odds,
and the lowest ranks are selected (Rosén, "On sampling with probability proportional to size", 1997).
Only one row per source is joined back to the documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    log2,
    regexp_count,
    struct,
    try_divide,
    when,
)

from loadcheck.llm.frames import stage, hash_uniform, unpack_documents
from loadcheck.operators.joins import lookup_join
from loadcheck.operators.ordering import with_row_number

# Log ranks follow a logistic distribution, so a bin holds at most about 1/4096 of a source.
_BINS_PER_UNIT = 1024
# Sentinel for -inf, the log rank of an always-selected document. Lower than any log rank computed from two doubles.
_ALWAYS_SELECTED_RANK = -1000.0


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    The positive ``weights`` are assigned round-robin to sources sorted by code point, nulls last. Sources
    split ``budget`` times the total word count by weight. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed. Inclusion probability is proportional to ``priority``,
    with non-positive values treated as 1. It defaults to the log of the document size, so fragments are
    sampled less often than full texts. A document whose probability would reach 1 is always selected, and
    the remaining quota is sampled from the others.
    """

    weights: Sequence[float] = (1.0,)
    budget: float = 1.0
    max_epochs: float = 1.0
    priority: Column | None = None
    seed: int = 0

    def __post_init__(self):
        if (
            not self.weights
            or min(self.weights) <= 0
            or self.budget < 0
            or self.max_epochs < 0
        ):
            raise ValueError(
                "weights must be positive, and budget and max_epochs must not be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add each document's ``size`` in words, ``source_size``, source ``target``, ``copies`` and words ``taken``.

    Each source's selected word count is within half a document of its target. Documents with no words get
    zero copies. The random draw depends only on id, text and seed, so results are deterministic, and
    duplicate rows are selected or skipped together as if they were one large document.
    """
    output_columns = {
        name: col(name) for name in ("size", "source_size", "target", "copies")
    }
    return unpack_documents(
        _with_copy_counts(docs, config),
        **output_columns,
        taken=col("copies") * col("size"),
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each document by its ``copies`` count from ``plan_mix``, preserving the input columns."""
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return _with_copy_counts(docs, config).select("doc", repeats).select("doc.*")


def _with_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    docs_with_stats = _with_size_and_priority(docs, config.priority, config.seed)
    doc_stats = stage(docs_with_stats.drop("doc"))
    quotas = _rescale_excluding_certain_docs(
        doc_stats, _compute_quotas(doc_stats, config)
    )
    plan = stage(
        lookup_join(
            quotas, _compute_cutoff_ranks(doc_stats, quotas), ["source"], "left"
        )
    )
    is_sampled = coalesce(_log_rank() <= col("last_rank"), lit(False))
    copies = when(col("size") > 0, col("certain") + is_sampled.cast("long")).otherwise(
        0
    )
    return lookup_join(docs_with_stats, plan, ["source"]).withColumn("copies", copies)


def _with_size_and_priority(
    docs: DataFrame, priority: Column | None, seed: int
) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )
    draw = hash_uniform(lit(seed), "doc_id", "text") + 2.0**-53
    custom_priority = lit(None) if priority is None else priority
    docs_with_stats = docs.select(
        struct("*").alias("doc"),
        "source",
        word_count.alias("size"),
        draw.alias("draw"),
        custom_priority.cast("double").alias("priority"),
    )
    value = log2(col("size") + 2) if priority is None else col("priority")
    return docs_with_stats.withColumn(
        "priority", when((value > 0) & (value < float("inf")), value).otherwise(1.0)
    )


def _compute_quotas(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, split into full epochs (``certain``) and a ``quota`` of words to sample."""
    sizes = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"), *_uncertain_priority_aggs(col("size") > 0)
    )
    numbered = with_row_number(
        stage(sizes).withColumn("unnamed", isnull("source")),
        "place",
        ["unnamed", "source"],
    )
    weight_index = ((col("place") - 1) % len(config.weights)).cast("int")
    sources = stage(
        numbered.withColumn(
            "weight", lit([float(weight) for weight in config.weights])[weight_index]
        )
    )

    cap = col("source_size") * float(config.max_epochs)
    target = least(
        cap, col("weight") * _solve_words_per_weight(sources, cap, config.budget)
    )
    full_epochs = coalesce(floor(try_divide(target, col("source_size"))), lit(0))
    quota = target - full_epochs * col("source_size")
    # Inclusion probability is scale * priority, so the expected number of sampled words equals the quota.
    scale = try_divide(quota, col("mass"))
    quota_columns = {
        "target": target,
        "certain": full_epochs,
        "quota": quota,
        "scale": scale,
    }
    return sources.select(
        "source",
        "source_size",
        "top",
        *(value.alias(name) for name, value in quota_columns.items()),
    )


def _uncertain_priority_aggs(is_uncertain: Column) -> list[Column]:
    """Build the size-weighted priority sum (``mass``) and maximum priority (``top``) over ``is_uncertain`` rows."""
    priority = when(is_uncertain, col("priority"))
    return [F.sum(col("size") * priority).alias("mass"), F.max(priority).alias("top")]


def _rescale_excluding_certain_docs(
    doc_stats: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Recompute each source's scale over documents with inclusion probability below 1, until no more reach 1."""
    scale = col("scale")
    is_uncertain = scale * col("priority") < 1
    while not quotas.filter(scale * col("top") >= 1).isEmpty():
        docs_with_scale = lookup_join(
            doc_stats.filter(col("size") > 0),
            quotas.select("source", scale),
            ["source"],
        )
        certain_words = F.sum(when(~is_uncertain, col("size"))).alias("certain_words")
        source_stats = stage(
            docs_with_scale.groupBy("source").agg(
                certain_words, *_uncertain_priority_aggs(is_uncertain)
            )
        )
        new_scale = greatest(
            scale, try_divide(col("quota") - col("certain_words"), col("mass"))
        )
        rescaled = lookup_join(
            quotas.drop("top"), source_stats, ["source"], "left"
        ).withColumn("scale", new_scale)
        quotas = stage(rescaled.select(quotas.columns))
    return quotas


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Find the words per unit of weight at which the capped targets sum to the budget.

    Each iteration redistributes the excess from capped sources to the others, until no more sources are capped.
    """
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (
            budget * total_words - (capped_words or 0)
        ) / uncapped_weight
        prev_num_capped = num_capped


def _log_rank() -> Column:
    """Return log(random odds / inclusion odds) for a document, or null if its source has nothing to sample."""

    def log_odds(probability: Column) -> Column:
        return log(probability / (1 - probability))

    inclusion_prob = col("scale") * col("priority")
    return when(inclusion_prob >= 1, _ALWAYS_SELECTED_RANK).when(
        inclusion_prob > 0, log_odds(col("draw")) - log_odds(inclusion_prob)
    )


def _compute_cutoff_ranks(doc_stats: DataFrame, quotas: DataFrame) -> DataFrame:
    """Compute each source's cutoff: the rank of the last document whose midpoint falls within the word quota.

    Word counts are aggregated by rank bin first, so only the bin containing the cutoff needs to be sorted.
    """
    ranked = (
        lookup_join(doc_stats.filter(col("size") > 0), quotas, ["source"])
        .select("source", "size", "quota", _log_rank().alias("rank"))
        .dropna(subset="rank")
        .withColumn("bin", floor(col("rank") * _BINS_PER_UNIT))
    )
    bins = ranked.groupBy("source", "quota", "bin").agg(F.sum("size").alias("words"))
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("bin")
    ) - col("words")
    cutoff_bins = stage(
        bins.withColumn("missing", col("quota") - preceding_words)
        .filter((col("missing") > 0) & (col("missing") <= col("words")))
        .select("source", "bin", "missing")
    )
    rank_groups = lookup_join(ranked, cutoff_bins, ["source", "bin"]).groupBy(
        "source", "bin", "missing", "rank"
    )
    midpoint = (
        F.sum("words").over(Window.partitionBy("source").orderBy("rank"))
        - col("words") / 2
    )
    # If even the bin's first document would overshoot the quota, use the bin's lower bound as the cutoff.
    cutoff = when(midpoint <= col("missing"), col("rank")).otherwise(
        col("bin") / _BINS_PER_UNIT
    )
    candidate_cutoffs = rank_groups.agg(F.sum("size").alias("words")).select(
        "source", cutoff.alias("rank")
    )
    return stage(
        candidate_cutoffs.groupBy("source").agg(F.max("rank").alias("last_rank"))
    )
