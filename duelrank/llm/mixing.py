"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only DataFrames.

Each source gets a target word count. Every document is copied once for each time its entire source
fits in the target. The remainder is filled by a sample with a fixed word count and unequal
inclusion probabilities: documents are ranked by random odds divided by inclusion odds, and selected
in that order until the sample size is reached.

No source is sorted or collected, regardless of size. Its rank cutoff is found by radix selection,
using sums that Spark partially aggregates before each shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from duelrank.llm.corpus import WORD_PATTERN, cast_id, text_or_empty
from duelrank.operators.joins import Lookup, join_lookups
from duelrank.operators.numbering import number_rows
from duelrank.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

MAX_PRIORITY = 100
_RANK_BITS = 32
_DIGIT_BITS = 8


def allocate_copies(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    priority: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` to include in the mix.

    Each source's selected word count is within half a document of its target. The selection depends
    only on the seed and the rows. Rows with the same id and text share a random number, so they are
    sampled as one document. Null is a valid source. A null or blank text has size 0 and no copies.

    Args:
        docs: The documents, with a ``source`` column.
        weights: A mapping from source name to weight, where unlisted sources get 0; or a sequence
            that is cycled over the sources in code point order, nulls last.
        budget: The size of the mix, as a multiple of the word count of ``docs``.
        max_repeats: Caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources.
        priority: An integer from 1 to ``MAX_PRIORITY`` to which a document's inclusion probability
            is proportional. Defaults to log2 of its size, which slightly favors full documents
            over snippets.
        seed: The random seed for sampling.

    Returns:
        For each row: all its columns as the struct ``row``, its ``size`` in words, its source's
        ``source_size`` and ``target``, and its ``copies``.
    """
    if budget < 0 or max_repeats <= 0:
        raise ValueError(
            "the budget must not be negative, and max_repeats must be positive"
        )
    docs_with_stats = _compute_sampling_stats(docs, priority, seed)
    doc_stats = materialize(docs_with_stats.drop("row"))
    sources = materialize(
        _with_inclusion_probabilities(
            doc_stats, _compute_targets(doc_stats, weights, budget, max_repeats)
        )
    )
    sampling_plan = materialize(
        sources.join(_find_rank_cutoffs(doc_stats, sources), "source_key", "left")
    )
    is_sampled = (_sampling_rank() < col("cutoff")).eqNullSafe(True).cast("long")
    copies = (
        when(col("size") > 0, col("whole") + is_sampled).otherwise(0).alias("copies")
    )
    docs_with_plan = join_lookups(docs_with_stats, Lookup(sampling_plan, "source_key"))
    return docs_with_plan.select("row", "size", "source_size", "target", copies)


def repeat_rows(allocations: DataFrame) -> DataFrame:
    """Build the mix by repeating each document from :func:`allocate_copies` ``copies`` times."""
    copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return allocations.select("row", copies).select("row.*")


def _compute_sampling_stats(
    docs: DataFrame, priority: Column | None, seed: int
) -> DataFrame:
    source = col("source").cast("string")
    random_bits = shiftrightunsigned(
        xxhash64(lit(seed), cast_id(), text_or_empty()), 12
    )
    docs_with_stats = docs.select(
        struct("*").alias("row"),
        source.alias("source"),
        xxhash64(source).alias("source_key"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        ((random_bits + 0.5) / 2**52).alias("uniform"),
        lit(priority).alias("priority"),
    )
    raw_priority = ceil(log2(col("size") + 1)) if priority is None else col("priority")
    clamped_priority = least(greatest(raw_priority, lit(1)), lit(MAX_PRIORITY))
    return docs_with_stats.withColumn("priority", clamped_priority.cast("int"))


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weights[name]))
            for name in weights
        )
        return materialize(
            sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
        )
    order = [asc_nulls_last("source")]
    numbered = number_rows(materialize(sources), order, "place", start=0).rows
    weight_cycle = lit([float(value) for value in values])
    return numbered.withColumn(
        "weight", weight_cycle[(col("place") % len(values)).cast("int")]
    )


def _compute_targets(
    doc_stats: DataFrame, weights: Weights, budget: float, max_repeats: float
) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing the excess of capped sources."""
    sizes = doc_stats.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = _assign_weights(sizes, weights)
    cap = col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        remaining_budget = F.sum(
            col("source_size") * float(budget) - when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if (
            next_words_per_weight is None
            or next_words_per_weight <= words_per_weight * (1 + 1e-12)
        ):
            target = least(col("weight") * words_per_weight, cap).alias("target")
            return sources.select("source_key", "source_size", target)
        words_per_weight = next_words_per_weight


def _with_inclusion_probabilities(
    doc_stats: DataFrame, targets: DataFrame
) -> DataFrame:
    """Add each source's ``whole`` copies, ``sample`` size in words, and ``chance`` per priority.

    A document is included with probability ``min(1, chance * priority)``, so that the expected
    sample size is ``sample``. Assuming that all documents above a given priority are always included
    gives a lower bound for ``chance``, and the largest of these bounds is the solution.
    """
    full_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    sample_size = col("target") - full_copies * col("source_size")
    sources = targets.withColumns({"whole": full_copies, "sample": sample_size})
    words_by_priority = doc_stats.groupBy("source_key", "priority").agg(
        F.sum("size").alias("words")
    )
    cumulative_window = Window.partitionBy("source_key").orderBy("priority")
    higher_priority_words = col("source_size") - F.sum("words").over(cumulative_window)
    lower_bound = try_divide(
        col("sample") - higher_priority_words,
        F.sum(expr("priority * words")).over(cumulative_window),
    )
    bounds = words_by_priority.join(sources, "source_key").withColumn(
        "bound", lower_bound
    )
    return bounds.groupBy(*sources.columns).agg(F.max("bound").alias("chance"))


def _sampling_rank() -> Column:
    """Return ``q / (1 + q)`` scaled to a 32-bit integer, with ``q`` = random / inclusion odds."""
    inclusion_prob = least(col("chance") * col("priority"), lit(1.0))
    q_numerator = col("uniform") * (1 - inclusion_prob)
    q_denominator = (1 - col("uniform")) * inclusion_prob
    return floor(q_numerator / (q_numerator + q_denominator) * (2**_RANK_BITS - 1))


def _find_rank_cutoffs(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """For each sampled source, find the exclusive rank cutoff that best matches its sample size."""
    sampled_sources = sources.filter("sample > 0")
    ranked = join_lookups(
        doc_stats.filter("size > 0").drop("source"),
        Lookup(sampled_sources, "source_key"),
    )
    ranked = materialize(
        ranked.select("source_key", "size", _sampling_rank().alias("rank"))
    )
    state = sampled_sources.selectExpr(
        "source_key", "0L AS prefix", "sample AS missing"
    )
    preceding_words = expr(
        "sum(words) OVER (PARTITION BY source_key ORDER BY prefix) - words"
    )
    for shift in range(_RANK_BITS, 0, -_DIGIT_BITS):
        candidates = join_lookups(
            ranked.withColumn("bin", xxhash64("source_key", shiftright("rank", shift))),
            Lookup(
                state.select(xxhash64("source_key", "prefix").alias("bin"), "missing"),
                "bin",
            ),
        )
        next_prefix = shiftright("rank", shift - _DIGIT_BITS).alias("prefix")
        state = materialize(
            candidates.groupBy("source_key", next_prefix)
            .agg(F.sum("size").alias("words"), F.max("missing").alias("missing"))
            .withColumn("missing", col("missing") - preceding_words)
            .filter("missing > 0 AND missing <= words")
        )
    return state.selectExpr(
        "source_key", "prefix + int(2 * missing >= words) AS cutoff"
    )
