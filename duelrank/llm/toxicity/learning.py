"""Learn the insult lexicon and calibrate toxicity probabilities from labelled documents."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    xxhash64,
)

from duelrank.llm.corpus import sanitize_utf8, cast_id
from duelrank.llm.toxicity.scoring import (
    LETTERS,
    STEM_LENGTHS,
    ToxicityModel,
    log_evidence,
    with_clauses,
)
from duelrank.operators.sizing import MAX_BROADCAST_ROWS, repartition_small_input
from duelrank.sources.scratch import materialize, scratch_scope

_MAX_WORD_LENGTH = 40
_MAX_CANDIDATES = 200_000
_MIN_SUPPORT = 3
_MAX_SUPPORT_PER_DOCUMENT = 3
_MIN_STRENGTH = 0.6
_PRIOR_PRECISION = 0.2


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    initial_model: ToxicityModel | None = None,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Extend a model's lexicon and calibrate it on documents labelled ``toxic`` 0 or 1.

    Labels that are null, have a null id or match no document are ignored. Conflicting labels
    resolve to toxic, and documents are deduplicated by id. The initial model is returned unchanged
    unless both classes are present.

    Args:
        docs: The input documents.
        labels: A DataFrame with ``doc_id`` and ``toxic`` columns.
        initial_model: Provides the grammar and seed lexicon. Defaults to ``ToxicityModel()``.
        max_examples: Maximum number of labelled documents to train on, sampled by id hash.
        max_terms: Maximum number of words and stems to add to the lexicon.
    """
    if not 0 < max_examples <= MAX_BROADCAST_ROWS:
        raise ValueError(f"max_examples must be from 1 to {MAX_BROADCAST_ROWS}")
    model = initial_model or ToxicityModel()
    with scratch_scope(docs.sparkSession):
        examples = repartition_small_input(
            materialize(_build_training_examples(docs, labels, max_examples))
        )
        base_rate = examples.agg(avg("toxic")).first()[0]
        if base_rate in (None, 0, 1):
            return model
        model = replace(
            model, insults=model.insults | _insults(examples, base_rate, max_terms)
        )
        matched = with_clauses(examples, [col("toxic")], model)
        bins = matched.groupBy(F.round(log_evidence(), 2)).agg(
            count("*"), F.sum("toxic")
        )
        return _calibrate(model, *np.array(sorted(bins.collect()), float).T)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.select(
            cast_id(), (col("toxic").cast("int") > 0).cast("int").alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select(cast_id(), sanitize_utf8().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _insults(examples: DataFrame, base_rate: float, max_terms: int) -> dict[str, float]:
    """Return words and stems significantly associated with toxicity, mapped to their strengths."""
    words = regexp_extract_all(lower("text"), lit(LETTERS), 0)
    vocabulary = (
        examples.select("toxic", explode(array_distinct(words)).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("support"), F.sum(1 - col("toxic")).alias("clean"))
    )
    terms = materialize(
        vocabulary.withColumn("term", _explode_terms())
        .groupBy("term")
        .agg(F.sum("support").alias("support"), F.sum("clean").alias("clean"))
        .filter(
            f"support + clean >= {_MIN_SUPPORT} AND length(term) <= {_MAX_WORD_LENGTH}"
        )
    )
    # Correct for multiple testing: about one of n terms reaches a log-likelihood ratio of ln(n) by chance.
    llr = _log_likelihood_ratio(base_rate)
    strength = _term_strength(base_rate)
    is_predictive = (llr > math.log(1 + terms.count())) & (strength >= _MIN_STRENGTH)
    sort_keys = llr.desc(), "term"
    candidates = terms.filter(is_predictive).orderBy(*sort_keys).limit(_MAX_CANDIDATES)
    confirmed = _count_independent_support(
        examples.filter("toxic = 1"), words, candidates
    ).filter(is_predictive)
    top_terms = confirmed.orderBy(*sort_keys).limit(max_terms)
    return _drop_redundant_stems(
        top_terms.select("term", strength, "uses", "clean").collect()
    )


def _drop_redundant_stems(terms: list[tuple[str, float, int, int]]) -> dict[str, float]:
    """Drop stems whose strength is explained by longer terms, such as ``lose*`` by ``loser``.

    A term's *margin* is its number of toxic occurrences in excess of the minimum fraction
    ``_MIN_STRENGTH``, counting only words that no longer term covers.
    """
    insults, explained = {}, Counter()
    for term, strength, toxic_count, clean_count in sorted(terms, key=_specificity_key):
        margin = (
            (1 - _MIN_STRENGTH) * toxic_count
            - _MIN_STRENGTH * clean_count
            - explained[term]
        )
        if margin > -1:
            insults[term] = strength
            term_text = term.removesuffix("*")
            explained.update(
                {f"{term_text[:length]}*": margin for length in STEM_LENGTHS}
            )
    return insults


def _specificity_key(row: tuple) -> tuple[bool, int]:
    return row[0].endswith("*"), -len(row[0])


def _count_independent_support(
    toxic_docs: DataFrame, words: Column, candidates: DataFrame
) -> DataFrame:
    """Recompute support so that rare words in duplicated toxic text are not learned as insults.

    Support is capped by the number of distinct (previous word, next word) contexts and by a
    per-document limit. A term must occur in at least two documents, and a stem must match at least
    ``_MIN_SUPPORT`` distinct words.
    """
    word_positions = toxic_docs.select("doc_id", words.alias("words")).select(
        "*", posexplode("words").alias("place", "word")
    )
    occurrences = word_positions.selectExpr(
        "doc_id",
        "word",
        "coalesce(get(words, place - 1), string(doc_id)) AS before",
        "coalesce(get(words, place + 1), string(doc_id)) AS after",
    )
    doc_count = count_distinct("doc_id")
    support_caps = (
        count_distinct("before", "after"),
        doc_count * _MAX_SUPPORT_PER_DOCUMENT,
    )
    return (
        occurrences.withColumn("term", _explode_terms())
        .join(broadcast(candidates), "term")
        .groupBy("term", "clean")
        .agg(
            least(F.max("support"), *support_caps).alias("support"),
            F.max("support").alias("uses"),
            doc_count.alias("documents"),
            count_distinct("word").alias("forms"),
        )
        .filter(f"documents > 1 AND (forms >= {_MIN_SUPPORT} OR term NOT LIKE '%*')")
    )


def _explode_terms() -> Column:
    """Explode ``word`` into one row for the word itself and one for each of its stems."""
    stems = (
        f"IF(length(word) >= {n}, left(word, {n}) || '*', NULL)" for n in STEM_LENGTHS
    )
    return explode(expr(f"array(word, {', '.join(stems)})"))


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Compute the log-likelihood ratio of a term's toxic rate against ``base_rate``."""
    support, clean = col("support"), col("clean")
    term_rate = support / (support + clean)
    parts = support * log(term_rate / base_rate), clean * log(
        (1 - term_rate) / (1 - base_rate)
    )
    return sum(coalesce(part, lit(0.0)) for part in parts)


def _term_strength(base_rate: float) -> Column:
    """Compute a term's smoothed toxic rate, rescaled from ``[base_rate, 1]`` to ``[0, 1]``."""
    smoothed_rate = (col("support") + base_rate) / (col("support") + col("clean") + 1)
    return (smoothed_rate - base_rate) / (1 - base_rate)


def _calibrate(
    model: ToxicityModel,
    evidence_bins: np.ndarray,
    counts: np.ndarray,
    toxic_counts: np.ndarray,
) -> ToxicityModel:
    """Fit a logistic regression by damped Newton steps, with current coefficients as a weak prior."""
    features = np.stack([np.ones_like(evidence_bins), evidence_bins])
    coefs = prior = np.array([model.intercept, model.slope])
    for _ in range(100):
        probs = (1 + np.tanh(coefs @ features / 2)) / 2
        gradient = features @ (toxic_counts - counts * probs) - _PRIOR_PRECISION * (
            coefs - prior
        )
        hessian = features * (counts * probs * (1 - probs)) @ features.T
        step = np.linalg.solve(hessian + _PRIOR_PRECISION * np.eye(2), gradient)
        coefs = coefs + step / max(1, np.abs(step).max())
    return replace(model, intercept=float(coefs[0]), slope=float(coefs[1]))
