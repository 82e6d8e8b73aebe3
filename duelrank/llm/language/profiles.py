"""Language profiles: each language's scripts and fixed-size naive Bayes weights."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duelrank.errors import SchemaError
from duelrank.llm.arrays import slice_batches
from duelrank.llm.corpus import sanitize_utf8
from duelrank.llm.language.words import (
    NUM_FEATURES,
    NUM_SCRIPTS,
    Words,
    extract_features,
    script_table,
    extract_words,
)
from duelrank.operators.sizing import repartition_small_input

UNITS_PER_NAT = 16
"""Scores are quantized to integers so that sums are independent of summation order."""

MAX_LANGUAGES = 256
SLICE_BYTES = 2**20

_BACKGROUND_SHARE = 0.05
_MIN_SCRIPT_SHARE = 0.02


@dataclass(frozen=True)
class LanguageProfiles:
    """A language identification model of at most 64 MiB, regardless of training set size.

    Attributes:
        languages: Sorted language names.
        writes: ``[language, script]`` mask of the scripts allowed for each language.
        weights: ``[language, feature]`` log ratios of feature frequency to its mean over languages.
    """

    languages: list[str]
    writes: np.ndarray
    weights: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        """Sum each word's feature weights into a ``[language, word]`` score matrix."""
        chunks = [np.empty((len(self.languages), 0), np.int64)]
        for starts, letters, trigrams, short_words in extract_features(words):
            chunk = np.empty((len(self.languages), len(starts)), np.int64)
            for scores, weights in zip(chunk, self.weights, strict=True):
                char_scores = np.add(
                    weights.take(letters), weights.take(trigrams), dtype=np.int64
                )
                scores[:] = np.add.reduceat(char_scores, starts) + weights.take(
                    short_words
                )
            chunks.append(chunk)
        return np.hstack(chunks)


def fit_languages(docs: DataFrame) -> LanguageProfiles:
    """Fit language profiles on ``text`` and ``lang``, ignoring rows that are missing either.

    Raises:
        SchemaError: If ``lang`` has more than ``MAX_LANGUAGES`` distinct values.
    """
    lang = col("lang").cast("string").alias("lang")
    language_rows = (
        docs.select(lang).dropna().distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise SchemaError(f"lang has more than {MAX_LANGUAGES} different values")
    names = sorted(name for (name,) in language_rows)
    examples_df = (
        repartition_small_input(docs)
        .select(lang, sanitize_utf8().alias("text"))
        .dropna()
    )
    counts_df = examples_df.mapInArrow(
        partial(_count_features, names, script_table()),
        "language long, place long, times long",
    )
    language_ids, indices, totals = (
        counts_df.groupBy("language", "place").sum("times").toArrow().columns
    )
    counts = np.zeros((len(names), NUM_FEATURES + NUM_SCRIPTS), np.float32)
    counts[language_ids.to_numpy(), indices.to_numpy()] = totals.to_numpy()
    counts[:, 0] = 0
    observed_ids = np.flatnonzero(counts[:, NUM_FEATURES:].any(axis=1))
    feature_freqs, script_freqs = (
        _normalize_counts(part)
        for part in np.hsplit(counts[observed_ids], [NUM_FEATURES])
    )

    script_mask = script_freqs >= _MIN_SCRIPT_SHARE
    script_mask[:, ~script_mask.any(axis=0)] = True
    background = feature_freqs.sum(axis=0) / max(1, len(observed_ids))
    ratios = np.divide(
        feature_freqs, background, out=np.ones_like(feature_freqs), where=background > 0
    )
    log_ratios = np.log((1 - _BACKGROUND_SHARE) * ratios + _BACKGROUND_SHARE)
    weights = np.rint(log_ratios * UNITS_PER_NAT).astype(np.int8)
    return LanguageProfiles([names[i] for i in observed_ids], script_mask, weights)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _count_features(
    names: list[str], table: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each language's feature counts, followed by its letter counts per script."""
    counts_by_language = defaultdict(
        lambda: np.zeros(NUM_FEATURES + NUM_SCRIPTS, np.int64)
    )
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        for lang in batch["lang"].unique():
            counts = counts_by_language[names.index(lang.as_py())]
            words = extract_words(
                batch["text"].filter(pc.equal(batch["lang"], lang)), table
            )
            np.add.at(counts[NUM_FEATURES:], words.scripts, words.stops - words.starts)
            for _, *feature_arrays in extract_features(words):
                np.add.at(counts, np.concatenate(feature_arrays), 1)
    for language_id, counts in counts_by_language.items():
        indices = np.flatnonzero(counts)
        language_ids = np.full(len(indices), language_id)
        yield pa.record_batch(
            {"language": language_ids, "place": indices, "times": counts[indices]}
        )
