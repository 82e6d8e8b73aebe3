"""Test language model scores against reference implementations."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from duelrank.llm.lm import context_tree, score_texts, scoring, weighting
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_DOCS, make_documents_df, random_text


@pytest.mark.parametrize(
    ("depth", "head_bytes"), [(6, 2000), (5, 0), (4, 2000), (2, 2**20)]
)
def test_scores_match_brute_force(spark, monkeypatch, depth, head_bytes):
    monkeypatch.setattr(context_tree, "_GRAMS_PER_WINDOW", 97)
    rows = (
        [(n, random_text(n, 30)) for n in range(12)]
        + [(12, random_text(12, 600))]
        + EDGE_CASE_DOCS
    )
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 3 != 1]
    counts = Counter(
        token
        for text in train_texts
        for token in [*brute_force.split_words(text), None]
    )
    smoothed_total = counts.total() + (len(counts) + 1) / 2
    trees = brute_force.ContextTrees(train_texts, depth)
    expected = []
    for doc_id, text in rows:
        frequencies = [
            counts[token] for token in [*brute_force.split_words(text), None]
        ]
        doc_stats = (
            doc_id,
            doc_id is not None and doc_id % 3 == 1,
            len(frequencies),
            sum(map(bool, frequencies)),
        )
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in frequencies
        )
        expected.append(
            (*doc_stats, counts.total(), base_score, trees.log10_probability(text))
        )

    scored_df = score_texts(
        make_documents_df(spark, rows), expr("pmod(doc_id, 3) = 1"), depth, head_bytes
    )
    actual = sorted((row[:7] for row in scored_df.collect()), key=str)
    expected.sort(key=str)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    np.testing.assert_allclose(
        [row[5:] for row in actual], [row[5:] for row in expected], rtol=1e-7
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = score_texts(make_documents_df(spark, [(1, "ab  c")]), lit(True)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert (row.bits_per_byte, row.score) == pytest.approx((8, -40 * math.log10(2)))


def test_empty_input_returns_no_scores(spark):
    assert score_texts(make_documents_df(spark, []), lit(False)).collect() == []


@pytest.mark.parametrize("kept", [0, 10**6])
def test_word_counts_are_independent_of_flush_threshold(monkeypatch, kept):
    monkeypatch.setattr(scoring, "_PENDING_COUNTS", 50)
    monkeypatch.setattr(scoring, "_KEPT_COUNTS", kept)
    texts = [random_text(n, 40) for n in range(9)]
    word_counts = Counter()
    batches = (pa.record_batch({"held_out": [False], "text": [text]}) for text in texts)
    for row in pa.Table.from_batches(
        scoring._count_words_and_ngrams(5, batches)
    ).to_pylist():
        word_counts[row["word"]] += row["learned"]
    assert word_counts.pop(None) == sum(len(text.encode()) + 1 for text in texts)
    assert word_counts == Counter(
        word for text in texts for word in brute_force.split_words(text)
    )


@pytest.mark.parametrize("depth", [3, 5, 6])
def test_next_byte_probabilities_sum_to_one(depth):
    data = np.frombuffer(random_text(0, 200).encode(), np.uint8)
    (train_ngrams,) = context_tree.extract_ngrams(data, np.array([0, len(data)]), depth)
    ngrams = np.append(train_ngrams, train_ngrams[50] & ~0xFF | np.arange(256))
    frequencies = (np.arange(len(ngrams)) < len(train_ngrams)).astype(int)
    subtrees = [
        subtree[:3]
        for _, _, subtree in weighting.compute_subtree_weights(
            ngrams, frequencies, depth
        )
    ]
    roots, counts, log_weighted = map(np.hstack, zip(*subtrees, strict=True))
    middle_weights = weighting.compute_middle_weights(
        roots, counts, log_weighted, depth
    )
    totals = np.zeros((3, 2**16))
    for total, values in zip(
        totals, [*middle_weights.counts, middle_weights.log_weighted], strict=True
    ):
        np.add.at(total, middle_weights.roots & 0xFFFF, values)
    mixture = weighting.propagate_mixture(
        roots, middle_weights, weighting.compute_top_weights(totals[:2], totals[2])
    )
    sorted_mixture = weighting.Mixture(
        *(field[..., np.argsort(roots)] for field in mixture)
    )
    bits = weighting.code_lengths(ngrams, frequencies, depth, sorted_mixture)
    assert np.sum(2 ** -bits[-256:]) == pytest.approx(1)
    assert bits[:-256].mean() < 3
