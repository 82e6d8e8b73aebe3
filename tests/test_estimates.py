"""Tests for the accuracy of approximate jobs against brute-force results."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame
from duelrank.plans import gradients, serving
from tests import folders
from tests.brute_force import ReferenceModel


def _read_valid_ratings(data_dir: str) -> list[tuple]:
    return [row for row in folders.read(data_dir, "ratings") if None not in row[:2]]


def _recall(
    top_k_df: DataFrame, queries: list[int], ids: list[int], scores: np.ndarray
) -> float:
    """Validate ranked results against the exact score matrix and return recall@10.

    Excluded candidates have a score of -inf in `scores`.
    """
    retrieved = defaultdict(list)
    index_by_id = {entity: idx for idx, entity in enumerate(ids)}
    for query, rank, candidate, score in sorted(top_k_df.collect()):
        assert rank == len(retrieved[query]) + 1
        retrieved[query].append((-score, candidate))
    assert retrieved.keys() <= set(queries)
    hits = []
    for query, query_scores in zip(queries, scores, strict=True):
        entries, top_scores = (
            retrieved[query],
            np.sort(query_scores[query_scores > -np.inf])[-10:],
        )
        expected = query_scores[[index_by_id[candidate] for _, candidate in entries]]
        assert entries == sorted(set(entries)) and len(entries) == len(top_scores)
        assert np.allclose(
            [-neg_score for neg_score, _ in entries], expected, rtol=1e-9, atol=1e-9
        )
        hits.extend(expected >= top_scores.min(initial=np.inf) - 1e-12)
    return np.mean(hits or 1)


def _neighbour_recall(spark, data_dir: str) -> float:
    users = {user: v for user, v in folders.read(data_dir, "user_factors") if any(v)}
    unit_vectors = np.array([v / np.linalg.norm(v) for v in users.values()]).reshape(
        -1, 25
    )
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    return _recall(
        serving.approx_similar_users(spark, data_dir), list(users), list(users), cosines
    )


@folders.parametrize_datasets("medium", "odd", "empty")
def test_margin_quantiles(spark, data):
    model = ReferenceModel.stored(data)
    margins = defaultdict(list)
    for _, batch_no, user, pos, neg in folders.read(data, "train_triples"):
        if user in model.users and pos in model.movies and neg in model.movies:
            margins[batch_no].append(model.score(user, pos) - model.score(user, neg))
    rows = sorted(gradients.approx_margin_quantiles(spark, data).collect())
    assert [row[:2] for row in rows] == [
        (batch_no, pct)
        for batch_no in sorted(margins)
        for pct in (1, 10, 25, 50, 75, 90, 99)
    ]
    for batch_no, percentile, num_triples, margin in rows:
        ranks = 1 + np.flatnonzero(np.abs(np.sort(margins[batch_no]) - margin) < 1e-6)
        assert num_triples == len(margins[batch_no])
        assert (
            np.abs(ranks - num_triples * percentile / 100).min()
            <= 0.002 * num_triples + 1
        )


@folders.parametrize_datasets("medium", "odd", "empty")
def test_approx_similar_users_recall(spark, data):
    assert _neighbour_recall(spark, data) >= 0.8


@pytest.mark.parametrize("copies", [0, 1500, 2995])
def test_approx_similar_users_recall_with_random_and_duplicate_vectors(
    spark, tmp_path, copies
):
    vectors = np.random.default_rng(3).normal(size=(3000, 25))
    vectors[:copies] = vectors[0]
    vectors[-1] = 0
    data = folders.write(tmp_path, user_factors=enumerate(vectors.tolist()))
    assert _neighbour_recall(spark, data) >= 1 - 0.2 * (1 - copies / len(vectors))
