"""Test the quantized block join against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from duelrank.llm import neighbours
from duelrank.llm.neighbours import nearest_neighbours
from duelrank.session import create_inline_table


def make_embeddings_df(spark, rows):
    df = create_inline_table(spark, rows, "vec_id bigint, embedding array<double>")
    return df.selectExpr("*", "1 AS score", "2 AS digest", "3 AS block")


@pytest.mark.parametrize("block_numbers", [2**22, 400])
def test_nearest_neighbours_match_brute_force(spark, monkeypatch, block_numbers):
    monkeypatch.setattr(neighbours, "_TILE", (7, 50))
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 16))
    vectors[100:200] = vectors[100]
    # These vectors differ by far less than the 8-bit quantization error.
    vectors[200:250] = vectors[200] + 1e-3 * vectors[:50]
    expected = []
    for query_id in range(0, 300, 5):
        query, candidate_ids = vectors[query_id], (
            n for n in range(300) if n != query_id
        )
        scores = [
            math.fsum(query * vector) / math.hypot(*query) / math.hypot(*vector)
            for vector in vectors
        ]
        top_ids = sorted(candidate_ids, key=scores.__getitem__, reverse=True)[:5]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        ]

    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    actual = nearest_neighbours(
        embeddings_df.filter("vec_id % 5 = 0"), embeddings_df, 5, block_numbers
    ).collect()
    assert sorted(actual) == [pytest.approx(row, abs=1e-12) for row in expected]


def test_bounds_prune_most_candidate_pairs():
    vectors = np.random.default_rng(0).normal(size=(2000, 64)).tolist()
    block = neighbours._quantize(
        pa.table({"vec_id": range(2000), "embedding": vectors})
    )
    rows, _ = neighbours._prune_candidates(
        block.part(0, 50), block, np.full(50, -2.0), 5
    )
    assert 50 * 5 <= len(rows) < 50 * 20


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [1e300, 0.0]),
        (3, [0.0, -1e-300]),
        (4, [1.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*rows, (None, [3.0, 4.0]), *enumerate(invalid_vectors, start=10)]
    )
    assert sorted(nearest_neighbours(embeddings_df, embeddings_df).collect()) == [
        pytest.approx(row)
        for row in [
            (1, 1, 2, 0.6),
            (1, 2, 3, -0.8),
            (2, 1, 1, 0.6),
            (2, 2, 3, 0),
            (3, 1, 2, 0),
            (3, 2, 1, -0.8),
        ]
    ]


def test_empty_corpus_returns_no_neighbours(spark):
    assert (
        nearest_neighbours(
            make_embeddings_df(spark, [(1, [1.0])]), make_embeddings_df(spark, [])
        ).count()
        == 0
    )
