"""Tests for triple sampling: validity, uniformity, sample size and reproducibility."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import pytest

from duelrank.params import Params
from duelrank.plans import sampling
from tests import brute_force, folders


def _possible_triples(data_dir: str) -> list[tuple[int, int, int]]:
    positives = brute_force.positives(data_dir)
    movies = {movie for _, movie in positives}
    return [
        (u, pos, neg)
        for u, pos in positives
        for neg in movies
        if (u, neg) not in positives
    ]


def _assert_uniform(sample: list[tuple], population: list[tuple]) -> None:
    """Assert that user, positive, negative and triple frequencies match uniform sampling."""
    assert set(sample) <= set(population)
    for fields in (slice(0, 1), slice(1, 2), slice(2, 3), slice(0, 3)):
        observed = Counter(triple[fields] for triple in sample)
        for key, population_count in Counter(
            triple[fields] for triple in population
        ).items():
            expected = len(sample) * population_count / len(population)
            assert abs(observed[key] - expected) <= 5 * math.sqrt(expected) + 5
    expected_unsampled = len(population) * math.exp(-len(sample) / len(population))
    assert len(population) - len(set(sample)) == pytest.approx(
        expected_unsampled, rel=0.1, abs=10
    )


def test_minibatches_are_full_and_uniform(spark, odd_data, as_if_large):
    rows = sampling.sample_training_batches(
        spark, odd_data, batch_size=6000, batches=10
    ).collect()
    assert sorted(row[:2] for row in rows) == list(
        product(range(1, 11), range(1, 6001))
    )
    population = _possible_triples(odd_data)
    _assert_uniform([row[2:] for row in rows], population)
    for batch_no in (1, 10):
        _assert_uniform(
            [row[2:] for row in rows if row.batch_no == batch_no], population
        )


@folders.parametrize_datasets("medium", "odd")
def test_test_set_size_scales_with_sqrt_of_user_count(spark, data, out):
    positives = brute_force.positives(data)
    users, movies = map(set, zip(*positives, strict=True))
    rows = sorted(sampling.sample_test_set(spark, data, out).collect())
    expected_size = math.ceil(int(100 * math.sqrt(len(users))) / 1000) * 1000
    assert [row.triple_no for row in rows] == list(range(1, expected_size + 1))
    for _, user, pos, neg in rows:
        assert (
            (user, pos) in positives and neg in movies and (user, neg) not in positives
        )
    assert sorted(folders.read_parquet_rows(f"{out}/test_set")) == rows


def test_sample_depends_on_seed_not_row_order_or_duplicates(spark, odd_data, tmp_path):
    ratings = folders.read(odd_data, "ratings")
    for chunk in (ratings[::-2], ratings[::-1], ratings[:9]):
        reordered_data = folders.write(tmp_path, ratings=chunk)
    baseline, same_seed_sample, other_seed_sample = (
        sorted(
            sampling.sample_test_set(spark, data, params=Params(seed=seed)).collect()
        )
        for data, seed in ((odd_data, 1), (reordered_data, 1), (odd_data, 2))
    )
    assert baseline == same_seed_sample != other_seed_sample


def test_samples_uniformly_from_dense_rating_matrix(spark, tmp_path):
    pairs = set(product(range(30), range(20))) - {(0, 0), (1, 5), (1, 6)}
    data = folders.write(tmp_path, ratings=folders.make_ratings(pairs))
    sample = [row[1:] for row in sampling.sample_test_set(spark, data).collect()]
    assert len(sample) == 1000
    _assert_uniform(sample, _possible_triples(data))


@pytest.mark.parametrize(
    "job", [sampling.sample_test_set, sampling.sample_training_batches]
)
@pytest.mark.parametrize("pairs", [[], [(1, 1), (2, 1)]])
def test_logs_and_returns_empty_when_no_valid_triples_exist(
    spark, job, pairs, tmp_path, caplog
):
    assert job(
        spark, folders.write(tmp_path, ratings=folders.make_ratings(pairs))
    ).isEmpty()
    assert "no triple is possible" in caplog.text
