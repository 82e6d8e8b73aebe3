"""Test SimHash fingerprints, bit-sliced search and near-duplicate groups against all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from duelrank.llm.simhash import components, drop_near_duplicates, near_duplicate_groups
from duelrank.llm.simhash.bit_slices import find_close_pairs
from duelrank.session import create_inline_table
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    to_multiset,
    make_documents_df,
    random_text,
)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_find_close_pairs_matches_brute_force(radius):
    rng = random.Random(radius)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randint(0, 6)) for _ in range(300))
    fingerprints = [
        base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    stops = np.repeat([1, 64, 200, 300], [1, 63, 136, 100])
    pair_batches = find_close_pairs(np.array(fingerprints, np.uint64), stops, radius)
    assert [pair for batch in pair_batches for pair in zip(*batch, strict=True)] == [
        (i, j)
        for i, j in combinations(range(300), 2)
        if j < stops[i] and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def make_corpus() -> list[tuple]:
    """Build a corpus of duplicates, a chain of single-word edits, unrelated documents and edge cases."""
    rng = random.Random(0)
    words = random_text(0, 250).split()
    rows = []
    for doc_id in rng.sample(range(100), 80):
        words[rng.randrange(len(words))] = f"new{doc_id}"
        rows.append((doc_id, " ".join(words)))
    duplicates = [
        (100 + n, random_text(1, 40).upper().replace("É", "é")) for n in range(40)
    ]
    other_rows = [(200 + n, random_text(n, 40)) for n in range(1, 20)]
    return [
        *rows,
        *duplicates,
        *other_rows,
        (300, random_text(3, 20_000)),
        (None, random_text(2, 40)),
        *EDGE_CASE_DOCS,
    ]


def compute_expected_groups(rows: list[tuple]) -> tuple[list[int], list[int], dict]:
    fingerprints = [brute_force.fingerprint(text) for _, text in rows]
    roots = brute_force.connected_components(fingerprints, 3)
    ids_by_root = defaultdict(set)
    for root, (doc_id, _) in zip(roots, rows, strict=True):
        ids_by_root[root].add(doc_id)
    return (
        fingerprints,
        roots,
        {
            root: min(doc_ids - {None}, default=None)
            for root, doc_ids in ids_by_root.items()
        },
    )


@pytest.mark.parametrize("part_size", [2048, 3])
def test_near_duplicate_groups_match_brute_force(spark, as_if_large, part_size):
    rows = make_corpus()
    fingerprints, roots, min_id_by_root = compute_expected_groups(rows)
    actual = near_duplicate_groups(
        make_documents_df(spark, rows), part_size=part_size
    ).collect()
    assert len(set(fingerprints)) > len(min_id_by_root) + 20
    assert Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == Counter(
        (doc_id, fingerprints[i], min_id_by_root[roots[i]])
        for i, (doc_id, _) in enumerate(rows)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = make_corpus()
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in compute_expected_groups(rows)[2].values()
    )


def test_connected_components_resolve_long_path_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(components, "_LINKS_IN_MEMORY", 100)
    path = random.Random(0).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in pairwise(path)] + [(1001, 1000)]
    roots_df = components.find_connected_components(
        create_inline_table(spark, edges, components.EDGE_SCHEMA)
    )
    assert sorted(roots_df.collect()) == [
        *((node, 0) for node in range(1, 300)),
        (1001, 1000),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
