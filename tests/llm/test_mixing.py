"""Test source targets against a reference budget allocation, and sampling against a per-source sort."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from duelrank.llm import mixing
from duelrank.llm.mixing import allocate_copies, repeat_rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    to_multiset,
    make_documents_df,
    get_physical_plan,
    random_text,
)

SOURCES = ["B", "a", "a", "a", "a", "b", "～", "😀", None]


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    rows = [
        (n, random_text(n, rng.randint(1, 80)), rng.choice(SOURCES)) for n in range(600)
    ]
    return [
        *rows,
        *((*row, "odd") for row in EDGE_CASE_DOCS),
        (700, "", "void"),
        (701, "x " * 9000, "b"),
    ]


def mixed(spark, rows):
    return make_documents_df(spark, rows, ", source string")


def test_sampled_source_sizes_approximate_targets(spark, as_if_large):
    rows, source_sizes = make_corpus(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(brute_force.split_words(text))
    sorted_sources = [*sorted(set(source_sizes) - {None}), None]
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = brute_force.allocate_budget(source_sizes, weights, 1.5, 2)

    allocated_df = allocate_copies(mixed(spark, rows), (5, 2, 1), 1.5, 2)
    allocations = allocated_df.collect()
    by_source = defaultdict(list)
    for alloc in allocations:
        by_source[alloc.row.source].append(alloc)
        assert alloc.size == len(brute_force.split_words(alloc.row.text))
        assert alloc.source_size == source_sizes[alloc.row.source]
        assert alloc.target == pytest.approx(targets[alloc.row.source])
        assert (
            abs(alloc.copies - (alloc.target / alloc.source_size if alloc.size else 0))
            < 1
        )
    for source, source_allocations in by_source.items():
        sampled_size = sum(alloc.size * alloc.copies for alloc in source_allocations)
        assert (
            abs(sampled_size - targets[source])
            <= max(alloc.size for alloc in source_allocations) / 2
        )
    assert len(allocations) == len(rows) and "Python" not in get_physical_plan(
        allocated_df
    )

    reallocated_df = allocate_copies(
        mixed(spark, rows[::-1]).repartition(3), (5, 2, 1), 1.5, 2
    )
    expected = Counter(
        (alloc.row.doc_id,) for alloc in allocations for _ in range(alloc.copies)
    )
    assert to_multiset(repeat_rows(reallocated_df), "doc_id") == expected


def test_sample_is_prefix_of_pareto_order(spark):
    docs_df = mixed(spark, [(n, "word", "web") for n in range(1000)])
    priority = expr(
        "CASE WHEN doc_id < 100 THEN 50 WHEN doc_id < 400 THEN 4 ELSE 1 END"
    )
    stats_df = mixing._compute_sampling_stats(docs_df, priority, 42).orderBy(
        "row.doc_id"
    )
    uniform = np.array([row.uniform for row in stats_df.collect()])
    # 100 documents have inclusion probability 1; the other 270 come from 300 * 0.6 + 600 * 0.15.
    inclusion_probs = np.repeat([1, 0.6, 0.15], [100, 300, 600])
    pareto_order = np.argsort(
        uniform / (1 - uniform) * (1 - inclusion_probs) / inclusion_probs
    )
    sampled_df = repeat_rows(
        allocate_copies(docs_df, {"web": 1}, 0.37, priority=priority)
    )
    assert sorted(row.doc_id for row in sampled_df.collect()) == sorted(
        pareto_order[:370]
    )


def test_excludes_unweighted_sources_and_respects_max_repeats(spark):
    docs_df = mixed(
        spark, [(1, "a b", "kept"), (2, "c d e f g h", "other"), (3, "i", None)]
    )
    allocated_df = allocate_copies(
        docs_df, {"kept": 1, None: 1}, budget=5, max_repeats=3
    )
    assert to_multiset(allocated_df, "row.doc_id", "target", "copies").keys() == {
        (1, 6, 3),
        (2, 0, 0),
        (3, 3, 3),
    }


def test_empty_input_returns_no_allocations(spark):
    assert allocate_copies(mixed(spark, []), (5, 2, 1)).collect() == []
