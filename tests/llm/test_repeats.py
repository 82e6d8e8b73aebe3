"""Test suffix sorting and substring deduplication against brute-force implementations."""

from __future__ import annotations

import os
import random
from itertools import compress, groupby, pairwise

import numpy as np
import pytest

from duelrank.llm.repeats import find_repeats, remove_repeats
from duelrank.llm.repeats.bwt import sort_suffixes
from duelrank.llm.task_files import own_folder
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    to_multiset,
    make_documents_df,
    random_text,
)


@pytest.mark.parametrize("block", [5, 64, 2**17])
@pytest.mark.parametrize(
    "shape", [(1, 1, 2), (1, 9, 1), (20, 12, 2), (30, 7, 256), (3, 60, 3)]
)
def test_sort_suffixes_returns_bwt_lcp_and_suffix_arrays(tmp_path, shape, block):
    num_strings, width, alphabet_size = shape
    strings = np.random.default_rng(num_strings).integers(
        0, alphabet_size, (num_strings, width), np.uint8
    )
    with own_folder(tmp_path.as_uri()) as scratch_dir:
        blocks = list(sort_suffixes(strings, scratch_dir, block))
    bwt, lcps, suffixes = (
        np.concatenate(arrays).tolist() for arrays in zip(*blocks, strict=True)
    )

    expected_order = sorted(
        (bytes(strings[n, k:]), n, k)
        for n in range(num_strings)
        for k in range(width + 1)
    )
    assert suffixes == [n * (width + 1) + k for _, n, k in expected_order]
    assert bwt == [strings[n, k - 1] if k else 0 for _, n, k in expected_order]
    assert lcps == [
        0,
        *(len(os.path.commonprefix([a[0], b[0]])) for a, b in pairwise(expected_order)),
    ]
    assert not list(tmp_path.iterdir())


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    shared_text = random_text(50, 60)
    rows = []
    for n in range(60):
        start = rng.randrange(200)
        passage = shared_text[start : start + rng.randrange(40, 160)]
        rows.append(
            (rng.randrange(100), random_text(n, 9) + passage + random_text(n + 60, 9))
        )
    long_text = random_text(7, 20_000)
    return [
        *rows,
        *((200 + n, rows[0][1]) for n in range(30)),
        (300, long_text),
        (301, long_text[:70_000] + "#" + long_text[70_001:]),
        (302, "a" * 500),
        (302, "a" * 500),
        (303, "a" * 49 + "b" + "a" * 50),
        (304, "ab" * 200),
        (305, "ba" * 30),
        (306, random_text(8, 20) * 3),
        (307, "x" * 30),
        (308, "y" * 30),
        (309, "x" * 30 + "y" * 30),
        (None, long_text[:500] + "z" * 60),
        (310, "z" * 60),
        *EDGE_CASE_DOCS,
    ]


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for is_duplicate, run in groupby(range(len(mask)), mask.__getitem__)
        if is_duplicate
    )
    return [(run[0], run[-1] + 1) for run in runs]


@pytest.mark.parametrize(
    ("window", "block_bytes", "crowd"),
    [(50, 2**23, 2**14), (50, 20_000, 3), (16, 90_000, 20), (100, 50_000, 1)],
)
def test_find_repeats_matches_brute_force(spark, window, block_bytes, crowd):
    rows, expected = make_corpus(), []
    for (doc_id, text), duplicate_mask in zip(
        rows, brute_force.duplicate_byte_masks(rows, window), strict=True
    ):
        retained_bytes = bytes(
            compress(
                (text or "").encode(),
                (not is_duplicate for is_duplicate in duplicate_mask),
            )
        )
        expected.append(
            (doc_id, len(duplicate_mask), mask_to_spans(duplicate_mask), retained_bytes)
        )
    actual = find_repeats(
        make_documents_df(spark, rows), window, block_bytes, crowd
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in actual
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_remove_repeats_preserves_character_boundaries_and_other_columns(spark):
    passage = "x" * 60
    rows = [
        (1, f"ä{passage}ä"),
        (2, f"<¤{passage}ö>"),
        (3, None),
        (4, passage),
        (None, passage),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert dict(to_multiset(deduplicated_df, "doc_id", "text").keys()) == dict(rows) | {
        2: "<>",
        4: "",
    }
    assert deduplicated_df.filter("doc_id = 2").first()["odd.name"] == {"a": 2}


def test_empty_or_null_input_returns_no_repeats(spark):
    assert find_repeats(make_documents_df(spark, [])).collect() == []
    assert find_repeats(make_documents_df(spark, [(None, None)])).collect() == [
        (None, 0, [], b"")
    ]
