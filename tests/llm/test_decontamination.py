"""Test benchmark overlap against a brute-force search, and removal of contaminated documents and spans."""

from __future__ import annotations

import pytest

from duelrank.llm import decontamination
from duelrank.llm.decontamination import overlap_report, remove_documents, remove_spans
from duelrank.session import create_inline_table
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    to_multiset,
    make_documents_df,
    get_physical_plan,
    random_text,
)

PASSAGE = random_text(100, 25)
BENCHMARK = [
    (10, PASSAGE),
    (10, PASSAGE),
    (9, " ".join(PASSAGE.split()[5:17])),
    (2, "Rows, SHARE an"),
    (3, "äöü"),
    (4, "?!"),
    (5, None),
    (None, "without id"),
]
DOCS = [
    (1, f"{random_text(1, 20)} {PASSAGE} {random_text(2, 20)}"),
    (2, "_".join(PASSAGE.split()[:10])),
    (3, " ".join(PASSAGE.split()[:9])),
    (4, f"{random_text(4, 30_000)} {PASSAGE}, {PASSAGE}"),
    (5, "rows share"),
    *EDGE_CASE_DOCS,
]


def make_benchmark_df(spark, rows):
    return create_inline_table(spark, rows, "item_id bigint, text string").selectExpr(
        "*", "1 AS words"
    )


def assert_report(report_df):
    expected = [
        (doc_id, *brute_force.compute_overlap(text, BENCHMARK, 10))
        for doc_id, text in DOCS
    ]
    assert sorted(map(tuple, report_df.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("broadcast_bytes", [2**26, 1500])
def test_overlap_report_matches_brute_force(spark, broadcast_bytes):
    docs_df = make_documents_df(spark, DOCS)
    benchmark_df = make_benchmark_df(spark, BENCHMARK)
    report_df = overlap_report(docs_df, benchmark_df, 10, broadcast_bytes)
    assert_report(report_df)
    assert "Python" not in get_physical_plan(
        report_df
    ) and "Arrow" not in get_physical_plan(report_df)


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    original_hash = decontamination._window_hash
    monkeypatch.setattr(
        decontamination,
        "_window_hash",
        lambda lengths: (original_hash(lengths) % 3).alias("hash"),
    )
    assert_report(
        overlap_report(
            make_documents_df(spark, DOCS), make_benchmark_df(spark, BENCHMARK)
        )
    )


def test_bitmap_false_positives_are_not_removed(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_BITMAP_WORDS", 1)
    docs_df = make_documents_df(
        spark, [(n, "a b c" if n % 5 == 0 else "a b d") for n in range(200)]
    )
    result_df = remove_documents(docs_df, make_benchmark_df(spark, [(1, "a b c")]))
    assert sorted(row.doc_id for row in result_df.collect()) == [
        n for n in range(200) if n % 5
    ]


def test_bitmap_prefilter_selects_only_join_candidates(spark):
    overlaps_df = create_inline_table(spark, [(1,), (904,)], "id bigint")
    candidates_df, clean_df = decontamination._split_by_id_bitmap(
        make_documents_df(spark, DOCS), overlaps_df
    )
    assert sorted(row.id for row in candidates_df.collect()) == [1, 904, 904]
    assert clean_df.count() == len(DOCS) - 3


def test_remove_documents_preserves_clean_rows_and_schema(spark):
    docs_df = make_documents_df(spark, DOCS)
    result_df = remove_documents(docs_df, make_benchmark_df(spark, BENCHMARK))
    clean_rows = [
        row for row in DOCS if not brute_force.compute_overlap(row[1], BENCHMARK, 10)[1]
    ]
    assert result_df.dtypes == docs_df.dtypes
    assert to_multiset(result_df, "doc_id", "text") == to_multiset(
        make_documents_df(spark, clean_rows), "doc_id", "text"
    )


def test_remove_spans_preserves_surrounding_text(spark):
    rows = [(1, "- Ask: A b, C! Then\nd a b c"), (2, "a b c"), (3, " a b "), (4, None)]
    docs_df = make_documents_df(spark, rows)
    result_df = remove_spans(docs_df, make_benchmark_df(spark, [(1, "a b c")]))
    assert result_df.dtypes == docs_df.dtypes
    assert dict(to_multiset(result_df, "doc_id", "text").keys()) == {
        1: "- Ask: Then\nd ",
        2: "",
        3: " a b ",
        4: None,
    }


def test_empty_inputs(spark):
    assert (
        overlap_report(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK)
        ).collect()
        == []
    )
    report_df = overlap_report(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert report_df.collect() == [(1, 2, 0, [])]


def test_separators_are_non_alphanumeric_ascii_listed_without_ranges(spark):
    assert "-" not in decontamination._SEPARATORS
    rows = [
        (codepoint, f"a{chr(codepoint)}B")
        for codepoint in (*range(0x180), 0x2028, 0x1F600)
    ]
    report_df = overlap_report(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(1, "a b")])
    )
    expected = [
        (codepoint, *brute_force.compute_overlap(text, [(1, "a b")], 10))
        for codepoint, text in rows
    ]
    assert sorted(map(tuple, report_df.collect())) == expected
