"""Test Viterbi decoding against a naive implementation, and segmentation of mixed synthetic languages."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from duelrank.llm.arrays import lengths_to_offsets
from duelrank.llm.language import fit_languages, identify_languages
from duelrank.llm.language.viterbi import decode_spans
from tests.llm.samples import EDGE_CASE_DOCS, make_documents_df, random_text

SYLLABLES = {"aa": "ka lo mi nu pé", "bb": "sch ung ver ei tz", "cc": "да не то ми ра"}


def random_language_text(lang: str, num_words: int, seed: int = 0) -> str:
    return random_text(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (n, random_language_text(lang, 200, n), lang)
        for n, lang in enumerate(3 * [*SYLLABLES], start=10)
    ]
    edge_case_rows = [
        (1, None, "aa"),
        (2, "no label", None),
        (3, "123", "digits"),
        (None, "", None),
    ]
    return fit_languages(
        make_documents_df(spark, rows + edge_case_rows, ", lang string")
    )


@pytest.mark.parametrize(("spread", "penalty"), [(20, 30), (2, 40), (1, 5), (9, 0)])
def test_decoded_spans_have_optimal_score(spread, penalty):
    offsets = lengths_to_offsets(np.array([0, 1, 700, 0, 63, 64, 5, 0]))
    scores = np.random.default_rng(0).integers(0, spread, (3, offsets[-1]))
    spans = decode_spans(scores, offsets, penalty)
    labels = np.repeat(spans.labels, spans.lasts - spans.firsts + 1)
    for start, stop in pairwise(offsets):
        best_scores = np.zeros(3)
        for position in range(start, stop):
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty)
                + scores[:, position]
            )
        path = labels[start:stop]
        num_switches = np.count_nonzero(np.diff(path))
        assert (
            scores[path, np.arange(start, stop)].sum() - penalty * num_switches
            == best_scores.max()
        )


def test_mixed_text_is_split_at_language_boundaries(spark, profiles):
    segments = [("aa", 30), ("bb", 20_000), ("cc", 1), ("aa", 10)]
    text = "1. " + " — ".join(
        random_language_text(*segment).upper() for segment in segments
    )
    loanword_text = f"{random_language_text('aa', 20)} {random_language_text('bb', 1)} {random_language_text('aa', 20)}"
    docs_df = make_documents_df(spark, [(1, text), (2, loanword_text)])
    mixed_row, loanword_row = sorted(identify_languages(docs_df, profiles).collect())
    assert [(text[start:stop], lang) for start, stop, lang in mixed_row.spans] == [
        (random_language_text(*segment).upper(), segment[0]) for segment in segments
    ]
    assert mixed_row.lang_pred == "bb" and 0.99 < mixed_row.score < 1
    assert loanword_row[1:] == ("aa", 1, [(0, len(loanword_text), "aa")])


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    rows = [*EDGE_CASE_DOCS, (1, "́́"), (2, "ελληνικά")]
    actual = identify_languages(make_documents_df(spark, rows), profiles).collect()
    assert profiles.languages == [*SYLLABLES]
    assert Counter(
        (row.doc_id, row.lang_pred != "und", row.score > 0) for row in actual
    ) == Counter(
        (doc_id, *2 * [any(map(str.isalpha, text or ""))]) for doc_id, text in rows
    )


def test_empty_inputs(spark, profiles):
    empty_df = make_documents_df(spark, [], ", lang string")
    assert identify_languages(empty_df, profiles).collect() == []
    untrained_result_df = identify_languages(
        make_documents_df(spark, [(1, "word")]), fit_languages(empty_df)
    )
    assert untrained_result_df.collect() == [(1, "und", 0, [])]
