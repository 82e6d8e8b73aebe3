"""Test the toxicity grammar on individual clauses, and model training on injected insults.

All insults and threats in this module are synthetic test data.
"""

from __future__ import annotations

import random

import pytest

from duelrank.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    learning,
    score_toxicity,
)
from duelrank.llm.toxicity.scoring import ClauseMatcher
from duelrank.llm.toxicity.transducer import Arc, Transducer
from duelrank.session import create_inline_table
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    to_multiset,
    make_documents_df,
    random_text,
)


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What a stupid idea.", [1]),
        ("You are an IDIOT!", [2]),
        ("You’re a complete idiot", [3]),
        ("You are not an idiot.", [0.1]),
        ("It is not late, you idiot", [2]),
        ("You are not an idiot but a moron", [0.1, 1]),
        ("They said you are an idiot. You moron.", [0.2, 2]),
        ("I said you are an idiot", [2]),
        ('The word "moron" is old', [0.1]),
        ("I will kill you", [3]),
        ("Ich werde dich töten", [3]),
        ("I will never hurt you", [0.15]),
        ("This will kill the process for you", []),
        ("An oxymoron is not stupidity", []),
    ],
)
def test_clauses_are_weighted_by_pattern(text, weights):
    matches = ClauseMatcher(ToxicityModel()).clauses(text)
    assert [weight for _, weight in matches] == pytest.approx(weights)


def test_transducer_composition_matches_sequential_application():
    delay = Transducer.from_rule(
        "ab", "a", lambda previous, symbol: Arc(symbol, previous, 2)
    )
    counter = Transducer.from_rule(
        "ab", 1, lambda n, symbol: Arc((n + (symbol == "b")) % 3, "a", n)
    )
    delay_arcs = list(delay.walk("abbabbbaab"))
    counter_arcs = counter.walk(arc.output for arc in delay_arcs)
    weights = [arc.weight for arc in delay.compose(counter).walk("abbabbbaab")]
    assert weights == [
        left.weight * right.weight
        for left, right in zip(delay_arcs, counter_arcs, strict=True)
    ]


def make_labels_df(spark, rows):
    return create_inline_table(spark, rows, "doc_id bigint, toxic int").selectExpr(
        "*", "1 AS text"
    )


def test_learns_insult_words_and_stems_without_overfitting_to_duplicates(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        words = random_text(doc_id, 60).split()
        for _ in range(3 * (doc_id % 8 == 0)):
            insult = rng.choice(["grunk", "zorbl" + random_text(rng.random(), 1)])
            words.insert(rng.randrange(60), insult)
        rows.append((doc_id, " ".join(words)))
    rows += [
        (1000 + 8 * n, f"a grunk saw the quokka with a grunk {n}") for n in range(20)
    ]
    labels = [(n, int(n % 8 == 0)) for n, _ in rows if not 300 <= n < 400]
    docs_df = make_documents_df(spark, rows + EDGE_CASE_DOCS)
    edge_case_labels = [(None, 1), (1, None), (8, 0), (5000, 1), (900, 0), (904, 0)]
    model = fit_toxicity(docs_df, make_labels_df(spark, labels + edge_case_labels))
    assert {"grunk", "zorbl*"} <= model.insults.keys()
    assert not {"quokka", "saw", "grun*"} & model.insults.keys()
    result_df = drop_toxic(docs_df, model)
    assert result_df.dtypes == docs_df.dtypes
    expected_df = make_documents_df(
        spark, [row for row in rows if row[0] % 8] + EDGE_CASE_DOCS
    )
    assert to_multiset(result_df, "doc_id", "text") == to_multiset(
        expected_df, "doc_id", "text"
    )


def test_drops_stems_that_only_add_non_toxic_words():
    terms = [
        ("lose*", 0.8, 94, 20),
        ("loser", 1, 90, 0),
        ("zorb*", 1, 30, 1),
        ("zorbl*", 1, 9, 0),
    ]
    assert learning._drop_redundant_stems(terms).keys() == {"loser", "zorb*", "zorbl*"}


def test_scores_full_text_and_handles_edge_cases(spark):
    rows = [(1, random_text(1, 100_000) + ". You moron"), *EDGE_CASE_DOCS]
    scored_rows = score_toxicity(
        make_documents_df(spark, rows), ToxicityModel()
    ).collect()
    assert [row[::2] for row in scored_rows if row.score >= 0.5] == [
        (1, [("you moron", 2)])
    ]
    assert len(scored_rows) == len(rows) and all(
        0 < row.score < 1 for row in scored_rows
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_fit_returns_default_model_when_a_class_is_missing(spark, labels):
    model = fit_toxicity(
        make_documents_df(spark, [(1, "text")]), make_labels_df(spark, labels)
    )
    assert model == ToxicityModel()
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
