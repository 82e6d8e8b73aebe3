"""Match clauses against the grammar and convert their weights to a toxicity probability."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr, struct
from pyspark.sql.types import StructType

from duelrank.llm.corpus import sanitize_utf8, cast_id
from duelrank.llm.toxicity import grammar
from duelrank.llm.toxicity.grammar import Grammar
from duelrank.operators.sizing import repartition_small_input
from duelrank.session import arrow_schema

LETTERS = r"[\p{L}\p{M}]+"
STEM_LENGTHS = range(7, 3, -1)
"""A lexicon term is either a whole word or a prefix of one of these lengths followed by ``*``."""

_CLAUSES_FIELD = "clauses array<struct<clause: string, weight: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar, a weighted insult lexicon and logistic calibration coefficients.

    A text's *evidence* is the sum of its clause weights, and its log odds of being toxic are
    ``intercept + slope * ln(1 + evidence)``. With the defaults, a single unmodified insult is not
    flagged as toxic, but two insults or one targeted insult are.
    """

    insults: dict[str, float] = field(
        default_factory=lambda: dict.fromkeys(grammar.COMMON_INSULTS, 1.0)
    )
    patterns: Grammar = Grammar()
    intercept: float = -4.0
    slope: float = 4.6


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the matched ``clauses`` for each row.

    The score depends only on the text, whatever its length. Null or empty text gets no clauses and
    the minimum score. Rows with null ids and duplicate rows are scored like any other row.
    """
    matched = with_clauses(repartition_small_input(docs), [cast_id()], model)
    return matched.select("doc_id", _probability(model).alias("score"), "clauses")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    matched = with_clauses(
        repartition_small_input(docs), [struct("*").alias("row")], model
    )
    return matched.filter(_probability(model) < threshold).select("row.*")


def with_clauses(
    docs: DataFrame, keep_cols: list[Column], model: ToxicityModel
) -> DataFrame:
    """Select ``keep_cols`` and add a ``clauses`` column with the grammar's matches in ``text``."""
    clauses_type = arrow_schema(_CLAUSES_FIELD).types[0]

    def match_clauses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ClauseMatcher(model)
        for batch in batches:
            clauses = [list(matcher.clauses(text.as_py())) for text in batch["text"]]
            yield batch.drop_columns("text").append_column(
                "clauses", pa.array(clauses, clauses_type)
            )

    texts = docs.select(*keep_cols, sanitize_utf8().alias("text"))
    return texts.mapInArrow(
        match_clauses,
        StructType([*texts.schema[:-1], *StructType.fromDDL(_CLAUSES_FIELD)]),
    )


def log_evidence() -> Column:
    """Compute ``ln(1 + evidence)`` from the ``clauses`` column."""
    return expr(
        "log1p(aggregate(clauses.weight, 0D, (total, weight) -> total + weight))"
    )


def _probability(model: ToxicityModel) -> Column:
    return 1 / (1 + exp(-model.intercept - model.slope * log_evidence()))


class ClauseMatcher:
    """Runs the compiled grammar on sentences that contain an insult or a violent verb.

    No other sentence can match, so a single Aho-Corasick pass filters them out before parsing.
    """

    def __init__(self, model: ToxicityModel) -> None:
        self._insults = model.insults
        self._transducer = model.patterns.compile()
        self._cues = ahocorasick.Automaton()
        verbs = (
            word
            for word, symbol in grammar.WORD_CLASSES.items()
            if symbol == grammar.VIOLENCE
        )
        for cue in {term.removesuffix("*") for term in (*model.insults, *verbs)}:
            self._cues.add_word(cue, len(cue))
        self._cues.make_automaton()
        non_alpha = "|".join(
            regex.escape(word) for word in grammar.WORD_CLASSES if not word.isalpha()
        )
        self._token = regex.compile(f"{non_alpha}|{LETTERS}|$")
        self._sentence_start = regex.compile(r"[.!?\n]+[\"”»]?")

    def clauses(self, text: str) -> Iterator[tuple[str, float]]:
        """Yield each matched clause, lowercased, with its weight."""
        text = text.lower().replace("’", "'")
        cue_starts = (end_idx + 1 - length for end_idx, length in self._cues.iter(text))
        if starts := [
            start for start in cue_starts if not text[start - 1 : start].isalpha()
        ]:
            bounds = [
                0,
                *(match.end() for match in self._sentence_start.finditer(text)),
                len(text),
            ]
            for sentence_idx in sorted(
                {bisect_right(bounds, start) for start in starts}
            ):
                yield from self._parse(
                    text[bounds[sentence_idx - 1] : bounds[sentence_idx]].rstrip()
                )

    def _parse(self, sentence: str) -> Iterator[tuple[str, float]]:
        symbols = (
            self._classify(token[0])[0] for token in self._token.finditer(sentence)
        )
        path = self._transducer.walk(symbols)
        weights = []
        start = 0
        for token, arc in zip(self._token.finditer(sentence), path, strict=True):
            if arc.output == grammar.ATTACK:
                weights.append(arc.weight * self._classify(token[0])[1])
            elif arc.output in grammar.CLAUSE_ENDS:
                if weights:
                    yield sentence[
                        start : token.start()
                    ].strip(), arc.weight * math.fsum(weights)
                weights, start = [], token.end()

    def _classify(self, token: str) -> tuple[str, float]:
        """Return a token's word class and strength. An empty token marks the end of a sentence."""
        if not token or token in grammar.WORD_CLASSES:
            return grammar.WORD_CLASSES.get(token, grammar.PAUSE), 1.0
        for term in (token, *(f"{token[:length]}*" for length in STEM_LENGTHS)):
            if term in self._insults:
                return grammar.INSULT, self._insults[term]
        return grammar.WORD, 0.0
