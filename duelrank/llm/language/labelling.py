"""Label text spans by language and pick each document's dominant language by letter count."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duelrank.llm.arrays import lists, lengths_to_offsets, slice_batches
from duelrank.llm.corpus import sanitize_utf8, cast_id
from duelrank.llm.language.profiles import SLICE_BYTES, UNITS_PER_NAT, LanguageProfiles
from duelrank.llm.language.viterbi import decode_spans
from duelrank.llm.language.words import Words, script_table, extract_words
from duelrank.operators.sizing import repartition_small_input

UNDETERMINED = "und"

_MAX_WORD_MARGIN = 10 * UNITS_PER_NAT
_SPANS_TYPE = "array<struct<start: long, stop: long, lang: string>>"
_RESULT_SCHEMA = f"doc_id long, lang_pred string, score double, spans {_SPANS_TYPE}"


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 15.0
) -> DataFrame:
    """Identify the languages in each document from its full text alone, without a shuffle.

    A word's candidates are the languages that use its script, or all languages if none does. Each
    word's score margin among candidates is capped at 10 nats, and each language switch costs
    ``switch_penalty`` nats, so a single name or loanword does not start a new span.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties are broken by language name. Null ids and duplicate rows are labelled
    like any other row.

    Returns:
        One row per input row: ``doc_id``; ``lang_pred``; ``score``, the fraction of letters in that
        language; and ``spans``, each with a ``[start, stop)`` character range and a ``lang``.
    """
    if not 0 <= switch_penalty <= 1e6:
        raise ValueError(
            f"the penalty must be from 0 to a million nats, not {switch_penalty}"
        )
    if not profiles.languages:
        defaults = (
            f"'{UNDETERMINED}' AS lang_pred",
            "0D AS score",
            f"array()::{_SPANS_TYPE} AS spans",
        )
        return docs.select(cast_id()).selectExpr("doc_id", *defaults)
    label_fn = partial(
        _label_batches, profiles, script_table(), round(switch_penalty * UNITS_PER_NAT)
    )
    return (
        repartition_small_input(docs)
        .select(cast_id(), sanitize_utf8().alias("text"))
        .mapInArrow(label_fn, _RESULT_SCHEMA)
    )


def _score_words(profiles: LanguageProfiles, words: Words, penalty: int) -> np.ndarray:
    """Return each word's clipped scores relative to its best-scoring language.

    A language excluded by the word's script costs more than two switch penalties.
    """
    is_candidate = profiles.writes.take(words.scripts, axis=1)
    scores = np.where(is_candidate, profiles.scores(words), -(2**62))
    relative_scores = np.maximum(scores - scores.max(axis=0), -_MAX_WORD_MARGIN)
    return np.where(is_candidate, relative_scores, -2 * penalty - 1)


def _label_batches(
    profiles: LanguageProfiles,
    table: np.ndarray,
    penalty: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    names = pa.array([*profiles.languages, UNDETERMINED])
    num_languages = len(profiles.languages)
    for batch in slice_batches(
        batches, "text", SLICE_BYTES * 8 // max(8, num_languages)
    ):
        words = extract_words(batch["text"], table)
        spans = decode_spans(
            _score_words(profiles, words, penalty), words.offsets, penalty
        )
        letter_offsets = lengths_to_offsets(words.stops - words.starts)
        letters_per_span = (
            letter_offsets[spans.lasts + 1] - letter_offsets[spans.firsts]
        )
        letter_counts = np.zeros((len(batch), num_languages), np.int64)
        np.add.at(letter_counts, (spans.sequences, spans.labels), letters_per_span)
        totals = letter_counts.sum(axis=1)
        text_starts = words.origins[spans.sequences]
        span_bounds = (
            words.starts[spans.firsts] - text_starts,
            words.stops[spans.lasts] - text_starts,
        )
        span_structs = pa.StructArray.from_arrays(
            [*span_bounds, names.take(spans.labels)], ["start", "stop", "lang"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": names.take(
                    np.where(totals > 0, letter_counts.argmax(axis=1), num_languages)
                ),
                "score": letter_counts.max(axis=1) / np.maximum(totals, 1),
                "spans": lists(
                    span_structs, np.searchsorted(spans.firsts, words.offsets)
                ),
            }
        )
