"""Tokenize text into single-script words and extract hashed features for scoring."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from duelrank.llm.arrays import lengths_to_offsets

# Unicode ranges of widely used scripts. All other letters share one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
"""Script 0 is reserved for non-letters; the last id is the catch-all script."""

NUM_FEATURES = 2**18
"""Index 0 means no feature."""

_MAX_SHORT_WORD_LENGTH = 5
_WORDS_PER_BATCH = 2**14
# Three of the xxHash32 primes.
_HASH_PRIMES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


class Words(NamedTuple):
    """Tokenized texts, as positions in an array of lowercased code points with 0 around each text.

    Attributes:
        codes: Code points, with non-word characters set to 0.
        starts: Start position of each word.
        stops: Exclusive end position of each word.
        scripts: Script id of each word.
        origins: Start position of each text.
        offsets: Per-text offsets into the word arrays.
    """

    codes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    scripts: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray


class Features(NamedTuple):
    """Start positions and features for a batch of words: two per character and one per word."""

    starts: np.ndarray
    letters: np.ndarray
    trigrams: np.ndarray
    short_words: np.ndarray


@cache
def script_table() -> np.ndarray:
    """Map each code point to its script id: positive for letters, negated for marks, else 0."""
    script_ids = np.full(sys.maxunicode + 1, NUM_SCRIPTS - 1, np.int8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            script_ids[first : last + 1] = script_id
    all_chars = (
        np.arange(len(script_ids), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros_like(script_ids)
    for sign, category in ((1, r"\p{L}+"), (-1, r"\p{M}+")):
        for match in regex.finditer(category, all_chars):
            table[slice(*match.span())] = sign * script_ids[slice(*match.span())]
    return table


def extract_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Tokenize texts using :func:`script_table`.

    Combining marks are included in words but cannot form a word on their own.
    """
    joined = "\0".join(["", *pc.utf8_lower(texts).to_pylist(), ""])
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    signed_scripts = table.take(codes)
    scripts = np.abs(signed_scripts)
    boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    is_word = np.logical_or.reduceat(signed_scripts > 0, boundaries)[:-1]
    starts = boundaries[:-1][is_word]
    stops = boundaries[1:][is_word]
    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
    offsets = np.searchsorted(starts, text_starts)
    return Words(
        codes * (scripts > 0), starts, stops, scripts[starts], text_starts, offsets
    )


def extract_features(words: Words) -> Iterator[Features]:
    """Yield hashed character unigrams, character trigrams and short words in bounded batches."""
    for batch_start in range(0, len(words.starts), _WORDS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _WORDS_PER_BATCH)
        starts = words.starts[batch_slice]
        stops = words.stops[batch_slice]
        codes = words.codes[starts[0] - 1 : stops[-1] + 1]
        is_letter = codes[1:-1] > 0
        unigrams = codes[1:-1] * _HASH_PRIMES[0]
        trigrams = unigrams + codes[:-2] * _HASH_PRIMES[1] + codes[2:] * _HASH_PRIMES[2]
        trigrams = (trigrams ^ trigrams >> 15) * _HASH_PRIMES[1] * is_letter
        word_hashes = np.add.reduceat(trigrams, starts - starts[0], dtype=np.uint32)
        hashes = (
            unigrams,
            trigrams,
            word_hashes * (stops - starts <= _MAX_SHORT_WORD_LENGTH),
        )
        buckets = (
            (values // (2**32 // NUM_FEATURES)).astype(np.intp) for values in hashes
        )
        yield Features(starts - starts[0], *buckets)
