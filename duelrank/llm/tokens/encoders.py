"""A common encoder interface for Hugging Face tokenizers and SentencePiece."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import sentencepiece
import tokenizers

from duelrank.llm.arrays import expand_runs, lengths_to_offsets

_LOOKAHEAD = 4
"""Maximum characters that split patterns and Unicode composition look ahead past a word."""

_TEXTS_PER_CALL = 16
"""Encodings are large, so batches are kept small enough to fit in the CPU cache."""

_MAX_WORD_LENGTH = 256
_CACHE_BYTES = 2**27
_BYTES_PER_WORD = 200


class Tokens(NamedTuple):
    """Token ids, their start offsets in characters, and whether each one starts a pre-token.

    A *pre-token* is a segment the tokenizer splits off before merging, so no token spans two.
    """

    ids: np.ndarray
    starts: np.ndarray
    opens: np.ndarray


class Encoder(Protocol):
    """A tokenizer without truncation, padding or added special tokens."""

    guard: int
    """Characters near a chunk edge that may tokenize differently, including a split special token."""

    def ids(self, texts: list[str]) -> Iterator[Sequence[int]]:
        """Yield the token ids of each text, avoiding the cost of computing offsets."""

    def tokens(self, text: str, offset: int) -> Tokens:
        """Tokenize a chunk that starts at character ``offset`` of its document."""


def load_encoder(suffix: str, content: bytes) -> Encoder:
    """Load an encoder from a Hugging Face ``.json`` or SentencePiece ``.model`` file's contents."""
    encoder_classes = {".json": _HuggingFaceEncoder, ".model": _SentencePieceEncoder}
    if suffix not in encoder_classes:
        raise ValueError(
            f"a tokenizer file must end in .json or .model, not {suffix!r}"
        )
    return encoder_classes[suffix](content)


class CachedWordEncoder:
    """Caches recent word encodings for an encoder that splits on whitespace and discards it."""

    def __init__(self, encoder: Encoder) -> None:
        self.guard = encoder.guard
        self._encoder = encoder
        # Store ids as bytes to save memory and avoid garbage collection overhead.
        self._known: dict[str, bytes] = {}
        self._size = 0

    def ids(self, texts: list[str]) -> Iterator[Sequence[int]]:
        return (memoryview(packed).cast("i") for packed in self._packed(texts))

    def tokens(self, text: str, offset: int) -> Tokens:
        """Tokenize a chunk, treating each word as one pre-token.

        Falls back to the wrapped encoder if any word is too long to splice at word boundaries.
        """
        words = re.split(r"[\x20\x09-\x0D]", text)
        lengths = np.fromiter(map(len, words), np.int64)
        if lengths.max() > _MAX_WORD_LENGTH:
            return self._encoder.tokens(text, offset)
        packed = self._packed(words)
        ids = np.frombuffer(b"".join(packed), np.intc)
        word_idx, pos_in_word = expand_runs(
            np.fromiter(map(len, packed), np.int64) // ids.itemsize
        )
        return Tokens(
            ids, offset + lengths_to_offsets(lengths + 1)[word_idx], pos_in_word == 0
        )

    def _packed(self, words: list[str]) -> list[bytes]:
        if self._size > _CACHE_BYTES:
            self._known, self._size = {}, 0
        cache_misses = list(set(words).difference(self._known))
        encoded = (array("i", ids).tobytes() for ids in self._encoder.ids(cache_misses))
        self._known.update(zip(cache_misses, encoded, strict=True))
        self._size += sum(map(len, cache_misses)) + _BYTES_PER_WORD * len(cache_misses)
        return [self._known[word] for word in words]


class _HuggingFaceEncoder:
    def __init__(self, content: bytes) -> None:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.guard = _LOOKAHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def ids(self, texts: list[str]) -> Iterator[Sequence[int]]:
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoded in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoded.ids

    def tokens(self, text: str, offset: int) -> Tokens:
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        starts = np.array([start for start, _ in encoded.offsets], np.int64)
        is_pretoken_start = (
            np.diff(np.array(encoded.word_ids, np.int64), prepend=-1) != 0
        )
        return Tokens(
            np.array(encoded.ids, np.int64), offset + starts, is_pretoken_start
        )


class _SentencePieceEncoder:
    def __init__(self, content: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self._processor.id_to_piece(list(range(self._processor.vocab_size())))
        self.guard = _LOOKAHEAD + max(map(len, pieces))
        self._ends_in_space = np.array([piece.endswith("▁") for piece in pieces])
        # A space after a word is a boundary only if the vocabulary has no piece that spans one.
        splits_at_spaces = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self._opens = np.array(
            [splits_at_spaces and piece.startswith("▁") for piece in pieces]
        )

    def ids(self, texts: list[str]) -> Iterator[Sequence[int]]:
        return iter(self._processor.encode(texts, num_threads=1))

    def tokens(self, text: str, offset: int) -> Tokens:
        encoded = self._processor.encode(text, return_type="offset_mapping")
        ids = np.array(encoded["ids"], np.int64)
        starts = np.array([start for start, _ in encoded["offsets"]], np.int64)
        is_pretoken_start = self._opens[ids]
        is_pretoken_start[1:] &= ~self._ends_in_space[ids[:-1]]
        return Tokens(ids, offset + starts, is_pretoken_start)
