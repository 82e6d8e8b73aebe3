"""Naive pure-Python reference implementations of the text operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import cache

import xxhash


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


class ContextTrees:
    """Context-tree weighting (CTW), implemented directly from its recursive definition."""

    def __init__(self, texts: list[str | None], depth: int) -> None:
        self._depth = depth
        self._counts = Counter()
        self._children = defaultdict(set)
        for text in texts:
            for context, prefix, bit in self._decisions(text):
                for length in range(depth + 1):
                    self._counts[context[:length], prefix, bit] += 1
                    self._children[context[:length], prefix].add(context[: length + 1])
        self._before = cache(
            lambda node, prefix: self._log_weighted(node, prefix, None, None)
        )

    def log10_probability(self, text: str | None) -> float:
        """Sum the log10 ratios of the root's weighted probability with and without each bit."""
        return sum(
            self._log_weighted(b"", prefix, context, bit) - self._before(b"", prefix)
            for context, prefix, bit in self._decisions(text)
        ) / math.log(10)

    def _decisions(self, text: str | None):
        data = b"\n" * self._depth + b" ".join(split_words(text)) + b"\n"
        for offset in range(self._depth, len(data)):
            bits = f"{data[offset]:08b}"
            for bit_index in range(8):
                yield data[offset - self._depth : offset][::-1], bits[:bit_index], bits[
                    bit_index
                ]

    def _log_weighted(
        self, node: bytes, prefix: str, context: bytes | None, bit: str | None
    ):
        zeros, ones = (
            self._counts[node, prefix, symbol] + (symbol == bit) for symbol in "01"
        )
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
        )
        log_kt -= math.log(math.pi)
        if len(node) == self._depth:
            return log_kt
        on_path = {context[: len(node) + 1]} if context else set()
        log_children = sum(
            self._before(child, prefix)
            for child in self._children[node, prefix] - on_path
        )
        log_children += sum(
            self._log_weighted(child, prefix, context, bit) for child in on_path
        )
        return max(log_kt, log_children) + math.log(
            (1 + math.exp(-abs(log_kt - log_children))) / 2
        )


def compute_overlap(
    text: str | None, benchmark: list[tuple], ngram: int
) -> tuple[int, int, list[str]]:
    """Return the word count, the number of words in matching n-grams, and the matched items."""

    def tokenize(value: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (value or "").encode().lower())

    words = tokenize(text)
    matched_positions = set()
    matched_items = set()
    for item, passage in benchmark:
        passage_words = tokenize(passage)
        size = min(ngram, len(passage_words))
        ngrams = {
            tuple(passage_words[i : i + size])
            for i in range(len(passage_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_items.add(item)
    return len(words), len(matched_positions), sorted(map(str, matched_items - {None}))


def duplicate_byte_masks(docs: list[tuple], window: int) -> list[list[bool]]:
    """Return a mask per document of bytes in windows shared with a document with a smaller ID."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_id_by_window: dict[bytes, int] = {}
    for doc_id, data in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for start in range(len(data) - window + 1):
            min_id_by_window.setdefault(data[start : start + window], doc_id)
    masks = []
    for doc_id, data in encoded_docs:
        masks.append([False] * len(data))
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[start : start + window]] < doc_id
            ):
                masks[-1][start : start + window] = [True] * window
    return masks


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(text)
    starts = range(max(1, len(words) - shingle_size + 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(fingerprints: list[int], radius: int) -> list[int]:
    """Return the smallest index in each fingerprint's connected component."""
    roots: dict[int, int] = {}
    for root in range(len(fingerprints)):
        frontier = [] if root in roots else [root]
        for node in frontier:
            for candidate, value in enumerate(fingerprints):
                hamming_distance = ((value ^ fingerprints[node]) % 2**64).bit_count()
                if candidate not in roots and hamming_distance <= radius:
                    roots[candidate] = root
                    frontier.append(candidate)
    return [roots[node] for node in range(len(fingerprints))]


def allocate_budget(
    sizes: dict, weights: dict, budget: float, max_repeats: float
) -> dict:
    """Allocate a budget by weight, iteratively redistributing the excess from capped sources."""
    capped: dict = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * uncapped[source] / (sum(uncapped.values()) or 1)
            for source in uncapped
        }
        newly_capped = {
            s: max_repeats * sizes[s]
            for s in shares
            if shares[s] > max_repeats * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
