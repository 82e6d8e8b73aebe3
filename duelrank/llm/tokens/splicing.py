"""Encode long texts in overlapping chunks, producing the same tokens as a single pass.

A tokenizer splits text into pre-tokens from left to right, keeps no state between them, and encodes
each independently. Of two adjacent chunks, the left one is correct except near its truncated end.
If both chunks start a pre-token at the same offset, the right chunk is therefore correct from that
offset on. Such a boundary is *stable* if it is far enough from both chunk edges and the chunks
agree on the complete pre-tokens on either side. If the overlap has no stable boundary, its size is
doubled.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np

from duelrank.llm.tokens.encoders import Encoder, Tokens


def encode_in_chunks(
    encoder: Encoder, text: str, chunk_size: int, overlap: int
) -> Iterator[np.ndarray]:
    """Yield the token ids of ``text`` in arrays covering about ``chunk_size`` characters each."""
    left_start, left_end, first_idx = 0, chunk_size, 0
    left = encoder.tokens(text[:left_end], 0)
    width = overlap
    while left_end < len(text):
        right_start = max(left_start, left_end - width)
        right_end = left_end + max(chunk_size - overlap, width)
        right = encoder.tokens(text[right_start:right_end], right_start)
        safe_range = range(right_start + encoder.guard, left_end - encoder.guard)
        if boundary := _find_stable_boundary(text, left, first_idx, right, safe_range):
            yield left.ids[first_idx : boundary[0]]
            left = right
            first_idx = boundary[1]
            left_start = right_start
            left_end = right_end
            width = overlap
        else:
            left_end, width = left_end + width, 2 * width
            left = encoder.tokens(text[left_start:left_end], left_start)
    yield left.ids[first_idx:]


def _find_stable_boundary(
    text: str, left: Tokens, first_idx: int, right: Tokens, safe_range: range
) -> tuple[int, int] | None:
    """Return the left and right token indices of a stable boundary, or None if there is none.

    Only boundaries after token ``first_idx`` of the left chunk are considered.
    """
    left_idx, right_idx = (
        np.flatnonzero(
            chunk.opens
            & (chunk.starts >= safe_range.start)
            & (chunk.starts < safe_range.stop)
        )
        for chunk in (left, right)
    )
    left_idx = left_idx[left_idx >= first_idx]
    common_starts, left_matches, right_matches = np.intersect1d(
        left.starts[left_idx], right.starts[right_idx], return_indices=True
    )
    left_idx, right_idx = left_idx[left_matches], right_idx[right_matches]
    for i in range(1, len(common_starts) - 1):
        left_span, right_span = (
            slice(idx[i - 1], idx[i + 1]) for idx in (left_idx, right_idx)
        )
        is_match = all(
            np.array_equal(a[left_span], b[right_span])
            for a, b in zip(left, right, strict=True)
        )
        # Normalization reorders runs of combining marks, and a run may extend to a chunk edge.
        if is_match and not any(
            _is_combining(text[pos]) for pos in common_starts[i - 1 : i + 2]
        ):
            return int(left_idx[i]), int(right_idx[i])
    return None


def _is_combining(character: str) -> bool:
    return unicodedata.combining(unicodedata.normalize("NFKD", character)[0]) != 0
