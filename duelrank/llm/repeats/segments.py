"""Split texts into short segments so that equal windows are routed to the same collection.

The *anchor* of a window is its minimizer: the smallest hash among its fixed-length substrings.
Equal windows therefore have equal anchors. A *segment* is a run of consecutive windows with the
same anchor. Every window of a text belongs to exactly one segment.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from duelrank.llm.arrays import expand_runs, run_offsets

WINDOW_SIZES = range(16, 221)
"""Supported window lengths in bytes, bounded by the limits of anchor hashing and suffix sorting."""

_WINDOWS_PER_BATCH = 2**15
_BOUNDARY_SENTINEL = np.uint64(0)
# Odd multipliers with good bit mixing: the golden ratio and a SplitMix64 constant.
_MIX_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COMBINE_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class SegmentLayout:
    """Segment size limits derived from the window length."""

    window: int

    @property
    def span(self) -> int:
        """Maximum windows per segment, capped so that one bit per window fits a 32-bit mask."""
        return min(32, self.window // 2)

    @property
    def width(self) -> int:
        """Maximum segment length in bytes."""
        return self.window + self.span - 1


class Segments(NamedTuple):
    """Parallel arrays of each segment's byte offset in its block, window count and anchor."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def take(self, selection: np.ndarray) -> Segments:
        return Segments(*(column[selection] for column in self))


def split_segments(
    data: np.ndarray, offsets: np.ndarray, layout: SegmentLayout
) -> Segments:
    """Split concatenated texts into ordered segments that never cross a text boundary."""
    batches = [
        Segments(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for begin in range(0, len(data) - layout.window + 1, _WINDOWS_PER_BATCH):
        chunk = data[begin : begin + _WINDOWS_PER_BATCH + layout.window - 1]
        anchors = (
            _sliding_min(
                _hash_windows(chunk, layout.window - layout.span + 1), layout.span
            )
            | 1
        )
        for end in (
            offsets[slice(*np.searchsorted(offsets, [begin, begin + len(chunk)]))]
            - begin
        ):
            anchors[max(0, end - layout.window + 1) : end] = _BOUNDARY_SENTINEL
        runs = run_offsets(anchors)
        run_idx, segment_idx = expand_runs(
            -(-np.diff(runs) // layout.span)
            * (anchors[runs[:-1]] != _BOUNDARY_SENTINEL)
        )
        starts = runs[run_idx] + segment_idx * layout.span
        window_counts = np.minimum(runs[run_idx + 1] - starts, layout.span)
        batches.append(Segments(begin + starts, window_counts, anchors[starts]))
    return Segments(*map(np.concatenate, zip(*batches, strict=True)))


def split_into_windows(
    data: np.ndarray, segments: Segments, layout: SegmentLayout
) -> Segments:
    """Explode segments into single-window segments, each anchored by a hash of the full window."""
    segment_idx, window_idx = expand_runs(segments.windows)
    starts = segments.starts[segment_idx] + window_idx
    anchors = np.zeros(len(starts), np.uint64)
    for offset in _uint64_offsets(layout.window):
        anchors = _mix_bits(anchors + _sliding_uint64(data)[starts + offset])
    return Segments(starts, np.ones_like(starts), _mix_bits(anchors))


def to_byte_matrix(
    data: np.ndarray, segments: Segments, layout: SegmentLayout
) -> np.ndarray:
    """Return one row per segment: its bytes, zero-padded to full width, then its window count."""
    rows = sliding_window_view(np.pad(data, (0, layout.width + 1)), layout.width + 1)[
        segments.starts
    ]
    rows[:, layout.window :] *= (
        np.arange(1, layout.span + 1) < segments.windows[:, None]
    )
    rows[:, -1] = segments.windows
    return rows


def factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode a byte matrix, returning each code's first row index and each row's code."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(rows).ravel())]
    strings = pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers)
    encoded = strings.dictionary_encode()
    codes = encoded.indices.to_numpy()
    first_idx = np.full(len(encoded.dictionary), len(rows))
    np.minimum.at(first_idx, codes, np.arange(len(rows)))
    return first_idx, codes


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """View the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,))


def _uint64_offsets(length: int) -> list[int]:
    return [*range(0, length - 8, 8), length - 8]


def _mix_bits(words: np.ndarray) -> np.ndarray:
    mixed = words * _MIX_MULTIPLIER
    mixed ^= mixed >> 32
    return mixed


def _hash_windows(data: np.ndarray, length: int) -> np.ndarray:
    words = _mix_bits(_sliding_uint64(data))
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in _uint64_offsets(length):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _COMBINE_MULTIPLIER
    return hashes


def _sliding_min(values: np.ndarray, length: int) -> np.ndarray:
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
