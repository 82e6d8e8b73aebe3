"""Burrows-Wheeler transform (BWT), LCP array and suffix array of a collection of strings.

The arrays are built column by column with the BCR algorithm (Bauer, Cox, Rosone and Sciortino,
2012). Each round extends the latest suffix of every string by one symbol: it scans the previous
round's file, merges in the new suffixes, and writes the next file. The same scan uses rank and
range-minimum queries to compute the next round's insert positions and longest common prefix (LCP)
values. Besides the strings, memory holds one block of entries and a few integers per string.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from duelrank.llm.task_files import Folder

MAX_STRING_LENGTH = 254
"""Maximum string length, limited because LCP values are stored in one byte."""

_LCP_SENTINEL = MAX_STRING_LENGTH + 1
_SYMBOLS = np.arange(256, dtype=np.uint8)
_SCHEMA = pa.schema({"symbols": pa.uint8(), "lcps": pa.uint8(), "suffixes": pa.int32()})


class SuffixEntries(NamedTuple):
    """A block of consecutive suffixes in sorted order, with ties broken by string index.

    Attributes:
        symbols: The byte preceding each suffix, or 0 if the suffix is the whole string.
        lcps: The LCP length of each suffix and its predecessor, in bytes.
        suffixes: Suffix positions, encoded as ``string * (width + 1) + offset``.
    """

    symbols: np.ndarray
    lcps: np.ndarray
    suffixes: np.ndarray


class _RoundUpdates(NamedTuple):
    """The suffix inserts and LCP updates of one round, sorted by position in its output file."""

    places: np.ndarray
    suffixes: np.ndarray
    lcp_places: np.ndarray
    lcps: np.ndarray


def sort_suffixes(
    strings: np.ndarray, folder: Folder, block_size: int = 2**18
) -> Iterator[SuffixEntries]:
    """Yield the sorted suffixes of all rows of a byte matrix, about ``block_size`` at a time."""
    num_strings, width = strings.shape
    if width > MAX_STRING_LENGTH or num_strings * (width + 1) >= 2**31:
        raise ValueError(
            f"{num_strings} strings of {width} bytes are too much for one collection"
        )
    terminated = np.pad(strings, ((0, 0), (0, 1))).ravel()
    indices = np.arange(num_strings)
    updates = _RoundUpdates(
        indices, indices * (width + 1) + width, indices, np.zeros(num_strings, np.uint8)
    )
    previous: Iterable[SuffixEntries] = [_allocate_entries(0)]
    for length in range(width):
        path = f"{folder.path}/round-{length}"
        planner = _UpdatePlanner()
        with folder.files.open_output_stream(path) as file, pa.ipc.new_stream(
            file, _SCHEMA
        ) as writer:
            for entries, is_new in _apply_updates(previous, updates, terminated):
                planner.scan(entries, is_new)
                num_batches = -(-len(is_new) // block_size)
                writer.write_table(
                    pa.table(list(entries), schema=_SCHEMA),
                    -(-len(is_new) // num_batches),
                )
        previous = _read_and_delete(folder, path)
        updates = planner.changes(num_strings)
    for entries, _ in _apply_updates(previous, updates, terminated):
        yield entries


def _allocate_entries(size: int) -> SuffixEntries:
    return SuffixEntries(
        np.empty(size, np.uint8), np.empty(size, np.uint8), np.empty(size, np.int32)
    )


def _read_and_delete(folder: Folder, path: str) -> Iterator[SuffixEntries]:
    with folder.files.open_input_stream(path) as file:
        for batch in pa.ipc.open_stream(file):
            yield SuffixEntries(*(column.to_numpy() for column in batch.columns))
    folder.files.delete_file(path)


def _apply_updates(
    previous: Iterable[SuffixEntries], updates: _RoundUpdates, terminated: np.ndarray
) -> Iterator[tuple[SuffixEntries, np.ndarray]]:
    """Merge a round's updates into each block, yielding its entries and a mask of the new ones."""
    insertion_points = updates.places - np.arange(len(updates.places))
    num_read = num_inserted = 0
    for old_entries in previous:
        start = num_read + num_inserted
        num_read += len(old_entries.symbols)
        inserts = slice(
            num_inserted, np.searchsorted(insertion_points, num_read, "right")
        )
        num_inserted = inserts.stop
        entries = _allocate_entries(num_read + num_inserted - start)
        positions = updates.places[inserts] - start
        is_old = np.ones(len(entries.symbols), bool)
        is_old[positions] = False
        for column, values in zip(entries, old_entries, strict=True):
            column[is_old] = values
        entries.suffixes[positions] = updates.suffixes[inserts]
        entries.symbols[positions] = terminated.take(updates.suffixes[inserts] - 1)
        lcp_slice = slice(
            *np.searchsorted(updates.lcp_places, [start, num_read + num_inserted])
        )
        entries.lcps[updates.lcp_places[lcp_slice] - start] = updates.lcps[lcp_slice]
        yield entries, ~is_old


class _UpdatePlanner:
    """Computes the next round's updates from a sequential scan of the current round's entries.

    Suffixes extended by the same symbol keep their relative order. If two become adjacent, their
    LCP is one plus the minimum LCP between their current entries.
    """

    def __init__(self) -> None:
        self._seen = np.zeros(256, np.int64)
        self._least_since = np.full(256, -1, np.int16)
        self._found: list[tuple[np.ndarray, ...]] = []

    def scan(self, entries: SuffixEntries, is_new: np.ndarray) -> None:
        size = len(is_new)
        order = np.argsort(entries.symbols, kind="stable")
        starts = np.searchsorted(entries.symbols, _SYMBOLS, sorter=order)
        stops = np.append(starts[1:], size)
        is_present = starts < stops
        sorted_is_new = is_new.take(order)
        # An insert changes its successor's LCP. Also include each symbol's first entry in this
        # block, since its predecessor in an earlier block may be new.
        is_affected = sorted_is_new.copy()
        is_affected[1:] |= sorted_is_new[:-1]
        is_affected[starts[is_present]] = True
        affected_idx = np.flatnonzero(is_affected)
        first_idx = np.searchsorted(affected_idx, starts[is_present])
        positions = order.take(affected_idx)
        range_starts = order.take(affected_idx - 1) + 1
        range_starts[first_idx] = 0
        range_min = _SparseTable(entries.lcps)
        lcps = range_min.of(range_starts, positions + 1) + np.uint8(1)
        lcps[first_idx] = np.minimum(lcps[first_idx], self._least_since[is_present] + 1)
        symbols = entries.symbols.take(positions)
        is_extended = sorted_is_new.take(affected_idx)
        ranks = affected_idx + (self._seen - starts).take(symbols)
        self._found.append(
            (symbols, ranks, lcps, is_extended, entries.suffixes.take(positions))
        )

        tail_min = range_min.of(
            np.where(is_present, order[stops - 1] + 1, 0), np.full(256, size + 1)
        )
        self._least_since = np.where(
            is_present, tail_min, np.minimum(tail_min, self._least_since)
        )
        self._seen += stops - starts

    def changes(self, num_strings: int) -> _RoundUpdates:
        symbols, ranks, lcps, is_extended, suffixes = map(
            np.concatenate, zip(*self._found, strict=True)
        )
        order = np.argsort(symbols, kind="stable")
        bucket_starts = num_strings + np.cumsum(self._seen) - self._seen
        positions = (ranks + bucket_starts.take(symbols)).take(order)
        insert_idx = np.flatnonzero(is_extended.take(order))
        extended_suffixes = suffixes.take(order.take(insert_idx)) - 1
        return _RoundUpdates(
            positions.take(insert_idx), extended_suffixes, positions, lcps.take(order)
        )


class _SparseTable:
    """Sparse table for range-minimum queries, padded with one sentinel past the end."""

    def __init__(self, values: np.ndarray) -> None:
        self._size = size = len(values) + 1
        table = np.empty((size.bit_length(), size), np.uint8)
        table[0, :-1], table[0, -1] = values, _LCP_SENTINEL
        for level in range(1, len(table)):
            half = 1 << level - 1
            num_ranges = size - (1 << level) + 1
            previous = table[level - 1]
            np.minimum(
                previous[:num_ranges],
                previous[half : half + num_ranges],
                out=table[level, :num_ranges],
            )
        self._table = table.ravel()

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        level = ((stops - starts).astype(np.float64).view(np.int64) >> 52) - 1023
        row_offset = level * self._size
        left = row_offset + starts
        right = row_offset + stops - (1 << level)
        return np.minimum(self._table.take(left), self._table.take(right))
