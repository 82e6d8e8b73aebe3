"""Task-level steps of substring deduplication, run per document block or segment collection."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from duelrank.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    lists,
    lengths_to_offsets,
    run_offsets,
    run_sums,
)
from duelrank.llm.corpus import MAX_ID
from duelrank.llm.repeats import parcels, segments
from duelrank.llm.repeats.bwt import sort_suffixes
from duelrank.llm.repeats.segments import Segments, SegmentLayout
from duelrank.llm.task_files import own_folder

MAX_ANCHOR_FREQUENCY = 2**16 - 2

_ANCHOR_DTYPE = np.dtype([("tag", "<u4"), ("times", "<u2")])
# If ``back`` is 0, the windows in ``mask`` are duplicates. Otherwise it is a back-reference, and
# they inherit the status of the windows ``back`` bytes earlier.
_MATCH_DTYPE = np.dtype([("start", "<u4"), ("back", "<u4"), ("mask", "<u4")])


class _DocumentBlock:
    """The documents of one block, sorted by id so that input row order does not matter."""

    def __init__(self, docs: pa.Table) -> None:
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = docs["address"][0].as_py()
        self.data, self.offsets = flatten_bytes(self.docs["text"])
        self._ids = self.docs["doc_id"].drop_null().to_numpy()

    def segments(self, layout: SegmentLayout) -> Segments:
        """Return the segments of documents with a non-null id. Relies on null ids sorting last."""
        return segments.split_segments(
            self.data[: self.offsets[len(self._ids)]], self.offsets, layout
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def id_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ids[self.document_at(positions)]


@dataclass(frozen=True)
class DedupSteps:
    """The five deduplication steps, each mapping one group's Arrow tables to an output table.

    Attributes:
        shape: Window and segment sizes.
        collections: Number of collections the segments are partitioned into.
        crowd: Skew threshold: the maximum occurrences of an anchor sent to a single collection.
        folder: Scratch directory for the intermediate files of the suffix sort.
    """

    shape: SegmentLayout
    collections: int
    crowd: int
    folder: str

    def announce(self, docs: pa.Table) -> pa.Table:
        """Count the anchors in a block and send each count to the anchor's collection."""
        block = _DocumentBlock(docs)
        keys = np.sort(self._routes(block.segments(self.shape)))
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        counts = np.minimum(np.diff(runs), MAX_ANCHOR_FREQUENCY + 1)
        anchors = parcels.make_records(_ANCHOR_DTYPE, len(keys), tag=keys, times=counts)
        return parcels.pack(block.number, keys >> 32, anchors)

    def request(self, anchor_counts: pa.Table) -> pa.Table:
        """Sum a collection's anchor counts and request segments for anchors seen more than once."""
        block_ids, anchors = parcels.unpack(anchor_counts, _ANCHOR_DTYPE)
        _, codes = np.unique(anchors["tag"], return_inverse=True)
        anchors["times"] = np.minimum(
            np.bincount(codes, anchors["times"]), MAX_ANCHOR_FREQUENCY + 1
        )[codes]
        is_shared = anchors["times"] > 1
        return parcels.pack(
            anchor_counts["address"][0].as_py(),
            block_ids[is_shared],
            anchors[is_shared],
        )

    def deliver(self, docs: pa.Table, requests: pa.Table) -> pa.Table:
        """Emit a block's distinct requested segments, split into windows if their anchor is hot."""
        block = _DocumentBlock(docs)
        block_segments = block.segments(self.shape)
        keys = self._routes(block_segments)
        collection_ids, anchors = parcels.unpack(requests, _ANCHOR_DTYPE)
        requested_keys = collection_ids << 32 | anchors["tag"]
        candidates, segment_matches = self._without_copies(
            block, block_segments.take(np.isin(keys, requested_keys))
        )
        is_hot = np.isin(
            self._routes(candidates), requested_keys[anchors["times"] > self.crowd]
        )
        windows = segments.split_into_windows(
            block.data, candidates.take(is_hot), self.shape
        )
        windows, window_matches = self._without_copies(block, windows)
        local_matches = np.concatenate([segment_matches, window_matches])
        # A negative sender marks local matches, which the next step passes back to this block.
        return pa.concat_tables(
            [
                self._parcels_of(block, candidates.take(~is_hot)),
                self._parcels_of(block, windows),
                parcels.pack(
                    -1, np.full(len(local_matches), block.number), local_matches
                ),
            ]
        )

    def judge(self, messages: pa.Table) -> pa.Table:
        """Find a collection's windows that occur under a smaller id and report them to each block."""
        is_local_match = messages["sender"].to_numpy() < 0
        block_ids, candidates = parcels.unpack(
            messages.filter(~is_local_match), self._segment_type
        )
        first_idx, codes = segments.factorize_rows(candidates["string"])
        segment_min_ids = np.full(len(first_idx), MAX_ID)
        np.minimum.at(segment_min_ids, codes, candidates["owner"])
        strings = candidates["string"][first_idx]
        tags = candidates["tag"][first_idx]
        window_min_ids = np.where(
            np.arange(self.shape.span) < strings[:, -1:],
            segment_min_ids[:, None],
            MAX_ID,
        )
        # A string with a unique anchor cannot share a window with another, so it needs no sorting.
        _, tag_codes, tag_counts = np.unique(
            tags, return_inverse=True, return_counts=True
        )
        if len(shared_idx := np.flatnonzero(tag_counts[tag_codes] > 1)):
            window_min_ids[shared_idx] = self._earliest_owners(
                strings[shared_idx, :-1], window_min_ids[shared_idx]
            )

        masks = np.zeros(len(candidates), np.uint32)
        doc_ids = candidates["owner"].copy()
        for window_idx, min_ids in enumerate(window_min_ids.T.copy()):
            masks |= (min_ids.take(codes) < doc_ids).astype(np.uint32) << window_idx
        masks = masks & (1 << candidates["string"][:, -1].astype(np.int64)) - 1
        matches = parcels.make_records(
            _MATCH_DTYPE, len(candidates), start=candidates["start"], mask=masks
        )
        responses = parcels.pack(0, block_ids[masks > 0], matches[masks > 0])
        return pa.concat_tables(
            [responses, messages.filter(is_local_match).cast(responses.schema)]
        )

    def remove(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        """Merge a block's duplicate windows into spans and remove them from its documents."""
        block = _DocumentBlock(docs)
        _, matches = parcels.unpack(messages, _MATCH_DTYPE)
        transitions = np.flatnonzero(
            np.diff(self._repeated(matches, len(block.data)), prepend=False)
        )
        starts = transitions[::2]
        stops = transitions[1::2] + self.shape.window - 1
        doc_idx = block.document_at(starts)
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > stops[:-1]) | (doc_idx[1:] != doc_idx[:-1])
        starts = starts[is_boundary[:-1]]
        stops = stops[is_boundary[1:]]
        doc_idx = doc_idx[is_boundary[:-1]]

        span_offsets = np.searchsorted(doc_idx, np.arange(len(block.offsets)))
        removed_lengths = run_sums(stops - starts, span_offsets)
        bounds = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), [len(block.data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        doc_starts = block.offsets[doc_idx]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, stops - doc_starts], ["start", "stop"]
        )
        return pa.table(
            {
                "row": block.docs["row"],
                "doc_id": block.docs["doc_id"],
                "n_bytes": np.diff(block.offsets),
                "spans": lists(spans, span_offsets),
                "kept": unflatten_bytes(
                    block.data[keep_mask],
                    block.offsets - lengths_to_offsets(removed_lengths),
                ),
                "readable": _drop_partial_characters(block, keep_mask, bounds),
            }
        )

    @property
    def _segment_type(self) -> np.dtype:
        string_field = ("string", "u1", self.shape.width + 1)
        return np.dtype(
            [string_field, ("tag", "<u4"), ("start", "<u4"), ("owner", "<i8")]
        )

    def _routes(self, block_segments: Segments) -> np.ndarray:
        """Return routing keys: the collection id in the high 32 bits, the anchor tag in the low."""
        collection_ids = (block_segments.anchors >> 32) % self.collections
        return (collection_ids << 32 | block_segments.anchors & 0xFFFFFFFF).astype(
            np.int64
        )

    def _without_copies(
        self, block: _DocumentBlock, candidates: Segments
    ) -> tuple[Segments, np.ndarray]:
        """Deduplicate a block's segments, returning first occurrences and matches for the rest."""
        first_idx, codes = segments.factorize_rows(
            segments.to_byte_matrix(block.data, candidates, self.shape)
        )
        distances = candidates.starts - candidates.starts[first_idx[codes]]
        duplicates = candidates.take(distances > 0)
        distances = distances[distances > 0]
        matches = parcels.make_records(
            _MATCH_DTYPE,
            len(distances),
            start=duplicates.starts,
            back=distances
            * (
                block.id_at(duplicates.starts)
                == block.id_at(duplicates.starts - distances)
            ),
            mask=(1 << duplicates.windows) - 1,
        )
        return candidates.take(np.sort(first_idx)), matches

    def _parcels_of(self, block: _DocumentBlock, candidates: Segments) -> pa.Table:
        candidates = candidates.take(
            np.argsort(self._routes(candidates) >> 32, kind="stable")
        )
        keys = self._routes(candidates)
        records = parcels.make_records(
            self._segment_type,
            len(keys),
            string=segments.to_byte_matrix(block.data, candidates, self.shape),
            tag=keys,
            start=candidates.starts,
            owner=block.id_at(candidates.starts),
        )
        return parcels.pack(block.number, keys >> 32, records)

    def _earliest_owners(self, strings: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return, for each window of each string, the minimum of ``doc_ids`` over equal windows.

        Suffixes that start with equal windows sort next to each other, with an LCP of at least the
        window length.
        """
        positions, group_ids, last_group_id = [], [], 0
        with own_folder(self.folder) as folder:
            for entries in sort_suffixes(strings, folder):
                batch_group_ids = last_group_id + np.cumsum(
                    entries.lcps < self.shape.window
                )
                string_idx, offset = np.divmod(entries.suffixes, self.shape.width + 1)
                is_window = offset < self.shape.span
                positions.append((string_idx * self.shape.span + offset)[is_window])
                group_ids.append(batch_group_ids[is_window])
                last_group_id = batch_group_ids[-1]
        order = np.concatenate(positions)
        runs = run_offsets(np.concatenate(group_ids))
        group_min_ids = np.minimum.reduceat(doc_ids.ravel()[order], runs[:-1])
        window_min_ids = np.empty(doc_ids.size, np.int64)
        window_min_ids[order] = np.repeat(group_min_ids, np.diff(runs))
        return window_min_ids.reshape(doc_ids.shape)

    def _repeated(self, matches: np.ndarray, size: int) -> np.ndarray:
        """Return a mask of the byte offsets in a block where a duplicate window starts."""
        is_duplicate = np.zeros(size, bool)
        backrefs = matches[matches["back"] > 0]
        # A segment back-reference can point to a window back-reference, so apply them twice.
        for batch in (matches[matches["back"] == 0], backrefs, backrefs):
            starts, distances, masks = (
                batch[name].astype(np.int64) for name in _MATCH_DTYPE.names
            )
            for window_idx in range(self.shape.span):
                match_idx = np.flatnonzero(masks & 1 << window_idx != 0)
                positions = starts.take(match_idx) + window_idx
                distance = distances.take(match_idx)
                is_duplicate[
                    positions[(distance == 0) | is_duplicate.take(positions - distance)]
                ] = True
        return is_duplicate


def _drop_partial_characters(
    block: _DocumentBlock, keep_mask: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Return each document's remaining bytes, dropping UTF-8 characters split by a span boundary."""
    is_continuation = np.append(block.data & 0xC0 == 0x80, False)
    is_continuation[block.offsets] = False
    partial_positions = []
    before = after = bounds
    for _ in range(3):
        before = before[is_continuation[before]] - 1
        after = after[is_continuation[after]] + 1
        partial_positions += [before, after - 1]
    keep_mask = keep_mask.copy()
    keep_mask[np.concatenate(partial_positions)] = False
    lengths = run_sums(keep_mask.astype(np.int32), block.offsets)
    return unflatten_bytes(block.data[keep_mask], lengths_to_offsets(lengths))
