"""Hamming distance search over bit-sliced fingerprints.

A *block* stores 64 fingerprints as 64 bit planes: word ``b`` holds bit ``b`` of every fingerprint,
one per *lane*. A single word operation therefore updates 64 distance counters, which are also
bit-sliced. A counter overflows when its lane exceeds the radius, and a block is pruned once all of
its lanes have overflowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from duelrank.llm.arrays import expand_runs

_ALL_LANES = ~np.uint64(0)
_PLANES_BETWEEN_CHECKS = 8
_QUERIES_PER_BATCH = 2**12


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into a ``[plane, block]`` array, zero-padding the last block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def find_close_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, all index pairs ``i < j < stops[i]`` within Hamming distance ``radius``."""
    fingerprints = fingerprints.view(np.uint64)
    planes = to_bit_planes(fingerprints)
    query_positions = np.flatnonzero(np.arange(1, len(stops) + 1) < stops)
    for begin in range(0, len(query_positions), _QUERIES_PER_BATCH):
        positions = query_positions[begin : begin + _QUERIES_PER_BATCH]
        query_idx, block_offset = expand_runs(
            (stops[positions] - 1) // 64 - (positions + 1) // 64 + 1
        )
        positions = positions[query_idx]
        blocks = (positions + 1) // 64 + block_offset
        skip_low = np.maximum(positions + 1 - 64 * blocks, 0).astype(np.uint64)
        skip_high = np.maximum(64 * (blocks + 1) - stops[positions], 0).astype(
            np.uint64
        )
        lanes = _ALL_LANES << skip_low & _ALL_LANES >> skip_high
        matched_idx, lanes = _filter_lanes_by_radius(
            planes, fingerprints[positions], blocks, lanes, radius
        )
        bits = np.unpackbits(lanes.view(np.uint8), bitorder="little").view(bool)
        word_idx, lane_idx = np.divmod(np.flatnonzero(bits), 64)
        yield positions[matched_idx][word_idx], 64 * blocks[matched_idx][
            word_idx
        ] + lane_idx


def _filter_lanes_by_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block.

    Returns:
        The indices of queries with a match within ``radius``, and bitmasks of the matching lanes.
    """
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    width = max(1, radius.bit_length())
    bias = 2**width - 1 - radius
    counter_bits = [
        np.full(len(lanes), _ALL_LANES * (bias >> i & 1)) for i in range(width)
    ]
    query_idx = np.arange(len(lanes))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[bit].take(blocks) ^ -(queries >> bit & 1)
            for bit in (plane, plane + 1)
        )
        # A carry-save adder adds two difference planes to the lowest counter bit at once.
        parity = diff_a ^ diff_b
        counter_bits[0], carry = (
            counter_bits[0] ^ parity,
            diff_a & diff_b | counter_bits[0] & parity,
        )
        for i in range(1, width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        lanes = lanes & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active_idx = np.flatnonzero(lanes)
            query_idx, queries, blocks, lanes, *counter_bits = (
                array.take(active_idx)
                for array in (query_idx, queries, blocks, lanes, *counter_bits)
            )
    return query_idx, lanes
