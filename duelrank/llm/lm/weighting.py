"""Numerical routines for context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions. Each decision has its own tree, whose nodes are the
contexts of 0, 1, 2, ... preceding bytes. A node averages its own Krichevsky-Trofimov estimate with
the product of its children's probabilities, so the root is a mixture over all prunings of the tree.

An *n-gram* is packed into an integer, with the byte in the lowest 8 bits and its context in the
higher bits, most recent byte first. A *node* stores the decision in the lowest 8 bits instead: a 1
followed by the bits already encoded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

TOP_DEPTH = 1
"""Maximum context length in the top tier, which has fewer than 2**16 nodes."""

_LOG_2 = math.log(2)
_STIRLING_SHIFT = 8


class WeightedLevels(NamedTuple):
    """A range of tree levels, weighted bottom-up to the ``roots``.

    The probabilities of a 0 and a 1 at an input node are ``mixed + rest * p``, where ``p`` holds
    the probabilities from the deeper levels.
    """

    roots: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    mixed: np.ndarray
    rest: np.ndarray


class Mixture(NamedTuple):
    """The mixture over all shorter contexts at ascending ``nodes``; see :class:`WeightedLevels`."""

    nodes: np.ndarray
    mixed: np.ndarray
    rest: np.ndarray


def subtree_root_depth(depth: int) -> int:
    """Return the context length of the subtree roots. Subtrees span up to three deepest levels."""
    return max(TOP_DEPTH + 1, depth - 2)


def context_mask(depth: int) -> int:
    """Return the bitmask that truncates an n-gram or node to ``depth`` bytes of context."""
    return (1 << 8 * (depth + 1)) - 1


def compute_level_weights(
    nodes: np.ndarray,
    counts: np.ndarray,
    child_log_probs: np.ndarray | None,
    depths: range,
) -> WeightedLevels:
    """Compute weights for the levels in ``depths``, given 0 and 1 counts at the first level's nodes.

    ``child_log_probs`` holds the weighted log probabilities of their children, or None for leaves.
    """
    ancestor_idx = np.arange(len(nodes))
    mixed = np.zeros((2, len(nodes)))
    residual = np.ones(len(nodes))
    for depth in depths:
        nodes, parent_idx = np.unique(nodes & context_mask(depth), return_inverse=True)
        counts = np.stack(
            [np.bincount(parent_idx, bit_counts) for bit_counts in counts]
        )
        log_kt = _log_kt_estimate(counts)
        if child_log_probs is None:
            child_log_probs = log_kt
            kt_weight = np.ones(len(nodes))
        else:
            log_total = np.logaddexp(log_kt, np.bincount(parent_idx, child_log_probs))
            child_log_probs = log_total - _LOG_2
            kt_weight = np.exp(log_kt - log_total)
        ancestor_idx = parent_idx[ancestor_idx]
        estimate = kt_weight * (counts + 0.5) / (counts.sum(axis=0) + 1)
        child_weight = 1 - kt_weight[ancestor_idx]
        mixed = estimate[:, ancestor_idx] + child_weight * mixed
        residual = child_weight * residual
    return WeightedLevels(nodes, counts, child_log_probs, mixed, residual)


def compute_subtree_weights(
    ngrams: np.ndarray, ngram_counts: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, WeightedLevels]]:
    """Yield the n-grams' nodes, bit values and weighted subtrees for each of the eight decisions."""
    for shift in range(7, -1, -1):
        nodes = ngrams & ~0xFF | (ngrams & 0xFF | 0x100) >> (shift + 1)
        bits = ngrams >> shift & 1
        counts = np.stack([ngram_counts * (1 - bits), ngram_counts * bits])
        yield nodes, bits, compute_level_weights(
            nodes, counts, None, range(depth, subtree_root_depth(depth) - 1, -1)
        )


def compute_middle_weights(
    nodes: np.ndarray, counts: np.ndarray, child_log_probs: np.ndarray, depth: int
) -> WeightedLevels:
    """Compute weights for the levels between the subtree roots and the top tier, if any."""
    return compute_level_weights(
        nodes,
        counts,
        child_log_probs,
        range(subtree_root_depth(depth) - 1, TOP_DEPTH, -1),
    )


def compute_top_weights(
    counts: np.ndarray, child_log_probs: np.ndarray
) -> WeightedLevels:
    """Compute weights for the top tier from arrays indexed by its deepest nodes."""
    return compute_level_weights(
        np.arange(len(child_log_probs)),
        counts,
        child_log_probs,
        range(TOP_DEPTH, -1, -1),
    )


def propagate_mixture(
    nodes: np.ndarray, middle_levels: WeightedLevels, top_levels: WeightedLevels
) -> Mixture:
    """Propagate the top tier's mixture through the ``middle_levels`` computed from ``nodes``."""
    top_nodes = nodes & context_mask(TOP_DEPTH)
    residual = top_levels.rest[top_nodes]
    return Mixture(
        nodes,
        top_levels.mixed[:, top_nodes] + residual * middle_levels.mixed,
        residual * middle_levels.rest,
    )


def code_lengths(
    ngrams: np.ndarray, ngram_counts: np.ndarray, depth: int, mixture: Mixture
) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, given its context.

    ``ngrams`` must contain complete subtrees.
    """
    lengths = np.zeros(len(ngrams))
    ngram_idx = np.arange(len(ngrams))
    for nodes, bits, subtrees in compute_subtree_weights(ngrams, ngram_counts, depth):
        root_idx = np.searchsorted(
            mixture.nodes, nodes & context_mask(subtree_root_depth(depth))
        )
        lengths -= np.log2(
            mixture.mixed[bits, root_idx]
            + mixture.rest[root_idx] * subtrees.mixed[bits, ngram_idx]
        )
    return lengths


def _log_kt_estimate(counts: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability of a sequence with these 0 and 1 counts."""
    total = counts.sum(axis=0)
    log_estimate = (
        _log_gamma(counts + 0.5).sum(axis=0) - _log_gamma(total + 1) - math.log(math.pi)
    )
    return np.where(total > 0, log_estimate, 0)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma with Stirling's series, shifting ``x`` up for ten-decimal accuracy."""
    shifted = x + _STIRLING_SHIFT
    square = shifted * shifted
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / square) / square) / square
    ) / shifted
    rising_factorial = math.prod(x + step for step in range(_STIRLING_SHIFT))
    return (
        (shifted - 0.5) * np.log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - np.log(rising_factorial)
    )
