"""Batched Viterbi decoding with a constant penalty for switching labels."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_CHUNK_SIZE = 64


class Spans(NamedTuple):
    """Ordered single-label spans, as arrays of sequence index, first item, last item and label."""

    sequences: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    labels: np.ndarray


def decode_spans(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> Spans:
    """Find the labels maximizing the sum of integer ``scores[label, item]`` minus switch penalties.

    Sequences are concatenated and delimited by ``offsets``. Ties favour not switching, and the
    smaller label.
    """
    num_items = scores.shape[1]
    sequences = np.flatnonzero(np.diff(offsets))
    path_scores = _forward_pass(scores, offsets[sequences], penalty)
    # Flat (label, item) indices where the best path to that label at the next item is a switch.
    switches = np.append(-1, np.flatnonzero(path_scores < -penalty))
    span_batches = [Spans(*[np.empty(0, np.int64)] * 4)]
    lasts = offsets[sequences + 1] - 1
    while len(sequences):
        labels = path_scores[:, lasts].argmax(axis=0)
        previous_switch = (
            switches[np.searchsorted(switches, labels * num_items + lasts) - 1]
            - labels * num_items
        )
        firsts = np.maximum(previous_switch + 1, offsets[sequences])
        span_batches.append(Spans(sequences, firsts, lasts, labels))
        has_more = firsts > offsets[sequences]
        sequences = sequences[has_more]
        lasts = firsts[has_more] - 1
    spans = Spans(*map(np.concatenate, zip(*span_batches, strict=True)))
    order = np.argsort(spans.firsts)
    return Spans(*(column[order] for column in spans))


def _forward_pass(scores: np.ndarray, starts: np.ndarray, penalty: int) -> np.ndarray:
    """Return the best path score for each label and item, relative to that item's best label.

    Items are split into short chunks processed in lockstep, so one long sequence is as fast as many
    short ones. A chunk is recomputed until its initial state matches the previous chunk's final
    state. This converges quickly because the carried state is clipped at ``-penalty``.
    """
    num_labels, num_items = scores.shape
    num_chunks = -(-num_items // _CHUNK_SIZE)
    padded = np.zeros((num_labels, num_chunks * _CHUNK_SIZE), np.int32)
    padded[:, :num_items] = scores
    emissions = np.ascontiguousarray(
        padded.reshape(num_labels, num_chunks, _CHUNK_SIZE).transpose(2, 0, 1)
    )
    is_continuation = np.ones((num_chunks, _CHUNK_SIZE), bool)
    is_continuation.ravel()[starts] = False
    path_scores = np.empty_like(emissions)
    initial_states = np.zeros((num_labels, num_chunks + 1), np.int32)
    stale_chunks = np.arange(num_chunks)
    while len(stale_chunks):
        state = initial_states[:, stale_chunks]
        chunk_scores = emissions.take(stale_chunks, axis=2)
        carry_masks = is_continuation[stale_chunks].T
        for step_scores, carry_mask in zip(chunk_scores, carry_masks, strict=True):
            step_scores += state * carry_mask
            step_scores -= step_scores.max(axis=0)
            state = np.maximum(step_scores, -penalty)
        path_scores[:, :, stale_chunks] = chunk_scores
        has_changed = (initial_states[:, stale_chunks + 1] != state).any(axis=0)
        initial_states[:, stale_chunks + 1] = state
        stale_chunks = stale_chunks[has_changed & (stale_chunks + 1 < num_chunks)] + 1
    return path_scores.transpose(1, 2, 0).reshape(num_labels, num_chunks * _CHUNK_SIZE)[
        :, :num_items
    ]
