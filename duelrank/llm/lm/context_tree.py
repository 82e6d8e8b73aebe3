"""Distributed context-tree weighting: compute code lengths from byte n-gram counts.

The trees are weighted in three tiers, so that group sizes stay bounded as the corpus grows. A
*subtree* holds the deepest three levels under one context, the *middle* tier groups subtree roots
whose contexts end in the same two bytes, and its roots are aggregated into the small *top* tier.
Weights are computed bottom-up, then the mixture is propagated top-down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, pmod, shiftright, xxhash64

from duelrank.llm.lm import weighting
from duelrank.llm.lm.weighting import TOP_DEPTH, context_mask
from duelrank.operators.sizing import choose_partition_count
from duelrank.sources.scratch import materialize

DEPTHS = range(2, 7)
"""Depths at which a subtree or middle-tier group has at most 2**24 rows, for any corpus size."""

END_OF_TEXT = "\n"
"""Terminates each text, and pads the context before its first byte."""

_GRAMS_PER_WINDOW = 2**21
_ROWS_PER_SHARD = (2**12, 2**16)
_ROOTS_SCHEMA = "node long, zeros double, ones double, below double"
_MIXTURE_SCHEMA = "node long, zero double, one double, rest double"


def extract_ngrams(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> Iterator[np.ndarray]:
    """Yield the n-gram ending at each byte of the concatenated texts, in bounded-size chunks."""
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    byte_windows = np.ndarray(len(data), ">i8", padded, strides=(1,))
    start_padding = int.from_bytes(END_OF_TEXT.encode() * (depth + 1))
    for start in range(0, len(data), _GRAMS_PER_WINDOW):
        ngrams = byte_windows[start : start + _GRAMS_PER_WINDOW] & context_mask(depth)
        for context_len in range(depth):
            indices = (offsets[:-1] + context_len - start)[
                np.diff(offsets) > context_len
            ]
            indices = indices[(indices >= 0) & (indices < len(ngrams))]
            text_mask = context_mask(context_len)
            ngrams[indices] = ngrams[indices] & text_mask | start_padding & ~text_mask
        yield ngrams


def compute_code_lengths(ngrams: DataFrame, n_distinct: int, depth: int) -> DataFrame:
    """Convert ``(key, seen, learned)`` counts of ``n_distinct`` n-grams to ``(key, seen, bits)``."""
    root_depth = weighting.subtree_root_depth(depth)

    def compute_subtree_roots(shard: pa.Table) -> pa.Table:
        subtrees = weighting.compute_subtree_weights(
            shard["key"].to_numpy(), shard["learned"].to_numpy(), depth
        )
        return pa.concat_tables(_roots_to_table(levels) for _, _, levels in subtrees)

    def score_shard(shard: pa.Table, mixture_table: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        nodes, *mixed, residual = _columns_to_numpy(
            mixture_table.sort_by("node"), "node", "zero", "one", "rest"
        )
        mixture = weighting.Mixture(nodes, np.stack(mixed), residual)
        bits = weighting.code_lengths(
            *_columns_to_numpy(shard, "key", "learned"), depth, mixture
        )
        return pa.table({"key": shard["key"], "seen": shard["seen"], "bits": bits})

    subtree_shards = _group_by_context(ngrams, "key", root_depth, n_distinct)
    mixtures = _compute_mixtures(
        materialize(subtree_shards.applyInArrow(compute_subtree_roots, _ROOTS_SCHEMA)),
        depth,
    )
    cogrouped = subtree_shards.cogroup(
        _group_by_context(mixtures, "node", root_depth, n_distinct)
    )
    return cogrouped.applyInArrow(score_shard, "key long, seen long, bits double")


def _compute_mixtures(roots: DataFrame, depth: int) -> DataFrame:
    """Compute the mixture over all shorter contexts for each materialized subtree root."""

    def compute_weights(shard: pa.Table) -> weighting.WeightedLevels:
        nodes, *counts, child_log_probs = _columns_to_numpy(
            shard, "node", "zeros", "ones", "below"
        )
        return weighting.compute_middle_weights(
            nodes, np.stack(counts), child_log_probs, depth
        )

    middle_shards = _group_by_context(roots, "node", TOP_DEPTH + 1, roots.count())
    top_levels = _compute_top_weights(
        middle_shards.applyInArrow(
            lambda shard: _roots_to_table(compute_weights(shard)), _ROOTS_SCHEMA
        )
    )

    def propagate_to_shard(shard: pa.Table) -> pa.Table:
        nodes, mixed, residual = weighting.propagate_mixture(
            shard["node"].to_numpy(), compute_weights(shard), top_levels
        )
        return pa.table([nodes, *mixed, residual], ["node", "zero", "one", "rest"])

    return middle_shards.applyInArrow(propagate_to_shard, _MIXTURE_SCHEMA)


def _compute_top_weights(roots: DataFrame) -> weighting.WeightedLevels:
    parents = roots.groupBy(col("node").bitwiseAND(context_mask(TOP_DEPTH)))
    nodes, *sums = parents.sum("zeros", "ones", "below").toArrow().columns
    totals = np.zeros((3, context_mask(TOP_DEPTH) + 1))
    totals[:, nodes.to_numpy()] = [column.to_numpy() for column in sums]
    return weighting.compute_top_weights(totals[:2], totals[2])


def _group_by_context(df: DataFrame, key: str, length: int, count: int) -> GroupedData:
    """Group ``count`` rows into shards, co-locating keys that share ``length`` context bytes."""
    n_shards = choose_partition_count(df.sparkSession, count, *_ROWS_PER_SHARD)
    context = shiftright(col(key).bitwiseAND(context_mask(length)), 8)
    return df.withColumn("shard", pmod(xxhash64(context), n_shards)).groupBy("shard")


def _roots_to_table(levels: weighting.WeightedLevels) -> pa.Table:
    columns = [levels.roots, *levels.counts, levels.log_weighted]
    return pa.table(columns, ["node", "zeros", "ones", "below"])


def _columns_to_numpy(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]
