"""Skew-aware joins for data where one user, movie or pair accounts for a large share of the rows.

Small lookup tables are left for Spark to broadcast, which avoids a shuffle. For large ones, hot
keys are detected by sampling the input. Their rows are salted across many tasks, and the matching
lookup row is replicated for each salt. Unlike adaptive query execution, this does not require a
partition to be huge, and it also works when an aggregation on the same key follows the join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType

from duelrank.operators.sizing import (
    estimated_bytes,
    fits_broadcast,
    shuffle_partitions,
)

# Sample and sketch sizes scale with the task count, since a key is hot if it has more than half
# the rows of an average task.
_MIN_SAMPLE_BYTES = 2**20
_SAMPLE_BYTES_PER_TASK = 2**13
_COUNTERS_PER_TASK = 16
_COUNTER_RANGE = range(10_000, 1_000_001)
_MIN_SAMPLE_OCCURRENCES = 20
_PREFILTER_SIZE_RATIO = 4


class Lookup(NamedTuple):
    """A lookup table that is unique on the integer join keys ``on``.

    ``how`` is the join type: ``inner``, ``left``, ``semi`` or ``anti``. The lookup table is the
    right side of the join.
    """

    table: DataFrame
    on: str | list[str]
    how: str = "inner"

    @property
    def keys(self) -> list[str]:
        return [self.on] if isinstance(self.on, str) else self.on

    @property
    def key_hash(self) -> str:
        return f"xxhash64({', '.join(f'bigint({key})' for key in self.keys)})"


class _HotKeys(NamedTuple):
    hashes: list[int]
    salts: int


def join_lookups(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Join ``df`` with each lookup table in order, with the same result as regular joins.

    ``df`` must contain all join keys. It is scanned one extra time if any lookup table is large,
    so it should be materialized or cheap to compute.
    """
    # Pair tables compress so well that their on-disk size is no reliable basis for broadcasting.
    broadcast_flags = [
        len(lookup.keys) == 1 and fits_broadcast(lookup.table) for lookup in lookups
    ]
    large_lookups = [
        lookup
        for lookup, can_broadcast in zip(lookups, broadcast_flags, strict=True)
        if not can_broadcast
    ]
    hot_keys = iter(_find_hot_keys(df, large_lookups))
    salt_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    joined = df
    for lookup, can_broadcast in zip(lookups, broadcast_flags, strict=True):
        if can_broadcast:
            joined = joined.join(*lookup)
        else:
            filtered_lookup = lookup._replace(
                table=prefilter_by_keys(lookup.table, df, lookup.keys)
            )
            joined = _salted_join(joined, filtered_lookup, next(hot_keys), salt_cols)
    return joined


def prefilter_by_keys(table: DataFrame, df: DataFrame, keys: list[str]) -> DataFrame:
    """Semi-join ``table`` to the keys of ``df`` if they are broadcastable and much smaller than it.

    Joining a small batch to a huge table then scans that table without shuffling all of it.
    """
    keys_df = df.selectExpr(*keys)
    if fits_broadcast(keys_df) and estimated_bytes(
        table
    ) > _PREFILTER_SIZE_RATIO * estimated_bytes(keys_df):
        return table.join(keys_df, keys, "semi")
    return table


def _find_hot_keys(df: DataFrame, lookups: Sequence[Lookup]) -> list[_HotKeys]:
    """For each lookup, estimate which keys have more than half the rows of an average task."""
    if not lookups:
        return []
    num_tasks = shuffle_partitions(df.sparkSession)
    sample_bytes = max(_MIN_SAMPLE_BYTES, num_tasks * _SAMPLE_BYTES_PER_TASK)
    sample = df.sample(
        fraction=sample_bytes / max(sample_bytes, estimated_bytes(df)), seed=0
    )
    num_counters = min(
        max(num_tasks * _COUNTERS_PER_TASK, _COUNTER_RANGE[0]), _COUNTER_RANGE[-1]
    )
    top_k = min(2 * num_tasks, num_counters)
    sketches = (
        f"approx_top_k({lookup.key_hash}, {top_k}, {num_counters})"
        for lookup in lookups
    )
    sample_count, *counts_per_lookup = sample.selectExpr("count(*)", *sketches).first()
    threshold = max(_MIN_SAMPLE_OCCURRENCES, sample_count / num_tasks / 2)
    hot_keys = []
    for key_counts in counts_per_lookup:
        hot_counts = {key: count for key, count in key_counts if count > threshold}
        # Salts hash to arbitrary tasks, so each should carry only a small part of a task's load.
        hot_keys.append(
            _HotKeys(
                list(hot_counts),
                math.ceil(4 * max(hot_counts.values(), default=0) / threshold),
            )
        )
    return hot_keys


def _salted_join(
    df: DataFrame, lookup: Lookup, hot_keys: _HotKeys, salt_cols: list[str]
) -> DataFrame:
    # Without the hint, Spark might broadcast the left side and put a hot key back in a single task.
    table = lookup.table.hint("merge")
    if not hot_keys.hashes:
        return df.join(table, lookup.keys, lookup.how)
    is_hot = f"{lookup.key_hash} IN ({', '.join(f'{key}L' for key in hot_keys.hashes)})"
    # The partition id spreads out duplicate rows and, unlike rand(), is stable across task retries.
    salt = f"pmod(hash(spark_partition_id(), {', '.join(salt_cols)}), {hot_keys.salts})"
    salted = df.selectExpr("*", f"IF({is_hot}, {salt}, 0) AS _salt")
    replicated = table.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {hot_keys.salts - 1}, 0))) _salt"
    )
    return salted.join(replicated, [*lookup.keys, "_salt"], lookup.how).drop("_salt")
