"""Sum per-key costs for each text, using a cost table of any size.

The most frequent keys are sent to the tasks as a size-limited lookup table, which covers nearly
all occurrences. The remaining occurrences are resolved by a join, which then has no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, floor, lit, log2

from duelrank.llm.arrays import lists, run_sums


@dataclass(frozen=True)
class FrequentKeyCosts:
    """Lookup table of named costs for frequent keys. Each cost array ends with a 0 for misses."""

    keys: pa.Array
    costs: dict[str, np.ndarray]

    def add_up(
        self, key_chunks: Iterable[pa.Array], offsets: np.ndarray
    ) -> tuple[dict[str, np.ndarray], pa.ListArray]:
        """Return each text's cost sums and unmatched keys, given chunks of concatenated keys."""
        sums = dict.fromkeys(self.costs, 0)
        rare_keys = []
        rare_offsets = np.zeros_like(offsets)
        start = 0
        for keys in key_chunks:
            indices = self._places(keys)
            chunk_offsets = np.clip(offsets - start, 0, len(keys))
            for name, costs in self.costs.items():
                sums[name] += run_sums(costs[indices], chunk_offsets)
            missing = np.flatnonzero(indices < 0)
            rare_keys.append(keys.take(missing))
            rare_offsets += np.searchsorted(missing, chunk_offsets)
            start += len(keys)
        return sums, lists(pa.concat_arrays(rare_keys), rare_offsets)

    def _places(self, keys: pa.Array) -> np.ndarray:
        """Return the index of each key in the lookup table, or -1 if it is absent."""
        if pa.types.is_integer(keys.type):
            return self._numbers.get_indexer(keys.to_numpy())
        return pc.index_in(keys, self.keys).fill_null(-1).to_numpy()

    @cached_property
    def _numbers(self) -> pd.Index:
        """Hash index of integer keys, cached per task; Arrow would rebuild one on every call."""
        return pd.Index(self.keys.to_numpy())


def split_by_frequency(
    costs_df: DataFrame,
    cost_cols: Sequence[str],
    key_bytes: Column,
    max_lookup_bytes: int,
) -> tuple[FrequentKeyCosts, DataFrame]:
    """Split a materialized ``(key, seen, *cost_cols)`` table into frequent and rare keys.

    The frequent keys are collected into a lookup table of at most ``max_lookup_bytes``.
    """
    freq_bucket = floor(4 * log2("seen"))
    bucket_sizes = (
        costs_df.groupBy(freq_bucket)
        .agg(F.sum(key_bytes + 8 * len(cost_cols)))
        .collect()
    )
    remaining_bytes = max_lookup_bytes
    is_frequent = lit(False)
    for bucket, size in sorted(bucket_sizes, reverse=True):
        remaining_bytes -= size
        if remaining_bytes >= 0:
            is_frequent = freq_bucket >= bucket
    frequent = costs_df.where(is_frequent).select("key", *cost_cols).toArrow()
    costs = {name: np.append(frequent[name].to_numpy(), 0) for name in cost_cols}
    return FrequentKeyCosts(frequent["key"].combine_chunks(), costs), costs_df.where(
        ~is_frequent
    ).select("key", *cost_cols)


def join_rare_costs(df: DataFrame, keys_col: str, rare_costs: DataFrame) -> DataFrame:
    """Return the text's ``row_no`` and the costs for each key not in :class:`FrequentKeyCosts`."""
    return (
        df.select("row_no", explode(keys_col).alias("key"))
        .join(rare_costs, "key")
        .drop("key")
    )
