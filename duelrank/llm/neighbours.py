"""Nearest neighbours by cosine similarity, as a block matrix join on int8-quantized vectors.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is processed by
one task, which multiplies the int8 codes tile by tile. Each vector's known quantization error gives
lower and upper bounds on the true similarity, so most pairs are pruned with no false negatives. The
remaining pairs are rescored in double precision and merged into a top-k heap for each query.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from duelrank.llm.arrays import expand_runs, run_offsets
from duelrank.llm.corpus import cast_id
from duelrank.operators.sizing import choose_partition_count
from duelrank.sources.scratch import materialize

_TILE = (256, 2048)
_MIN_BLOCK_ELEMENTS = 2**15
_ELEMENTS_PER_BATCH = 2**21
_ROUNDING_TOLERANCE = 1e-5
"""Allows for single-precision rounding error in the bounds themselves."""

_MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "digest": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_elements: int = 2**22
) -> DataFrame:
    """Return each query's top ``k`` candidates by cosine similarity, or all if there are fewer.

    Both inputs have ``vec_id`` and ``embedding``. A row is ignored if its id is null, or its vector
    is null, zero, or contains a null or non-finite value. Rows are deduplicated on both columns;
    different vectors with the same id are treated independently. A query is compared only with
    vectors of the same dimension and a different id. ``block_elements`` is the approximate number
    of vector elements per block, and does not affect the result.

    Returns:
        ``query_id``, a 1-based ``rank`` with ties broken by the smaller id, ``vec_id``, and the
        cosine similarity of the original vectors as ``score``.
    """
    if k < 1:
        raise ValueError(f"at least 1 neighbour must be asked for, not {k}")
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    n_query_blocks = max(1, math.ceil(_numbers(queries) / block_elements))
    n_candidate_blocks = choose_partition_count(
        queries.sparkSession, _numbers(candidates), _MIN_BLOCK_ELEMENTS, block_elements
    )
    group_keys = ["length", "query_block", "block"]
    query_blocks = queries.withColumns(
        {
            "query_block": _assign_block(n_query_blocks),
            "block": _explode_blocks(n_candidate_blocks),
        }
    )
    candidate_blocks = candidates.withColumns(
        {
            "query_block": _explode_blocks(n_query_blocks),
            "block": _assign_block(n_candidate_blocks),
        }
    )
    matches = (
        query_blocks.groupBy(*group_keys)
        .cogroup(candidate_blocks.groupBy(*group_keys))
        .applyInArrow(
            lambda left, right: _search_block(left, right, k),
            "query_id long, digest long, vec_id long, score double",
        )
    )
    rank_window = Window.partitionBy("query_id", "digest").orderBy(
        desc("score"), "vec_id"
    )
    ranked = matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.select(cast_id("vec_id"), "embedding").filter(
        """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(double(x)) < double('Infinity'))"""
    )
    derived_cols = {
        "length": F.size("embedding"),
        "digest": xxhash64("vec_id", "embedding"),
    }
    return materialize(valid_vectors.distinct().withColumns(derived_cols))


def _numbers(vectors: DataFrame) -> int:
    return vectors.agg(F.sum("length")).first()[0] or 0


def _assign_block(n_blocks: int) -> Column:
    return pmod("digest", n_blocks).cast("int")


def _explode_blocks(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


class _QuantizedVectors(NamedTuple):
    """Quantized vectors: ``scales * codes`` approximates each unit vector to within ``errors``."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    def part(self, start: int, size: int) -> _QuantizedVectors:
        return _QuantizedVectors(*(column[start : start + size] for column in self))


def _quantize(block: pa.Table) -> _QuantizedVectors:
    values = pc.list_flatten(block["embedding"]).to_numpy().astype(np.float64)
    values = values.reshape(len(block), -1)
    # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring.
    max_abs, exponents = np.frexp(np.abs(values).max(axis=1))
    values = np.ldexp(values, -exponents[:, None])
    norms = np.sqrt((values * values).sum(axis=1))
    steps = max_abs / 127
    codes = np.rint(values / steps[:, None]).astype(np.int8)
    errors = (
        np.linalg.norm(values - codes * steps[:, None], axis=1) / norms
        + _ROUNDING_TOLERANCE
    )
    scales = (steps / norms).astype(np.float32)
    errors = errors.astype(np.float32)
    return _QuantizedVectors(
        block["vec_id"].to_numpy(), values, norms, codes, scales, errors
    )


def _search_block(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    if not len(query_block) or not len(candidate_block):
        return _MATCH_SCHEMA.empty_table()
    queries = _quantize(query_block)
    candidates = _quantize(candidate_block)
    heaps: list[list[tuple[float, int]]] = [[] for _ in range(len(query_block))]
    height, width = _TILE
    for row in range(0, len(query_block), height):
        for column in range(0, len(candidate_block), width):
            tile = queries.part(row, height), candidates.part(column, width)
            _merge_tile(*tile, heaps[row : row + height], k)
    query_idx, _ = expand_runs(np.array([len(heap) for heap in heaps]))
    entries = [entry for heap in heaps for entry in heap]
    match_cols = [
        [-negated_id for _, negated_id in entries],
        [score for score, _ in entries],
    ]
    return pa.table(
        [queries.ids[query_idx], query_block["digest"].take(query_idx), *match_cols],
        schema=_MATCH_SCHEMA,
    )


def _merge_tile(
    queries: _QuantizedVectors, candidates: _QuantizedVectors, heaps: list[list], k: int
) -> None:
    """Merge a tile's unpruned pairs into min-heaps of ``(score, -id)``, worst match at the root."""
    thresholds = np.array([heap[0][0] if len(heap) == k else -2.0 for heap in heaps])
    rows, columns = _prune_candidates(queries, candidates, thresholds, k)
    scores = _cosine_similarities(queries, rows, candidates, columns)
    ids = candidates.ids[columns]
    order = np.lexsort((ids, -scores, rows))
    top_k_idx = order[expand_runs(np.diff(run_offsets(rows)))[1] < k]
    match_cols = (values[top_k_idx].tolist() for values in (rows, scores, ids))
    for row, score, vec_id in zip(*match_cols, strict=True):
        push = heapq.heappush if len(heaps[row]) < k else heapq.heappushpop
        push(heaps[row], (score, -vec_id))


def _prune_candidates(
    queries: _QuantizedVectors,
    candidates: _QuantizedVectors,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs whose upper bound reaches their query's threshold and k-th best lower bound."""
    # BLAS has no integer matmul, but floats represent these sums of int8 products exactly.
    exact_dtype = np.float32 if queries.codes.shape[1] * 127**2 < 2**24 else np.float64
    estimate = (
        queries.codes.astype(exact_dtype) @ candidates.codes.astype(exact_dtype).T
    )
    estimate *= queries.scales[:, None] * candidates.scales
    estimate[queries.ids[:, None] == candidates.ids] = -np.inf
    error = (1 + queries.errors[:, None]) * (1 + candidates.errors) - 1
    if len(candidates.ids) >= k:
        thresholds = np.maximum(
            thresholds, np.partition(estimate - error, -k, axis=1)[:, -k]
        )
    return np.nonzero(estimate + error >= thresholds[:, None].astype(exact_dtype))


def _cosine_similarities(
    queries: _QuantizedVectors,
    rows: np.ndarray,
    candidates: _QuantizedVectors,
    columns: np.ndarray,
) -> np.ndarray:
    dot_products = np.empty(len(rows))
    batch_size = max(1, _ELEMENTS_PER_BATCH // queries.values.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        dot_products[batch] = (
            queries.values[rows[batch]] * candidates.values[columns[batch]]
        ).sum(axis=1)
    return dot_products / (queries.norms[rows] * candidates.norms[columns])
