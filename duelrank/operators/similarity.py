"""Nearest-neighbour search by cosine similarity over a DataFrame of ``id`` and ``v``.

Results have ``query_id``, ``rank``, ``candidate_id`` and the cosine similarity as ``score``. Zero
vectors (undefined cosine) and self-matches are excluded. Ties are broken by ascending id.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duelrank.functions import randomness, vectors
from duelrank.operators import tile_kernels, tiles
from duelrank.operators.sizing import repartition_small_input
from duelrank.operators.tile_kernels import Block
from duelrank.params import DEFAULT
from duelrank.session import create_inline_table
from duelrank.sources.scratch import materialize

DEFAULT_PROBE_FACTOR = 0.8

_SAMPLES_PER_CELL = 16
_CELL_SKEW_FACTOR = (
    8  # Cells above this multiple of the mean size are tiled, with duplicates capped.
)
_EXCLUDE_SELF_EXPR = "array(id) AS excluded"


def find_exact_neighbours(df: DataFrame, count: int) -> DataFrame:
    """Return the exact ``count`` nearest neighbours of each vector."""
    normalized = _normalize_vectors(df)
    return tiles.Grid(
        normalized.selectExpr("*", _EXCLUDE_SELF_EXPR), normalized
    ).best_matches(count)


def find_approximate_neighbours(
    df: DataFrame,
    count: int,
    probe_factor: float = DEFAULT_PROBE_FACTOR,
    seed: int = DEFAULT.seed,
) -> DataFrame:
    """Return ``count`` approximate nearest neighbours of each vector, using overlapping cells.

    The n vectors are clustered around roughly 3 * sqrt(n) centroids. Each vector is assigned to its
    ``probe_factor * log2(num_cells)`` nearest cells and compared only with their other members.
    Similar vectors almost always share a cell. With 25 factors, the default probe factor gives
    about 90% recall@10, even on unclustered data; higher dimensions need a larger value.
    """
    if count < 1:
        raise ValueError(f"a list must have room for at least 1 entry, not {count}")
    spark = df.sparkSession
    normalized = materialize(_normalize_vectors(repartition_small_input(df)))
    num_vectors = normalized.count()
    if not num_vectors:
        return create_inline_table(spark, [], tile_kernels.MATCHES)
    num_cells = 3 * math.isqrt(num_vectors)
    num_probes = max(1, math.ceil(probe_factor * math.log2(num_cells)))
    sample_key = expr(randomness.uniform(seed, "centre", "id"))
    # Add fallback candidates to every cell so that even outliers get `count` neighbours.
    fallbacks = normalized.orderBy(sample_key, "id").limit(count + 1).toArrow()
    initial_centroids, sample = (
        normalized.filter(
            (sample_key < per_cell * num_cells / num_vectors)
            | (normalized["id"] == fallbacks["id"][0].as_py())
        )
        for per_cell in (1, _SAMPLES_PER_CELL)
    )
    centroids = materialize(
        _compute_centroids(initial_centroids, sample, len(fallbacks["v"][0]))
    )

    assignments = materialize(
        tiles.Grid(normalized, centroids).with_nearest(num_probes)
    )
    members = _explode_cell_assignments(assignments).selectExpr("*", _EXCLUDE_SELF_EXPR)
    mean_cell_size = num_vectors * num_probes / num_cells
    block_rows = min(tiles.BLOCK_ROWS, math.ceil(_CELL_SKEW_FACTOR * mean_cell_size))
    skewed_cells = _count_blocks_per_cell(members, block_rows, "down").filter(
        "down > 1"
    )
    kernel = partial(tile_kernels.match_lists, count=count, spares=Block.of(fallbacks))
    search_args = (
        tiles.scoring_tasks(spark, num_vectors * num_probes * mean_cell_size),
        kernel,
        tile_kernels.LISTS,
    )
    if skewed_cells.isEmpty():
        return _merge_top_k(tiles.among_members(members, *search_args), count)

    candidates = _explode_cell_assignments(
        _limit_duplicate_vectors(assignments, count + 1)
    )
    tile_layout = materialize(
        skewed_cells.join(
            _count_blocks_per_cell(candidates, block_rows, "across"), "cell"
        )
    )
    unskewed_matches = tiles.among_members(
        members.join(tile_layout, "cell", "anti"), *search_args
    )
    skewed_inputs = (side.join(tile_layout, "cell") for side in (members, candidates))
    return _merge_top_k(
        unskewed_matches.union(tiles.within_cells(*skewed_inputs, *search_args)), count
    )


def _normalize_vectors(df: DataFrame) -> DataFrame:
    nonzero = df.filter("exists(v, x -> x * x > 0)")
    return nonzero.selectExpr("id", f"{vectors.divide('v', vectors.norm('v'))} AS v")


def _compute_centroids(
    initial_centroids: DataFrame, sample: DataFrame, dimension: int
) -> DataFrame:
    """Update each centroid to the normalized mean of the sampled vectors assigned to it.

    This single k-means iteration balances cell sizes and merges duplicate centroids.
    """
    means = (
        tiles.Grid(sample, initial_centroids)
        .with_nearest(1)
        .groupBy(expr("nearest[0] AS id"))
        .agg(expr(f"{vectors.mean('v', dimension)} AS v"))
    )
    norm = f"greatest({vectors.norm('v')}, 1e-300)"
    return means.selectExpr("id", f"{vectors.divide('v', norm)} AS v")


def _explode_cell_assignments(assignments: DataFrame) -> DataFrame:
    return assignments.selectExpr("id", "v", "explode(nearest) AS cell")


def _count_blocks_per_cell(
    members: DataFrame, block_rows: int, output_col: str
) -> DataFrame:
    return members.groupBy("cell").agg(
        expr(f"ceil(count(*) / {block_rows}) AS {output_col}")
    )


def _limit_duplicate_vectors(assignments: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` lowest ids per distinct vector; the rest always lose the tie-break."""
    ranked = assignments.selectExpr(
        "*", "row_number() OVER (PARTITION BY v ORDER BY id) AS copy"
    )
    return materialize(ranked.filter(f"copy <= {max_copies}"))


def _merge_top_k(tile_matches: DataFrame, count: int) -> DataFrame:
    """Merge per-tile match lists into the top ``count`` distinct matches for each query."""
    return (
        tile_matches.groupBy("query_id")
        .agg(expr("sort_array(flatten(collect_list(matches))) AS found"))
        .selectExpr("query_id", "found.id AS ids", "found.cost AS costs")
        .selectExpr(
            "*", f"posexplode(slice(array_distinct(ids), 1, {count})) AS (place, id)"
        )
        .selectExpr(
            "query_id",
            "place + 1 AS rank",
            "id AS candidate_id",
            "-element_at(costs, int(array_position(ids, id))) AS score",
        )
    )
