"""Jobs that incrementally update stored tables from ``new_ratings``.

If a table does not exist in ``output_dir`` yet, it is first initialized from ``ratings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duelrank.operators.increments import (
    CurrentRatings,
    IdMappings,
    StoredPositives,
    compute_support_changes,
)
from duelrank.operators.ratings import select_valid_pairs, get_supported_ids
from duelrank.sources.schemas import PAIR_COLUMNS
from duelrank.sources.scratch import resolve_output_dir
from duelrank.sources.tables import DataFolder, read_tables


def merge_new_ratings(
    spark: SparkSession, data_dir: DataFolder, output_dir: str | None = None
) -> DataFrame:
    """Upsert new ratings into the current table; late or replayed rows never overwrite newer ones.

    Returns the merged table, with each row's change type in ``change``.
    """
    history, new_ratings = read_tables(spark, data_dir, "ratings", "new_ratings")
    table = CurrentRatings(
        spark, resolve_output_dir(spark, output_dir, "merge_new_ratings")
    )
    table.seed(history)
    existing = table.read()
    changed = table.upsert(new_ratings)
    unchanged = existing.join(changed, PAIR_COLUMNS, "anti").selectExpr(
        "*", "'unchanged' AS change"
    )
    return unchanged.unionByName(changed)


def merge_movie_support(
    spark: SparkSession, data_dir: DataFolder, min_support: int = 1
) -> DataFrame:
    """Add new raters to the support counts and flag the movies that now exceed the threshold."""
    return compute_support_changes(
        *read_tables(spark, data_dir, "ratings", "new_ratings"), min_support
    )


def refresh_positives(
    spark: SparkSession,
    data_dir: DataFolder,
    output_dir: str | None = None,
    min_support: int = 1,
) -> DataFrame:
    """Append new positives to the training set and backfill pairs of newly supported movies.

    Returns only this increment's rows. Idempotent: a rerun returns them again and appends nothing.
    """
    history, new_ratings = read_tables(spark, data_dir, "ratings", "new_ratings")
    output_path = resolve_output_dir(spark, output_dir, "refresh_positives")
    table = StoredPositives(spark, output_path, min_support)
    table.seed(history)
    return table.refresh(history, new_ratings)


def extend_id_mappings(
    spark: SparkSession,
    data_dir: DataFolder,
    output_dir: str | None = None,
    min_support: int = 1,
) -> DataFrame:
    """Assign dense ids to new users and movies without changing existing ones.

    Returns both mappings; ``is_new`` flags entities that have no positive in ``ratings`` alone.
    """
    history, new_ratings = read_tables(spark, data_dir, "ratings", "new_ratings")
    mappings = IdMappings(
        spark, resolve_output_dir(spark, output_dir, "extend_id_mappings")
    )
    mappings.seed(history, min_support)
    mappings.extend(select_valid_pairs(history, new_ratings), min_support)
    users, movies = get_supported_ids(history, min_support)
    existing = users.selectExpr(
        "'user' AS kind", "user_id AS entity_id", "true AS is_old"
    ).union(movies.selectExpr("'movie'", "movie_id", "true"))
    flagged = mappings.read().join(existing, ["kind", "entity_id"], "left")
    return flagged.selectExpr(
        "kind", "entity_id", "dense_id", "is_old IS NULL AS is_new"
    )
