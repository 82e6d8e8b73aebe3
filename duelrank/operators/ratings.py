"""Derive current ratings and positives from rating events.

A *pair* is a user-movie combination with at least one rating row. A movie's *support* is its number
of pairs. The *positives* are the pairs whose movie's support exceeds a threshold.

Every grouping here uses partial (map-side) aggregation before the shuffle, so neither a hot movie
nor a heavily duplicated row overloads a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duelrank.functions.sql import exprs
from duelrank.operators.joins import Lookup, join_lookups
from duelrank.sources.schemas import PAIR_COLUMNS
from duelrank.sources.scratch import materialize

HAS_IDS = "user_id IS NOT NULL AND movie_id IS NOT NULL"

LATEST_RATING_EXPR = "max((rating_timestamp, rating))"
"""Aggregate for the latest rating; ties go to the highest. Null sorts lowest and NaN highest."""


def union_all(*tables: DataFrame) -> DataFrame:
    """Union one or more tables by column name, keeping duplicates."""
    if not tables:
        raise ValueError("at least one table is needed")
    return reduce(DataFrame.unionByName, tables)


def select_valid_pairs(*ratings: DataFrame) -> DataFrame:
    """Select ``user_id`` and ``movie_id`` where both are non-null, keeping duplicates."""
    id_exprs = [f"bigint({name}) AS {name}" for name in PAIR_COLUMNS]
    return union_all(*(table.selectExpr(*id_exprs) for table in ratings)).filter(
        HAS_IDS
    )


def pairs(*ratings: DataFrame) -> DataFrame:
    """Return the distinct pairs across one or more rating tables."""
    return select_valid_pairs(*ratings).distinct()


def filter_by_ids(df: DataFrame, **ids: DataFrame) -> DataFrame:
    """Semi-join ``df`` to each id table on the column named by its keyword, e.g. ``movie_id``."""
    lookups = (Lookup(table.selectExpr(key), key, "semi") for key, table in ids.items())
    return join_lookups(df, *lookups).selectExpr(*df.columns)


def get_pairs_for_ids(ratings: DataFrame, **ids: DataFrame) -> DataFrame:
    """Return the distinct pairs that match the given id tables; see :func:`filter_by_ids`."""
    return filter_by_ids(select_valid_pairs(ratings), **ids).distinct()


def flag_new_pairs(old_ratings: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Return the distinct pairs across both tables; ``is_new`` flags those not in ``old_ratings``."""
    combined = (
        select_valid_pairs(old_ratings)
        .selectExpr("*", "false AS is_new")
        .union(select_valid_pairs(new_ratings).selectExpr("*", "true"))
    )
    return combined.groupBy(*PAIR_COLUMNS).agg(expr("every(is_new) AS is_new"))


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return each pair's latest ``rating`` and ``rating_timestamp``, and its ``row_count``."""
    return (
        ratings.filter(HAS_IDS)
        .groupBy(*PAIR_COLUMNS)
        .agg(*exprs(f"{LATEST_RATING_EXPR} AS newest", "count(*) AS row_count"))
        .selectExpr(
            *PAIR_COLUMNS, "newest.rating", "newest.rating_timestamp", "row_count"
        )
    )


def current(ratings: DataFrame) -> DataFrame:
    """Return each pair's latest ``rating`` and ``rating_timestamp``."""
    return get_latest_ratings(ratings).drop("row_count")


def compute_mean_ratings(ratings: DataFrame) -> DataFrame:
    """Return each pair's distinct ``events`` count, ``mean_rating`` and ``last_rated`` timestamp.

    NaN and infinite ratings count as events but are excluded from the mean.
    """
    events = (
        ratings.filter(HAS_IDS)
        .selectExpr(*PAIR_COLUMNS, "rating", "rating_timestamp")
        .distinct()
    )
    return events.groupBy(*PAIR_COLUMNS).agg(
        *exprs(
            "count(*) AS events",
            "avg(rating) FILTER (WHERE abs(rating) < double('inf')) AS mean_rating",
            "max(rating_timestamp) AS last_rated",
        )
    )


def compute_support(ratings: DataFrame) -> DataFrame:
    """Return each movie's ``row_count`` and ``support``."""
    return (
        select_valid_pairs(ratings)
        .groupBy(*PAIR_COLUMNS)
        .count()
        .groupBy("movie_id")
        .agg(*exprs("sum(count) AS row_count", "count(*) AS support"))
    )


def get_supported_movies(ratings: DataFrame, min_support: int = 1) -> DataFrame:
    """Return the ``movie_id`` of each movie with strictly more than ``min_support`` raters."""
    if min_support > 1:
        return get_movies_above_row_count(pairs(ratings), min_support)
    # Comparing the min and max user ids detects a second rater without shuffling the pairs.
    return (
        select_valid_pairs(ratings)
        .groupBy("movie_id")
        .agg(expr("IF(min(user_id) < max(user_id), 2, 1) AS least_support"))
        .filter(f"least_support > {min_support}")
        .select("movie_id")
    )


def get_supported_ids(
    ratings: DataFrame, min_support: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct user ids and movie ids of the positives, without building that table."""
    movies = materialize(get_supported_movies(ratings, min_support))
    return (
        filter_by_ids(select_valid_pairs(ratings), movie_id=movies)
        .select("user_id")
        .distinct(),
        movies,
    )


def get_movies_above_row_count(df: DataFrame, count: int) -> DataFrame:
    """Return the ``movie_id`` of each movie with strictly more than ``count`` rows."""
    return df.groupBy("movie_id").count().filter(f"count > {count}").select("movie_id")


def get_supported_rows(ratings: DataFrame, min_support: int = 1) -> DataFrame:
    """Return the pairs whose movie has more than ``min_support`` raters, keeping duplicates."""
    return filter_by_ids(
        select_valid_pairs(ratings),
        movie_id=materialize(get_supported_movies(ratings, min_support)),
    )


def positives(ratings: DataFrame, min_support: int = 1) -> DataFrame:
    """Return the distinct pairs whose movie has strictly more than ``min_support`` raters."""
    return get_supported_rows(ratings, min_support).distinct()


def collect_movie_sets(df: DataFrame) -> DataFrame:
    """Return each user's distinct ``movie_ids`` in ascending order, and their ``movie_count``.

    Array length is bounded by the catalogue size. This is for consumers that need arrays; the
    samplers validate negatives by joining on the pair instead.
    """
    movie_sets = df.groupBy("user_id").agg(
        expr("sort_array(collect_set(movie_id)) AS movie_ids")
    )
    return movie_sets.selectExpr("*", "bigint(size(movie_ids)) AS movie_count")
