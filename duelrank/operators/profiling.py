"""Profile a rating history: data quality, cardinality and the effect of support thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelrank.functions.sql import exprs, format_month, truncate_to_month
from duelrank.operators.joins import Lookup, join_lookups
from duelrank.operators.ratings import (
    HAS_IDS,
    LATEST_RATING_EXPR,
    select_valid_pairs,
    compute_support,
)
from duelrank.sources.schemas import PAIR_COLUMNS, RATING_COLUMNS
from duelrank.sources.scratch import materialize

# HyperLogLog sketches with 2**bits registers; the standard error is 1.04 / sqrt(2**bits).
_PERIOD_SKETCH_BITS = 14
_MOVIE_SKETCH_BITS = 12


def audit(ratings: DataFrame, min_support: int = 1) -> DataFrame:
    """Return a ``row_count`` for each of nine data quality checks, computed in a single scan.

    ``null_id``, ``superseded``, ``low_support`` and ``kept`` classify rows by their outcome in data
    preparation, and sum to ``all``. ``null_rating``, ``null_timestamp`` and ``repeated_row`` count
    nulls and duplicates. ``tied_newest`` counts pairs with conflicting ratings at their latest
    timestamp.
    """
    age = "TIMESTAMP_NTZ'1970-01-01' - rating_timestamp"
    is_complete = "rating_timestamp IS NOT NULL AND rating IS NOT NULL"
    by_pair = (
        ratings.groupBy(*RATING_COLUMNS)
        .count()
        .groupBy(*PAIR_COLUMNS)
        .agg(
            *exprs(
                "sum(count) AS total",
                "sum(IF(rating IS NULL, count, 0)) AS null_rating",
                "sum(IF(rating_timestamp IS NULL, count, 0)) AS null_timestamp",
                "sum(count - 1) AS repeated_row",
                f"{LATEST_RATING_EXPR}.rating AS highest_newest",
                f"min(IF({is_complete}, ({age} AS age, rating), NULL)).rating AS lowest_newest",
            )
        )
    )
    by_movie = by_pair.groupBy("movie_id").agg(
        *exprs(
            "sum(total) AS total",
            f"sum(IF({HAS_IDS}, 0, total)) AS null_id",
            "sum(null_rating) AS null_rating",
            "sum(null_timestamp) AS null_timestamp",
            "sum(repeated_row) AS repeated_row",
            f"count_if({HAS_IDS}) AS support",
            f"count_if({HAS_IDS} AND lowest_newest < highest_newest) AS tied_newest",
        )
    )
    checks = {
        "all": "total",
        "null_id": "null_id",
        "null_rating": "null_rating",
        "null_timestamp": "null_timestamp",
        "repeated_row": "repeated_row",
        "superseded": "total - null_id - support",
        "low_support": f"IF(support > {min_support}, 0, support)",
        "kept": f"IF(support > {min_support}, support, 0)",
        "tied_newest": "tied_newest",
    }
    map_entries = ", ".join(
        f"'{name}', coalesce(sum({expr}), 0)" for name, expr in checks.items()
    )
    return by_movie.selectExpr(f"map({map_entries}) AS counts").selectExpr(
        "explode(counts) AS (check_name, row_count)"
    )


def threshold_sweep(ratings: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count the ``movies``, ``users`` and ``positives`` retained at each support threshold.

    The threshold is reported as ``min_rating``. A user is retained whenever their highest-support
    movie is, so the maximum support per user is enough to evaluate every threshold.
    """
    movies = materialize(compute_support(ratings).select("movie_id", "support"))
    users = (
        join_lookups(select_valid_pairs(ratings), Lookup(movies, "movie_id"))
        .groupBy("user_id")
        .agg(F.expr("max(support) AS support"))
        .selectExpr("false AS is_movie", "support")
    )
    entities = users.union(movies.selectExpr("true", "support"))
    threshold_exprs = (f"""(
            {int(threshold)} AS min_rating,
            count_if(is_movie AND support > {threshold}) AS movies,
            count_if(NOT is_movie AND support > {threshold}) AS users,
            coalesce(sum(IF(is_movie AND support > {threshold}, support, 0)), 0) AS positives
        )""" for threshold in thresholds)
    return entities.selectExpr(
        f"array({', '.join(threshold_exprs)}) AS sweep"
    ).selectExpr("inline(sweep)")


def monthly_counts(history: DataFrame) -> DataFrame:
    """Return the exact ``row_count`` and distinct ``users`` and ``movies`` counts per ``month``."""
    return history.groupBy("month").agg(
        *exprs(
            "count(*) AS row_count",
            "count(DISTINCT user_id) AS users",
            "count(DISTINCT movie_id) AS movies",
        )
    )


def estimate_counts(ratings: DataFrame) -> DataFrame:
    """Estimate distinct ``users``, ``movies`` and ``pairs`` per month and overall (``all``).

    Only sketches are shuffled, and the overall row merges the monthly sketches. The standard error
    is 0.8%; ``row_count`` is exact.
    """
    key_exprs = {
        "users": "user_id",
        "movies": "movie_id",
        "pairs": "xxhash64(user_id, movie_id)",
    }
    sketches = (
        f"hll_sketch_agg({key}, {_PERIOD_SKETCH_BITS}) AS {name}"
        for name, key in key_exprs.items()
    )
    monthly = (
        ratings.filter(HAS_IDS)
        .groupBy(F.expr(f"{truncate_to_month('rating_timestamp')} AS month"))
        .agg(*exprs("count(*) AS row_count", *sketches))
        .selectExpr(f"{format_month('month')} AS period", "row_count", *key_exprs)
    )
    overall = monthly.selectExpr(
        "'all'",
        "coalesce(sum(row_count), 0)",
        *(f"hll_union_agg({name})" for name in key_exprs),
    )
    return monthly.union(overall).selectExpr(
        "period",
        "row_count",
        *(f"{_hll_estimate(name)} AS {name}" for name in key_exprs),
    )


def estimate_support(ratings: DataFrame) -> DataFrame:
    """Return each movie's exact ``row_count`` and estimated ``support`` (1.6% standard error)."""
    sketch = f"hll_sketch_agg(user_id, {_MOVIE_SKETCH_BITS})"
    return (
        select_valid_pairs(ratings)
        .groupBy("movie_id")
        .agg(*exprs("count(*) AS row_count", f"{sketch} AS raters"))
        .selectExpr(
            "movie_id",
            "row_count",
            f"least({_hll_estimate('raters')}, row_count) AS support",
        )
    )


def _hll_estimate(sketch: str) -> str:
    # An unmerged sketch's estimate depends on insertion order. Union it with itself so that the
    # estimate depends only on the set of values.
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"
