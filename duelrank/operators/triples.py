"""Data quality checks for queued triples: validity, sampling balance and model coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duelrank.functions.sql import double_literal, exprs
from duelrank.model import Model
from duelrank.operators.joins import Lookup, join_lookups
from duelrank.operators.numbering import running_totals
from duelrank.operators.ratings import pairs, get_pairs_for_ids, get_supported_movies
from duelrank.operators.sampling import NEGATIVE_PAIR, as_negative
from duelrank.session import run_concurrently
from duelrank.sources.schemas import TRIPLE_COLUMNS
from duelrank.sources.scratch import materialize


def drop_rated_negatives(triples: DataFrame, ratings: DataFrame) -> DataFrame:
    """Drop stored triples whose user has a rating row for the negative movie."""
    return join_lookups(
        triples, Lookup(as_negative(pairs(ratings)), NEGATIVE_PAIR, "anti")
    )


def validate_triples(
    triples: DataFrame, ratings: DataFrame, min_support: int = 1
) -> DataFrame:
    """Validate each triple against the current ratings and add a ``status`` column.

    The status is the first match among ``not_positive``, ``unknown_negative`` (not a supported
    movie), ``rated_negative`` and ``ok``.
    """
    supported_movies = materialize(get_supported_movies(ratings, min_support))
    positives = materialize(get_pairs_for_ids(ratings, movie_id=supported_movies))
    status_expr = """CASE
        WHEN liked IS NULL THEN 'not_positive'
        WHEN known IS NULL THEN 'unknown_negative'
        WHEN rated THEN 'rated_negative'
        ELSE 'ok'
    END"""
    return join_lookups(
        triples,
        _build_membership_lookup("liked", positives, ["user_id", "pos_movie_id"]),
        _build_membership_lookup("known", supported_movies, ["neg_movie_id"]),
        _build_membership_lookup("rated", positives, NEGATIVE_PAIR),
    ).selectExpr(*triples.columns, f"{status_expr} AS status")


def compute_sampling_balance(triples: DataFrame, positives: DataFrame) -> DataFrame:
    """Return each movie's expected share and observed count as a positive and as a negative.

    Shares are taken over all possible triples and have a closed form. Given m movies and E
    positives, a movie whose s raters have r positives in total is the positive in s * m - r
    triples and the negative in E - r.
    """
    positives = materialize(positives)
    user_activity = materialize(positives.groupBy("user_id").count())
    movie_stats = materialize(
        join_lookups(positives, Lookup(user_activity, "user_id"))
        .groupBy("movie_id")
        .agg(*exprs("count(*) AS raters", "sum(count) AS reach"))
    )
    totals = movie_stats.selectExpr(
        "count(*)", "sum(raters)", "sum(CAST(reach AS decimal(19)))"
    )
    movie_count, positive_count, rated_negative_count = (
        int(total or 0) for total in totals.first()
    )
    possible_count_expr = f"nullif({double_literal(positive_count * movie_count - rated_negative_count)}, 0D)"
    unpivot_expr = (
        "stack(2, pos_movie_id, true, neg_movie_id, false) AS (movie_id, is_pos)"
    )
    observed_counts = (
        triples.selectExpr(unpivot_expr)
        .groupBy("movie_id")
        .agg(
            *exprs("count_if(is_pos) AS pos_count", "count_if(NOT is_pos) AS neg_count")
        )
    )
    return movie_stats.join(observed_counts, "movie_id", "left").selectExpr(
        "movie_id",
        f"(raters * {double_literal(movie_count)} - reach) / {possible_count_expr} AS expected_pos_share",
        f"({positive_count} - reach) / {possible_count_expr} AS expected_neg_share",
        "coalesce(pos_count, 0) AS pos_count",
        "coalesce(neg_count, 0) AS neg_count",
    )


def compute_batch_coverage(triples: DataFrame, model: Model) -> DataFrame:
    """Compute per-batch and cumulative model coverage for each ``batch_no``.

    Returns counts of the batch's ``triples``, those ``usable`` with the model, and their distinct
    ``users`` and ``movies``. ``untouched_users`` and ``untouched_movies`` count the model entities
    not trained by this or any earlier batch.
    """
    occurrences = materialize(_count_entity_occurrences(triples, model))
    user_count_expr = "count_if(kind = 'user')"
    movie_count_expr = "count_if(kind = 'movie')"
    batch_counts = occurrences.groupBy("batch_no").agg(
        *exprs(
            "sum(triples) FILTER (WHERE kind = 'batch') AS triples",
            "sum(usable) FILTER (WHERE kind = 'batch') AS usable",
            f"{user_count_expr} AS users",
            f"{movie_count_expr} AS movies",
        )
    )
    first_seen_counts = (
        occurrences.groupBy("kind", "id")
        .agg(expr("min(batch_no) AS batch_no"))
        .groupBy("batch_no")
        .agg(
            *exprs(
                f"{user_count_expr} AS touched_users",
                f"{movie_count_expr} AS touched_movies",
            )
        )
    )
    batches = batch_counts.join(first_seen_counts, "batch_no", "left").fillna(0)
    cumulative_counts, (user_count, movie_count) = run_concurrently(
        model.spark,
        lambda: running_totals(
            batches, "batch_no", ["touched_users", "touched_movies"]
        ),
        lambda: model.sizes,
    )
    return cumulative_counts.selectExpr(
        *batch_counts.columns,
        f"{user_count} - touched_users AS untouched_users",
        f"{movie_count} - touched_movies AS untouched_movies",
    )


def _count_entity_occurrences(triples: DataFrame, model: Model) -> DataFrame:
    """Count each entity's occurrences per batch; rows of kind ``batch`` hold the triple counts."""
    unpivot_expr = """stack(4,
        'batch', 0L, 'user', user_id, 'movie', pos_movie_id, 'movie', neg_movie_id
    ) AS (kind, id)"""
    return (
        join_lookups(
            triples.selectExpr("batch_no", *TRIPLE_COLUMNS),
            _build_membership_lookup("has_user", model.user_ids, ["user_id"]),
            _build_membership_lookup("has_pos", model.movie_ids, ["pos_movie_id"]),
            _build_membership_lookup("has_neg", model.movie_ids, ["neg_movie_id"]),
        )
        .selectExpr(
            "batch_no", "has_user AND has_pos AND has_neg AS usable", unpivot_expr
        )
        .filter("usable OR kind = 'batch'")
        .groupBy("batch_no", "kind", "id")
        .agg(*exprs("count(*) AS triples", "count_if(usable) AS usable"))
    )


def _build_membership_lookup(
    flag_col: str, keys: DataFrame, join_cols: list[str]
) -> Lookup:
    """Build a lookup that adds ``flag_col``: true if ``join_cols`` match ``keys``, else null."""
    return Lookup(
        keys.toDF(*join_cols).selectExpr("*", f"true AS {flag_col}"), join_cols, "left"
    )
