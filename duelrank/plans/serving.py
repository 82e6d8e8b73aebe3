"""Serving jobs for the saved model: scoring, top-N recommendations and nearest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duelrank.model import Model
from duelrank.operators import recommend, similarity
from duelrank.operators.factors import mean_rater_vectors
from duelrank.operators.ratings import pairs, select_valid_pairs
from duelrank.operators.recommend import LIST_LENGTH
from duelrank.params import DEFAULT
from duelrank.sources.scratch import materialize, resolve_output_dir
from duelrank.sources.tables import DataFolder, read_table, read_tables, write_table


def score_pairs(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Score the distinct pairs in ``new_ratings``, flagging unknown users and movies."""
    new_pairs = pairs(read_table(spark, data_dir, "new_ratings"))
    status_expr = """CASE
        WHEN knows_user AND knows_movie THEN 'scored'
        WHEN knows_movie THEN 'unknown_user'
        WHEN knows_user THEN 'unknown_movie'
        ELSE 'unknown_both'
    END"""
    scored_pairs = recommend.score(new_pairs, Model.read(spark, data_dir))
    return scored_pairs.selectExpr(
        "user_id", "movie_id", "score", f"{status_expr} AS status"
    )


def recommend_top_movies(
    spark: SparkSession,
    data_dir: DataFolder,
    output_dir: str | None = None,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend each user's highest-scoring unrated movies, overwriting the ``lists`` table."""
    output_path = resolve_output_dir(spark, output_dir, "recommend_top_movies")
    recommendations = recommend.top_movies(
        *_read_model_and_ratings(spark, data_dir), length
    )
    return write_table(recommendations, f"{output_path}/lists")


def approx_recommend_top_movies(
    spark: SparkSession,
    data_dir: DataFolder,
    length: int = LIST_LENGTH,
    miss_rate: float = 0.03,
    seed: int = DEFAULT.seed,
) -> DataFrame:
    """Approximate each user's top unrated movies by scoring only a candidate set."""
    model, ratings = _read_model_and_ratings(spark, data_dir)
    return recommend.nearly_top_movies(model, ratings, length, miss_rate, seed)


def explain_recommendations(
    spark: SparkSession, data_dir: DataFolder, length: int = LIST_LENGTH
) -> DataFrame:
    """Explain each recommendation with the most similar movie that the user has rated."""
    model, ratings = _read_model_and_ratings(spark, data_dir)
    recommendations = materialize(recommend.top_movies(model, ratings, length))
    return recommend.with_reasons(recommendations, model, ratings)


def recommend_cold_start(
    spark: SparkSession, data_dir: DataFolder, length: int = LIST_LENGTH
) -> DataFrame:
    """Recommend by movie bias alone for users in ``new_ratings`` who are not in the model."""
    history, new_ratings = read_tables(spark, data_dir, "ratings", "new_ratings")
    model = Model.read(spark, data_dir)
    active_users = (
        new_ratings.filter("user_id IS NOT NULL").select("user_id").distinct()
    )
    cold_start_users = materialize(active_users.join(model.user_ids, "user_id", "anti"))
    return recommend.top_by_bias(
        cold_start_users, model, select_valid_pairs(history, new_ratings), length
    )


def movie_audience(
    spark: SparkSession, data_dir: DataFolder, length: int = 20
) -> DataFrame:
    """For each movie, return the highest-scoring users who have not rated it."""
    return recommend.top_users(*_read_model_and_ratings(spark, data_dir), length)


def similar_movies(
    spark: SparkSession, data_dir: DataFolder, length: int = LIST_LENGTH
) -> DataFrame:
    """Find each movie's nearest neighbours by cosine similarity of their factor vectors."""
    movies = read_table(spark, data_dir, "movie_factors").selectExpr(
        "movie_id AS id", "v"
    )
    return similarity.find_exact_neighbours(movies, length).toDF(
        "movie_id", "rank", "similar_movie_id", "cosine"
    )


def approx_similar_users(
    spark: SparkSession,
    data_dir: DataFolder,
    length: int = LIST_LENGTH,
    effort: float = similarity.DEFAULT_PROBE_FACTOR,
) -> DataFrame:
    """Find each user's approximate nearest neighbours without comparing all pairs."""
    users = read_table(spark, data_dir, "user_factors").selectExpr("user_id AS id", "v")
    neighbours = similarity.find_approximate_neighbours(users, length, effort)
    return neighbours.toDF("user_id", "rank", "similar_user_id", "cosine")


def new_movie_vectors(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Estimate a vector for each rated movie not in the model by averaging its raters' vectors."""
    ratings = select_valid_pairs(
        *read_tables(spark, data_dir, "ratings", "new_ratings")
    )
    return (
        mean_rater_vectors(ratings, Model.read(spark, data_dir))
        .selectExpr("movie_id", "raters", "posexplode(v) AS (factor_idx, value)")
        .selectExpr("movie_id", "factor_idx", "raters", "value")
    )


def _read_model_and_ratings(
    spark: SparkSession, data_dir: DataFolder
) -> tuple[Model, DataFrame]:
    return Model.read(spark, data_dir), read_table(spark, data_dir, "ratings")
