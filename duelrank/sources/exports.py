"""Model export format: user factors, movie factors and movie biases as long-form tables.

An export directory contains three tables:

* ``user_factors`` and ``movie_factors``: ``factor_idx``, ``id``, ``value``
* ``movie_biases``: ``movie_id`` as a string, ``value``

The model is fully materialized before the directory is modified, so a failed computation leaves
the previous export intact. While the tables are being written, ``status.json`` marks the export
as incomplete, so readers never combine user and movie factors from different models.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duelrank.errors import SavedStateError
from duelrank.functions import vectors
from duelrank.model import BIAS_INDEX, Model
from duelrank.session import run_concurrently
from duelrank.sources.files import read_json, write_json
from duelrank.sources.scratch import scratch_scope
from duelrank.sources.tables import write_table

SCHEMAS = {
    "user_factors": "factor_idx int, id bigint, value double",
    "movie_factors": "factor_idx int, id bigint, value double",
    "movie_biases": "movie_id string, value double",
}


@dataclass(frozen=True)
class Export:
    """The three tables in an export directory."""

    user_factors: DataFrame
    movie_factors: DataFrame
    movie_biases: DataFrame

    @classmethod
    def write(cls, model: Model, folder: str) -> Export:
        """Export a model to ``folder``, overwriting any previous export, and read it back."""
        spark = model.spark
        with scratch_scope(spark):
            snapshot = model.materialized()
            tables = {
                "user_factors": _to_long_form(snapshot.users, "user_id"),
                "movie_factors": _to_long_form(snapshot.movies, "movie_id"),
                "movie_biases": snapshot.movies.selectExpr(
                    "string(movie_id) movie_id", "b AS value"
                ),
            }
            write_actions = (
                partial(write_table, tables[name], f"{folder}/{name}")
                for name in tables
            )
            write_json(spark, f"{folder}/status.json", {"complete": False})
            written_tables = run_concurrently(spark, *write_actions)
            write_json(spark, f"{folder}/status.json", {"complete": True})
        return cls(*written_tables)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Export:
        """Read the export in ``folder``.

        Raises:
            SavedStateError: If a write is in progress or was interrupted.
        """
        if not read_json(spark, f"{folder}/status.json")["complete"]:
            raise SavedStateError(f"the export in {folder} is not complete")
        tables = (
            spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}")
            for name in SCHEMAS
        )
        return cls(*tables)

    def numbers(self) -> DataFrame:
        """Union all three tables using the schema of :meth:`Model.numbers`."""
        factor_columns = "id AS entity_id", "factor_idx", "value"
        users = self.user_factors.selectExpr("'user' AS kind", *factor_columns)
        movies = self.movie_factors.selectExpr("'movie'", *factor_columns)
        bias_columns = "'movie'", "bigint(movie_id)", str(BIAS_INDEX), "value"
        return users.union(movies).union(self.movie_biases.selectExpr(*bias_columns))

    def model(self) -> Model:
        """Rebuild the model for serving or training by collecting the factors into vectors."""
        all_factors = self.user_factors.union(self.movie_factors)
        num_factors = all_factors.selectExpr(
            "coalesce(max(factor_idx), 0) + 1"
        ).first()[0]
        vector_expr = expr(
            f"{vectors.collect_vector('factor_idx', 'value', num_factors)} AS v"
        )
        users = self.user_factors.groupBy(expr("id AS user_id")).agg(vector_expr)
        movies = self.movie_factors.groupBy(expr("id AS movie_id")).agg(vector_expr)
        biases = self.movie_biases.selectExpr(
            "bigint(movie_id) AS movie_id", "value AS b"
        )
        return Model(users, movies.join(biases, "movie_id"), num_factors)


def _to_long_form(vectors_df: DataFrame, key: str) -> DataFrame:
    exploded_df = vectors_df.selectExpr(key, "posexplode(v) AS (factor_idx, value)")
    return exploded_df.selectExpr("factor_idx", f"{key} AS id", "value")
