"""The ranking model: a factor vector per user, and a factor vector and bias per movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duelrank.params import DEFAULT
from duelrank.session import run_concurrently
from duelrank.sources.scratch import ScratchFolder
from duelrank.sources.tables import DataFolder, read_tables, table_path, write_table

BIAS_INDEX = -1
"""The ``factor_idx`` that identifies a movie's bias in long-format tables."""

MODEL_TABLES = ("user_factors", "movie_factors")

_ENTITY_SCHEMA = "id bigint, v array<double>, b double"


class Model:
    """Distributed user and movie factor tables, scored as ``dot(user.v, movie.v) + movie.b``.

    Attributes:
        users: One row per user, with columns ``user_id`` and ``v``.
        movies: One row per movie, with columns ``movie_id``, ``v`` and ``b``.
    """

    def __init__(
        self,
        users: DataFrame,
        movies: DataFrame,
        factors: int | None = None,
        sizes: tuple[int, int] | None = None,
    ) -> None:
        self.users = users
        self.movies = movies
        self._factors = factors
        self._sizes = sizes

    @classmethod
    def read(cls, spark: SparkSession, folder: DataFolder) -> Model:
        """Load a model from the ``user_factors`` and ``movie_factors`` tables in ``folder``."""
        return cls(*read_tables(spark, folder, *MODEL_TABLES))

    def write(self, folder: str) -> Model:
        """Save the model for :meth:`read`. ``folder`` must not be the model's own source folder."""
        users, movies = run_concurrently(
            self.spark,
            lambda: write_table(self.users, table_path(folder, "user_factors")),
            lambda: write_table(self.movies, table_path(folder, "movie_factors")),
        )
        return Model(users, movies, self._factors, self._sizes)

    @property
    def spark(self) -> SparkSession:
        return self.users.sparkSession

    @property
    def factors(self) -> int:
        """The number of latent factors, inferred from one row if not provided."""
        if self._factors is None:
            self._factors = vector_length(self.movies, self.users)
        return self._factors

    @property
    def sizes(self) -> tuple[int, int]:
        """The user and movie counts, computed once and cached if not provided."""
        if self._sizes is None:
            self._sizes = tuple(
                run_concurrently(self.spark, self.users.count, self.movies.count)
            )
        return self._sizes

    @property
    def user_ids(self) -> DataFrame:
        return self.users.select("user_id")

    @property
    def movie_ids(self) -> DataFrame:
        return self.movies.select("movie_id")

    def for_users(self, df: DataFrame) -> Model:
        """Return the model restricted to the users in ``df``."""
        return Model(self.users.join(df, "user_id", "semi"), self.movies, self._factors)

    def entities(self) -> DataFrame:
        """Union users and movies into one table: ``kind``, ``id``, ``v``, ``b`` (0 for users)."""
        users = self.users.selectExpr("'user' AS kind", "user_id AS id", "v", "0D AS b")
        return users.union(self.movies.selectExpr("'movie'", "movie_id", "v", "b"))

    @classmethod
    def from_entities(
        cls, entities: DataFrame, factors: int | None, folder: ScratchFolder
    ) -> Model:
        """Build a model from an :meth:`entities` table, materializing it in a scratch folder."""
        folder.write(entities, partition_by=["kind"])
        return cls(
            folder.read(_ENTITY_SCHEMA, "kind=user").selectExpr("id AS user_id", "v"),
            folder.read(_ENTITY_SCHEMA, "kind=movie").selectExpr(
                "id AS movie_id", "v", "b"
            ),
            factors,
        )

    def materialized(self) -> Model:
        """Return a copy of the model eagerly materialized to scratch storage."""
        return Model.from_entities(
            self.entities(), self._factors, ScratchFolder(self.spark)
        )

    def numbers(self) -> DataFrame:
        """Return one row per model parameter; see :func:`unpivot_entities`."""
        return unpivot_entities(self.entities())


def unpivot_entities(entities: DataFrame) -> DataFrame:
    """Unpivot model entities to long format: ``kind``, ``entity_id``, ``factor_idx``, ``value``."""
    return (
        entities.selectExpr(
            "kind", "id", "posexplode(concat(array(b), v)) AS (place, value)"
        )
        .filter("place > 0 OR kind = 'movie'")
        .selectExpr(
            "kind", "id AS entity_id", f"place + {BIAS_INDEX} AS factor_idx", "value"
        )
    )


def vector_length(*tables: DataFrame) -> int:
    """Return the length of ``v`` in the first non-empty table, or the default if all are empty."""
    for table in tables:
        if row := table.selectExpr("size(v)").first():
            return row[0]
    return DEFAULT.factors
