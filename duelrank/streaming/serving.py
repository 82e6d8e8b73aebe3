"""Serving consumers that refresh top-N recommendations and track daily model metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duelrank.functions.sql import exprs
from duelrank.model import Model
from duelrank.operators import recommend
from duelrank.operators.ratings import HAS_IDS, pairs, select_valid_pairs
from duelrank.sources.journal import Change, Table
from duelrank.sources.schemas import PAIR_COLUMNS
from duelrank.sources.scratch import materialize
from duelrank.streaming.consumer import (
    SEEN_PAIRS_TABLE,
    Consumer,
    HistoryConsumer,
    deduplicate_stream,
)

_DAILY_COUNT_COLUMNS = ("events", "unknown_user", "unknown_movie", "scored")
_DAILY_METRICS_SCHEMA = f"event_day date, {', '.join(f'{name} bigint' for name in _DAILY_COUNT_COLUMNS)}, score_sum double"


def _get_latest_recommendations(entries: DataFrame) -> DataFrame:
    is_latest = "version = max(version) OVER (PARTITION BY user_id) AS is_latest"
    return entries.selectExpr("*", is_latest).filter("is_latest").drop("is_latest")


def _aggregate_by_day(rows: DataFrame) -> DataFrame:
    sum_exprs = (
        f"sum({name}) AS {name}" for name in (*_DAILY_COUNT_COLUMNS, "score_sum")
    )
    return rows.groupBy("event_day").agg(*exprs(*sum_exprs))


class RecommendationRefresher(HistoryConsumer):
    """Replaces the stored top-N recommendations of each user with a new rating.

    Every refresh also writes a sentinel row with rank 0, so the previous list is superseded even
    if the user has no unrated movies left.
    """

    TABLES = {
        "lists": Table(
            "user_id bigint, rank int, movie_id bigint, score double, version int",
            _get_latest_recommendations,
        ),
        "seen": SEEN_PAIRS_TABLE,
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: Model,
        history: DataFrame,
        length: int = recommend.LIST_LENGTH,
    ) -> None:
        super().__init__(spark, path, history)
        self._model, self._length = model, length

    def absorb(self, batch_df: DataFrame) -> Change:
        new_pairs_df = materialize(pairs(batch_df), self.spark)
        users_df = new_pairs_df.select("user_id").distinct()
        batch_model = Model(
            materialize(self._model.for_users(users_df).users), self._model.movies
        )
        seen_df = select_valid_pairs(self.seen_by(users_df), new_pairs_df)
        recommendations_df = recommend.top_movies(
            batch_model, seen_df, self._length
        ).unionByName(
            batch_model.users.selectExpr("user_id", "0 AS rank"),
            allowMissingColumns=True,
        )
        versioned_df = recommendations_df.selectExpr(
            "*", f"{self.journal.commits + 1} AS version"
        )
        return Change(append={"lists": versioned_df, **self.newly_seen(new_pairs_df)})

    def lists(self) -> DataFrame:
        """Return the current recommendations: ``user_id``, ``rank``, ``movie_id``, ``score``."""
        return self.journal.read("lists").filter("rank > 0").drop("version")


class ModelMonitor(Consumer):
    """Tracks the model's daily coverage and mean score over distinct rating events."""

    TABLES = {"days": Table(_DAILY_METRICS_SCHEMA, _aggregate_by_day)}

    def __init__(self, spark: SparkSession, path: str, model: Model) -> None:
        super().__init__(spark, path)
        self._model = model

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(f"{HAS_IDS} AND rating_timestamp IS NOT NULL")
        return deduplicate_stream(
            valid_df.selectExpr(*PAIR_COLUMNS, "rating_timestamp")
        )

    def absorb(self, batch_df: DataFrame) -> Change:
        events_df = recommend.score(
            materialize(batch_df, self.spark), self._model
        ).selectExpr(
            "date(rating_timestamp) AS event_day",
            "1 AS events",
            "int(NOT knows_user) AS unknown_user",
            "int(NOT knows_movie) AS unknown_movie",
            "int(knows_user AND knows_movie) AS scored",
            "score AS score_sum",
        )
        return Change(append={"days": _aggregate_by_day(events_df)})

    def days(self) -> DataFrame:
        """Return total, unknown and scored event counts and ``mean_score`` per ``event_day``."""
        return self.journal.read("days").selectExpr(
            "event_day",
            *_DAILY_COUNT_COLUMNS,
            "try_divide(score_sum, scored) AS mean_score",
        )
