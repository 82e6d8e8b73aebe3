"""Consumers that ingest rating dumps and events into the input tables for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duelrank.functions.sql import exprs
from duelrank.operators.increments import CurrentRatings
from duelrank.operators.joins import Lookup, join_lookups
from duelrank.operators.ratings import (
    current,
    get_movies_above_row_count,
    select_valid_pairs,
)
from duelrank.operators.sizing import repartition_small_input
from duelrank.sources.journal import Change, Table
from duelrank.sources.lines import parse_lines
from duelrank.sources.schemas import (
    PAIRS_SCHEMA,
    RATING_COLUMNS,
    RATINGS_SCHEMA,
    TABLES,
)
from duelrank.sources.scratch import materialize
from duelrank.streaming.consumer import Consumer, deduplicate_stream


def _aggregate_by_file(counts: DataFrame) -> DataFrame:
    sum_exprs = ("sum(loaded) AS loaded", "sum(rejected) AS rejected")
    return counts.groupBy("file_name").agg(
        *exprs(*sum_exprs, "max(newest_rating) AS newest_rating")
    )


class LineIngest(Consumer):
    """Parses dump lines into ``ratings``, routes invalid ones to ``quarantine`` and counts both."""

    TABLES = {
        "ratings": Table(RATINGS_SCHEMA),
        "quarantine": Table(TABLES["rating_lines"]),
        "report": Table(
            "file_name string, loaded bigint, rejected bigint, newest_rating timestamp_ntz",
            _aggregate_by_file,
        ),
    }

    def absorb(self, batch_df: DataFrame) -> Change:
        projection = ("* EXCEPT (line)", "IF(accepted, NULL, line) AS line")
        parsed_df = materialize(
            parse_lines(repartition_small_input(batch_df)).selectExpr(*projection),
            self.spark,
        )
        counts_df = parsed_df.selectExpr(
            "file_name",
            "int(accepted) AS loaded",
            "int(NOT accepted) AS rejected",
            "rating_timestamp AS newest_rating",
        )
        return Change(
            append={
                "ratings": parsed_df.filter("accepted").selectExpr(*RATING_COLUMNS),
                "quarantine": parsed_df.filter("NOT accepted").select(
                    "line_id", "file_name", "line"
                ),
                "report": _aggregate_by_file(counts_df),
            }
        )

    def report(self) -> DataFrame:
        """Return the ``loaded`` and ``rejected`` line counts and ``newest_rating`` per file."""
        return self.journal.read("report")


class RatingUpserts(Consumer):
    """Upserts rating events into the table that :class:`CurrentRatings` maintains at the same path.

    Each micro-batch appends only its own latest rows and never reads the table. Conflicts within a
    pair are resolved by timestamp and rating on read or compaction, so late-arriving rows are safe.
    """

    TABLES = CurrentRatings.TABLES

    def absorb(self, batch_df: DataFrame) -> Change:
        return Change(append={"current": current(batch_df)})

    def current(self) -> DataFrame:
        """Return the latest ``rating`` and ``rating_timestamp`` for each user-movie pair."""
        return self.journal.read("current")


class PositiveFeed(Consumer):
    """Appends each pair to ``positives`` once, as soon as its movie exceeds ``min_support`` raters.

    Pending pairs are buffered in ``held``, which has at most ``min_support`` rows per movie.
    """

    TABLES = {
        "positives": Table(PAIRS_SCHEMA),
        "held": Table(PAIRS_SCHEMA),
        "movies": Table("movie_id bigint"),
    }

    def __init__(self, spark: SparkSession, path: str, min_support: int = 1) -> None:
        super().__init__(spark, path)
        self._min_support = min_support

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(select_valid_pairs(stream_df))

    def absorb(self, batch_df: DataFrame) -> Change:
        pending_df = materialize(batch_df, self.spark).unionByName(
            self.journal.read("held")
        )
        supported_df = self.journal.read("movies")
        newly_supported_df = materialize(
            get_movies_above_row_count(pending_df, self._min_support).join(
                supported_df, "movie_id", "anti"
            )
        )
        positives_df, buffered_df = (
            join_lookups(
                pending_df,
                Lookup(supported_df.union(newly_supported_df), "movie_id", how),
            )
            for how in ("semi", "anti")
        )
        return Change(
            append={"positives": positives_df, "movies": newly_supported_df},
            replace={"held": buffered_df},
        )

    def positives(self) -> DataFrame:
        """Return the positive pairs emitted so far."""
        return self.journal.read("positives")
