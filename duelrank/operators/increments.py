"""Persisted tables that are updated incrementally as new ratings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duelrank.functions.sql import exprs
from duelrank.operators.joins import Lookup, join_lookups, prefilter_by_keys
from duelrank.operators.numbering import NumberedRows, number_rows
from duelrank.operators.ratings import (
    current,
    pairs,
    flag_new_pairs,
    positives,
    select_valid_pairs,
    get_supported_ids,
    get_supported_movies,
    filter_by_ids,
)
from duelrank.session import run_concurrently
from duelrank.sources.journal import Change, Journal, Table
from duelrank.sources.schemas import PAIR_COLUMNS, PAIRS_SCHEMA
from duelrank.sources.scratch import materialize

_ENTITY_KINDS = ("user", "movie")


def compute_support_changes(
    old_ratings: DataFrame, new_ratings: DataFrame, min_support: int = 1
) -> DataFrame:
    """Return ``old_support``, ``added`` raters, ``support`` and a ``newly_kept`` flag per movie."""
    return (
        flag_new_pairs(old_ratings, new_ratings)
        .groupBy("movie_id")
        .agg(
            *exprs(
                "count_if(NOT is_new) AS old_support",
                "count_if(is_new) AS added",
                "count(*) AS support",
            )
        )
        .selectExpr(
            "*",
            f"old_support <= {min_support} AND support > {min_support} AS newly_kept",
        )
    )


def find_new_positives(
    history: DataFrame, new_ratings: DataFrame, min_support: int = 1
) -> DataFrame:
    """Return the positives of the combined ratings that are not positives of ``history`` alone.

    ``reason`` is ``now_supported`` for a pair in ``history`` whose movie has crossed the support
    threshold, and ``new_pair`` otherwise. ``new_user`` flags users with no previous positives.
    """
    old_movies, supported_movies, incoming_pairs = run_concurrently(
        history.sparkSession,
        lambda: materialize(get_supported_movies(history, min_support)),
        lambda: materialize(
            get_supported_movies(select_valid_pairs(history, new_ratings), min_support)
        ),
        lambda: materialize(pairs(new_ratings)),
    )
    newly_supported = materialize(supported_movies.join(old_movies, "movie_id", "anti"))
    old_positives = filter_by_ids(select_valid_pairs(history), movie_id=old_movies)
    exclude_existing = Lookup(
        prefilter_by_keys(old_positives, incoming_pairs, ["user_id"]).distinct(),
        PAIR_COLUMNS,
        "anti",
    )
    new_positives = materialize(
        flag_new_pairs(
            filter_by_ids(select_valid_pairs(history), movie_id=newly_supported),
            join_lookups(
                incoming_pairs,
                Lookup(supported_movies, "movie_id", "semi"),
                exclude_existing,
            ),
        )
    )
    known_users = Lookup(
        old_positives.selectExpr("user_id", "true AS known").distinct(),
        "user_id",
        "left",
    )
    return join_lookups(new_positives, known_users).selectExpr(
        *PAIR_COLUMNS,
        "IF(is_new, 'new_pair', 'now_supported') AS reason",
        "known IS NULL AS new_user",
    )


class CurrentRatings:
    """Persisted table of the latest rating for each user-movie pair."""

    TABLES = {
        "current": Table(
            f"{PAIRS_SCHEMA}, rating double, rating_timestamp timestamp_ntz",
            current,
            PAIR_COLUMNS,
        )
    }

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.journal = Journal(spark, path, self.TABLES)

    def read(self) -> DataFrame:
        """Return ``user_id``, ``movie_id``, ``rating`` and ``rating_timestamp``."""
        return self.journal.read("current")

    def seed(self, ratings: DataFrame) -> None:
        """Initialize the table from a rating history, unless it already exists."""
        if not self.journal.commits:
            self.journal.commit(Change(append={"current": current(ratings)}))

    def upsert(self, ratings: DataFrame) -> DataFrame:
        """Atomically upsert ratings, writing only rows that are new or supersede the stored ones.

        Returns the rows that were written, with ``change`` set to ``inserted`` or ``updated``.
        """
        incoming = materialize(current(ratings))
        affected = self.journal.read("current", incoming.select(*PAIR_COLUMNS))
        stored = affected.selectExpr(
            *PAIR_COLUMNS, "(rating_timestamp, rating) AS stored"
        )
        changed = materialize(
            incoming.join(stored.hint("merge"), PAIR_COLUMNS, "left")
            .filter("stored IS NULL OR (rating_timestamp, rating) > stored")
            .selectExpr(
                "* EXCEPT (stored)",
                "IF(stored IS NULL, 'inserted', 'updated') AS change",
            )
        )
        if not changed.isEmpty():
            self.journal.commit(Change(append={"current": changed.drop("change")}))
        return changed


class IdMappings:
    """Persisted dense id mappings for users and movies. Ids never change once assigned."""

    TABLES = dict.fromkeys(
        _ENTITY_KINDS, Table("entity_id bigint, dense_id bigint, generation int")
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.journal = Journal(spark, path, self.TABLES)

    def read(self) -> DataFrame:
        """Return each mapping's ``kind``, ``entity_id``, ``dense_id`` and ``generation``.

        ``generation`` is the 0-based number of the commit that added the mapping.
        """
        users, movies = (
            self.journal.read(kind).selectExpr(f"'{kind}' AS kind", "*")
            for kind in _ENTITY_KINDS
        )
        return users.union(movies)

    def seed(self, history: DataFrame, min_support: int = 1) -> None:
        """Initialize generation 0 from a rating history, unless the mappings already exist."""
        if not self.journal.commits:
            self.extend(history, min_support)

    def extend(self, ratings: DataFrame, min_support: int = 1) -> None:
        """Assign dense ids to unmapped users and movies in the positives, in ascending id order."""
        user_ids, movie_ids = get_supported_ids(ratings, min_support)
        users, movies = run_concurrently(
            self.journal.spark,
            lambda: self._number_unknown("user", user_ids),
            lambda: self._number_unknown("movie", movie_ids),
        )
        added = {"user": users, "movie": movies}
        new_rows = {
            kind: numbered.rows for kind, numbered in added.items() if numbered.count
        }
        if new_rows or not self.journal.commits:
            sizes = {
                kind: self._size(kind) + numbered.count
                for kind, numbered in added.items()
            }
            self.journal.commit(Change(append=new_rows, notes=sizes))

    def _number_unknown(self, kind: str, ids: DataFrame) -> NumberedRows:
        unmapped = ids.selectExpr(
            f"{kind}_id AS entity_id", f"{self.journal.commits} AS generation"
        ).join(self.journal.read(kind), "entity_id", "anti")
        return number_rows(
            unmapped, ["entity_id"], "dense_id", start=self._size(kind) + 1
        )

    def _size(self, kind: str) -> int:
        return self.journal.notes.get(kind, 0)


class StoredPositives:
    """Persisted, append-only training set of positive pairs."""

    TABLES = {"positives": Table(f"{PAIRS_SCHEMA}, reason string, new_user boolean")}

    def __init__(self, spark: SparkSession, path: str, min_support: int = 1) -> None:
        self.journal = Journal(spark, path, self.TABLES)
        self._min_support = min_support

    def read(self) -> DataFrame:
        """Return each pair with the ``reason`` it was added and its ``new_user`` flag."""
        return self.journal.read("positives")

    def seed(self, history: DataFrame) -> None:
        """Store the positives of ``history`` with reason ``initial``, unless the table exists."""
        if not self.journal.commits:
            initial_positives = positives(history, self._min_support).selectExpr(
                *PAIR_COLUMNS, "'initial' AS reason", "true AS new_user"
            )
            self.journal.commit(Change(append={"positives": initial_positives}))

    def refresh(self, history: DataFrame, new_ratings: DataFrame) -> DataFrame:
        """Return all rows from :func:`find_new_positives`, appending those not yet stored.

        The positives of ``history`` must already be stored.
        """
        new_positives = materialize(
            find_new_positives(history, new_ratings, self._min_support)
        )
        to_append = materialize(
            join_lookups(
                new_positives,
                Lookup(self.read().select(*PAIR_COLUMNS), PAIR_COLUMNS, "anti"),
            )
        )
        if not to_append.isEmpty():
            self.journal.commit(Change(append={"positives": to_append}))
        return new_positives
