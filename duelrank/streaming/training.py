"""Training consumers: a minibatch queue and an online trainer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from duelrank.model import Model
from duelrank.operators import updates
from duelrank.operators.encoding import number_movies
from duelrank.operators.numbering import (
    batch_number_expr,
    number_rows,
    position_in_batch,
)
from duelrank.operators.ratings import get_pairs_for_ids, select_valid_pairs
from duelrank.operators.triples import drop_rated_negatives
from duelrank.operators.unrated import add_negatives
from duelrank.params import DEFAULT, MIN_BATCH_SIZE, Params
from duelrank.sources.journal import Change, Table
from duelrank.sources.schemas import TABLES, TRIPLE_COLUMNS, TRIPLES_SCHEMA
from duelrank.sources.scratch import ScratchFolder, materialize
from duelrank.streaming.consumer import SEEN_PAIRS_TABLE, HistoryConsumer

_QUEUE_SCHEMA = f"triple_id bigint, {TRIPLES_SCHEMA}, queue_batch bigint, position int"


class TripleQueue(HistoryConsumer):
    """Groups a stream of triples into fixed-size minibatches in FIFO order.

    Triples are rejected if ``ratings`` shows that the user rated the negative movie. The rest are
    enqueued by ``triple_id`` within each micro-batch. A minibatch is appended to ``batches``
    exactly once, when it is full; until then its triples are buffered in ``waiting``.
    """

    TABLES = {
        "batches": Table(_QUEUE_SCHEMA),
        "waiting": Table(_QUEUE_SCHEMA),
        "seen": SEEN_PAIRS_TABLE,
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ratings: DataFrame,
        batch_size: int = MIN_BATCH_SIZE,
    ) -> None:
        super().__init__(spark, path, ratings)
        self._batch_size = batch_size

    def absorb(self, batch_df: DataFrame) -> Change:
        triples_df = materialize(
            batch_df.selectExpr("triple_id", *TRIPLE_COLUMNS), self.spark
        )
        seen_df = self.seen_by(triples_df.select("user_id").distinct())
        valid_df = drop_rated_negatives(triples_df, seen_df)
        queued_count = self.journal.notes.get("queued", 0)
        numbered = number_rows(valid_df, ["triple_id"], "place", start=queued_count + 1)
        queue_df = numbered.rows.selectExpr(
            "* EXCEPT (place)",
            f"{batch_number_expr('place', self._batch_size)} AS queue_batch",
            f"{position_in_batch('place', self._batch_size)} AS position",
        ).unionByName(self.journal.read("waiting"))
        queued_count += numbered.count
        is_full = f"queue_batch <= {queued_count // self._batch_size}"
        return Change(
            append={"batches": queue_df.filter(is_full), **self.newly_seen()},
            replace={"waiting": queue_df.filter(f"NOT {is_full}")},
            notes={"queued": queued_count},
        )

    def queue(self) -> DataFrame:
        """Return all accepted triples with ``queue_batch``, ``position`` and a ``waiting`` flag."""
        full_batches_df = self.journal.read("batches").selectExpr(
            "*", "false AS waiting"
        )
        return full_batches_df.union(
            self.journal.read("waiting").selectExpr("*", "true")
        )


def _versioned_factor_table(entity_type: str, *bucket_by: str) -> Table:
    """Define a factor table that keeps the row with the highest ``version`` for each ID."""

    def get_latest_factors(df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*df.columns), "version").alias("newest")
        return df.groupBy(f"{entity_type}_id").agg(latest_row).select("newest.*")

    return Table(
        f"{TABLES[f'{entity_type}_factors']}, version int",
        get_latest_factors,
        bucket_by,
    )


class OnlineTrainer(HistoryConsumer):
    """Runs one training step per micro-batch, on pairs whose user and movie are in the model.

    For each pair, a negative is sampled uniformly from the movies the user has not rated in
    ``history`` or in the stream so far. The first commit stores the full model; later commits store
    only the updated vectors. The sets of users and movies are fixed by the initial model ``start``.
    """

    TABLES = {
        "users": _versioned_factor_table("user", "user_id"),
        "movies": _versioned_factor_table("movie"),
        "seen": SEEN_PAIRS_TABLE,
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        start: Model,
        history: DataFrame,
        params: Params = DEFAULT,
    ) -> None:
        super().__init__(spark, path, history)
        self._start, self._params = start, params
        self._catalogue = number_movies(start.movie_ids)

    def absorb(self, batch_df: DataFrame) -> Change:
        known_ids = {"user_id": self._start.user_ids, "movie_id": self._catalogue.rows}
        pairs_df = materialize(get_pairs_for_ids(batch_df, **known_ids), self.spark)
        users_df = pairs_df.select("user_id").distinct()
        seen_df = select_valid_pairs(self.seen_by(users_df), pairs_df)
        version = self.journal.commits + 1
        seed = self._params.seed + version
        triples_df = add_negatives(
            pairs_df, seen_df, self._catalogue, seed, users=users_df
        )

        current_model = self.model(users_df) if version > 1 else self._start
        updated_df = updates.step(
            current_model,
            materialize(triples_df),
            self._params,
            only_changed=version > 1,
        )
        updated_model = Model.from_entities(
            updated_df, current_model.factors, ScratchFolder(self.spark)
        )
        version_expr = f"{version} AS version"
        return Change(
            append={
                "users": updated_model.users.selectExpr("*", version_expr),
                "movies": updated_model.movies.selectExpr("*", version_expr),
                **self.newly_seen(pairs_df),
            }
        )

    def model(self, users_df: DataFrame | None = None) -> Model:
        """Return the latest model, for all users or for the ``user_id`` values in ``users_df``."""
        if not self.journal.commits:
            return self._start if users_df is None else self._start.for_users(users_df)
        return Model(
            self.journal.read("users", users_df).drop("version"),
            self.journal.read("movies").drop("version"),
            self._start.factors,
        )
