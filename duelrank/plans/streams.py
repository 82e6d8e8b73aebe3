"""Streaming jobs that incrementally process the files added to a table.

Each job processes the available data and then stops, so a scheduler can rerun it with the same
``output_dir``: it resumes from its checkpoint without losing or duplicating rows. For a
long-running query, call ``start`` on the consumer instead. ``files_per_delivery`` splits a
backlog into several micro-batches. Jobs that need the history in ``ratings`` snapshot its pairs
in their first micro-batch and do not read it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duelrank.model import Model
from duelrank.params import DEFAULT, MIN_BATCH_SIZE, Params
from duelrank.sources.schemas import TRIPLE_COLUMNS
from duelrank.sources.scratch import resolve_output_dir
from duelrank.sources.tables import DataFolder, read_table, stream_table
from duelrank.streaming.ratings import LineIngest, PositiveFeed, RatingUpserts
from duelrank.streaming.serving import RecommendationRefresher, ModelMonitor
from duelrank.streaming.training import OnlineTrainer, TripleQueue


def stream_ingest_rating_lines(
    spark: SparkSession,
    data_dir: DataFolder,
    output_dir: str | None = None,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Ingest each line of incoming rating dumps exactly once and return a per-file report."""
    consumer = LineIngest(
        spark, resolve_output_dir(spark, output_dir, "stream_ingest_rating_lines")
    )
    lines = stream_table(spark, data_dir, "rating_lines", files_per_delivery)
    return consumer.catch_up(lines).report()


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: DataFolder,
    output_dir: str | None = None,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Upsert rating events into the current ratings table and return it."""
    consumer = RatingUpserts(
        spark, resolve_output_dir(spark, output_dir, "stream_latest_ratings")
    )
    return consumer.catch_up(
        stream_table(spark, data_dir, "ratings", files_per_delivery)
    ).current()


def stream_positives(
    spark: SparkSession,
    data_dir: DataFolder,
    output_dir: str | None = None,
    files_per_delivery: int | None = None,
    min_support: int = 1,
) -> DataFrame:
    """Add pairs to the training set, buffering a movie's pairs until it reaches ``min_support``."""
    consumer = PositiveFeed(
        spark, resolve_output_dir(spark, output_dir, "stream_positives"), min_support
    )
    return consumer.catch_up(
        stream_table(spark, data_dir, "ratings", files_per_delivery)
    ).positives()


def stream_triple_queue(
    spark: SparkSession,
    data_dir: DataFolder,
    output_dir: str | None = None,
    files_per_delivery: int | None = None,
    batch_size: int = MIN_BATCH_SIZE,
) -> DataFrame:
    """Group new triples into full minibatches, carrying the remainder to the next micro-batch."""
    output_path = resolve_output_dir(spark, output_dir, "stream_triple_queue")
    queue = TripleQueue(
        spark, output_path, read_table(spark, data_dir, "ratings"), batch_size
    )
    triples = stream_table(spark, data_dir, "train_triples", files_per_delivery)
    return queue.catch_up(triples).queue().drop(*TRIPLE_COLUMNS)


def stream_daily_model_monitor(
    spark: SparkSession,
    data_dir: DataFolder,
    output_dir: str | None = None,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Track the saved model's daily coverage and mean score on incoming ratings."""
    output_path = resolve_output_dir(spark, output_dir, "stream_daily_model_monitor")
    monitor = ModelMonitor(spark, output_path, Model.read(spark, data_dir))
    return monitor.catch_up(
        stream_table(spark, data_dir, "new_ratings", files_per_delivery)
    ).days()


def stream_recommendations(
    spark: SparkSession,
    data_dir: DataFolder,
    output_dir: str | None = None,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Refresh a user's recommendations whenever they rate a movie, to exclude rated movies."""
    output_path = resolve_output_dir(spark, output_dir, "stream_recommendations")
    history = read_table(spark, data_dir, "ratings")
    refresher = RecommendationRefresher(
        spark, output_path, Model.read(spark, data_dir), history
    )
    ratings = stream_table(spark, data_dir, "new_ratings", files_per_delivery)
    return refresher.catch_up(ratings).lists()


def stream_online_training(
    spark: SparkSession,
    data_dir: DataFolder,
    output_dir: str | None = None,
    files_per_delivery: int | None = None,
    params: Params = DEFAULT,
) -> DataFrame:
    """Train the saved model incrementally, one step per micro-batch of new ratings."""
    output_path = resolve_output_dir(spark, output_dir, "stream_online_training")
    history = read_table(spark, data_dir, "ratings")
    trainer = OnlineTrainer(
        spark, output_path, Model.read(spark, data_dir), history, params
    )
    ratings = stream_table(spark, data_dir, "new_ratings", files_per_delivery)
    return trainer.catch_up(ratings).model().numbers()
