"""Jobs for inspecting each phase of a training step on the stored model and queued triples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from duelrank.model import Model, unpivot_entities
from duelrank.operators import objective, updates
from duelrank.params import DEFAULT, Params
from duelrank.sources.schemas import TRIPLE_COLUMNS
from duelrank.sources.tables import DataFolder, read_table

MARGIN_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def triple_weights(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Score both movies of each queued triple and compute its gradient weight ``z``."""
    return objective.with_scores(*_read_triples_and_model(spark, data_dir)).drop(
        "batch_no", *TRIPLE_COLUMNS
    )


def approx_margin_quantiles(
    spark: SparkSession,
    data_dir: DataFolder,
    percentiles: Sequence[int] = MARGIN_PERCENTILES,
) -> DataFrame:
    """Compute approximate margin quantiles per minibatch to detect saturated or misranked triples."""
    return objective.margin_quantiles(
        *_read_triples_and_model(spark, data_dir), percentiles
    )


def triple_updates(
    spark: SparkSession, data_dir: DataFolder, params: Params = DEFAULT
) -> DataFrame:
    """Compute each triple's gradient updates for its user, its two movies and their biases."""
    return updates.compute_triple_updates(
        *_read_triples_and_model(spark, data_dir), params
    ).drop("batch_no", *TRIPLE_COLUMNS)


def user_mean_updates(
    spark: SparkSession, data_dir: DataFolder, params: Params = DEFAULT
) -> DataFrame:
    """Average the gradient updates for each user."""
    return updates.select_user_updates(
        updates.compute_mean_updates(*_read_triples_and_model(spark, data_dir), params)
    )


def movie_mean_updates(
    spark: SparkSession, data_dir: DataFolder, params: Params = DEFAULT
) -> DataFrame:
    """Average the gradient updates for each movie across its positive and negative occurrences."""
    return updates.select_movie_updates(
        updates.compute_mean_updates(*_read_triples_and_model(spark, data_dir), params)
    )


def train_step(
    spark: SparkSession, data_dir: DataFolder, params: Params = DEFAULT
) -> DataFrame:
    """Run one training step on all queued triples as a single batch and return the updated model."""
    triples, model = _read_triples_and_model(spark, data_dir)
    return unpivot_entities(updates.step(model, triples, params))


def _read_triples_and_model(
    spark: SparkSession, data_dir: DataFolder
) -> tuple[DataFrame, Model]:
    return read_table(spark, data_dir, "train_triples"), Model.read(spark, data_dir)
