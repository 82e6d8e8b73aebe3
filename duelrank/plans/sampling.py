"""Jobs that sample triples or validate previously sampled triples."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from duelrank.model import Model
from duelrank.operators import sampling, triples
from duelrank.operators.ratings import positives
from duelrank.operators.sampling import TrainingSet
from duelrank.params import DEFAULT, MIN_BATCH_SIZE, Params
from duelrank.sources.batches import write_batches
from duelrank.sources.ratings import RatingSource, read_ratings_once
from duelrank.sources.schemas import TRIPLE_COLUMNS
from duelrank.sources.scratch import resolve_output_dir, scratch_scope
from duelrank.sources.tables import DataFolder, read_table, read_tables, write_table


def sample_test_set(
    spark: SparkSession,
    source: RatingSource,
    output_dir: str | None = None,
    params: Params = DEFAULT,
) -> DataFrame:
    """Sample the fixed triples used to report the loss and write them to ``test_set``.

    A training run with the same parameters samples the same triples.
    """
    output_path = resolve_output_dir(spark, output_dir, "sample_test_set")
    with scratch_scope(spark):
        training_set = TrainingSet.of(
            read_ratings_once(spark, source), params.min_support
        )
        return write_table(
            sampling.sample_test_triples(training_set, params),
            f"{output_path}/test_set",
        )


def sample_training_batches(
    spark: SparkSession,
    source: RatingSource,
    output_dir: str | None = None,
    batch_size: int = MIN_BATCH_SIZE,
    batches: int | None = None,
    seed: int = DEFAULT.seed,
    min_support: int = 1,
) -> DataFrame:
    """Sample full minibatches of training triples; by default, enough for one epoch.

    They are written to the ``batches`` directory and can be read one at a time with
    :func:`duelrank.sources.batches.read_batch`.
    """
    output_path = resolve_output_dir(spark, output_dir, "sample_training_batches")
    with scratch_scope(spark):
        training_set = TrainingSet.of(read_ratings_once(spark, source), min_support)
        if batches is None:
            batches = math.ceil(training_set.size.positives / max(1, batch_size))
        params = Params(steps=batches, batch_size=batch_size, seed=seed)
        minibatches = sampling.sample_minibatches(training_set, params)
        written_df = write_batches(
            minibatches.triples, f"{output_path}/batches", minibatches.per_folder
        )
        return written_df.selectExpr("batch_no", "position", *TRIPLE_COLUMNS)


def replay_draws(
    spark: SparkSession,
    data_dir: DataFolder,
    batch_size: int = MIN_BATCH_SIZE,
    min_support: int = 1,
) -> DataFrame:
    """Replay the sampler on the random numbers recorded in ``draws`` and return each outcome."""
    draws, ratings = read_tables(spark, data_dir, "draws", "ratings")
    return sampling.replay(draws, ratings, batch_size, min_support)


def screen_triples(
    spark: SparkSession,
    data_dir: DataFolder,
    output_dir: str | None = None,
    min_support: int = 1,
) -> DataFrame:
    """Validate queued triples against the current ratings and quarantine the invalid ones.

    Valid triples go to ``screened/table=training``, the rest to ``screened/table=quarantine``.
    """
    output_path = resolve_output_dir(spark, output_dir, "screen_triples")
    train_triples, ratings = read_tables(spark, data_dir, "train_triples", "ratings")
    with scratch_scope(spark):
        validated_df = triples.validate_triples(train_triples, ratings, min_support)
        routed_df = validated_df.selectExpr(
            "*", "IF(status = 'ok', 'training', 'quarantine') AS table"
        )
        written_df = write_table(routed_df, f"{output_path}/screened", ["table"])
        return written_df.selectExpr("triple_id", "batch_no", "status")


def sampling_balance(
    spark: SparkSession, data_dir: DataFolder, min_support: int = 1
) -> DataFrame:
    """Compare each movie's positive and negative sample counts with unbiased sampling shares."""
    train_triples, ratings = read_tables(spark, data_dir, "train_triples", "ratings")
    return triples.compute_sampling_balance(
        train_triples, positives(ratings, min_support)
    )


def batch_coverage(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count the model's users and movies covered by each minibatch, and those not yet covered."""
    train_triples = read_table(spark, data_dir, "train_triples")
    return triples.compute_batch_coverage(train_triples, Model.read(spark, data_dir))
