"""DataFrame size estimation for broadcast decisions and partition counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

MAX_BROADCAST_ROWS = 1_000_000
"""Row limit for the library's explicit broadcast hints, assuming a few id columns per row."""

_MIN_BYTES_PER_TASK = 2**18
_SPLITTABLE_BYTES = 2**23


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job; stored tables use file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(
    spark: SparkSession,
    total_work: float,
    min_per_task: float,
    max_per_task: float = math.inf,
) -> int:
    """Choose a partition count for a CPU-bound stage whose cost Spark cannot infer from its input.

    Uses one task per ``min_per_task`` units of work, up to one per core, and adds more if needed
    to stay within ``max_per_task``.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_work / min_per_task)
    )
    return max(1, parallelism, math.ceil(total_work / max_per_task))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input whose files are too small to split, to parallelize expensive work."""
    size_bytes = estimated_bytes(df)
    num_partitions = choose_partition_count(
        df.sparkSession, size_bytes, _MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_partitions * _SPLITTABLE_BYTES
        else df
    )
