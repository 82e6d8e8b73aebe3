"""Spark session configuration and utilities."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from functools import cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoids a sort when one pass writes a few partitions, such as valid and quarantined rows.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Otherwise shuffle files from a long training run accumulate until JVM garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS``, which are recommended but not required."""
    builder = SparkSession.builder.appName("duelrank").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@cache
def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string (``name type, ...``) to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker."""
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema), schema)


def submit_in_background(
    spark: SparkSession, pool: Executor, action: Callable[[], T]
) -> Future[T]:
    """Run ``action`` in a thread that inherits the caller's job group and scratch scope."""
    return pool.submit(
        contextvars.copy_context().run, inheritable_thread_target(spark)(action)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions) - 1) as pool:
        futures = [submit_in_background(spark, pool, action) for action in actions[1:]]
        return [actions[0](), *(future.result() for future in futures)]
