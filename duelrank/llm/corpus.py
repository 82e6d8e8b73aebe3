"""Corpus table I/O and column expressions shared by the operators.

A *documents* table has an integer ``doc_id`` and a string ``text``. Operators either select the
columns they need or pack the whole row into a struct, which avoids column name collisions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    translate,
    xxhash64,
)

from duelrank.operators.sizing import choose_partition_count
from duelrank.sources.scratch import materialize
from duelrank.sources.tables import DataFolder, table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""Matches a token delimited by ASCII whitespace."""

MAX_ID = 2**63 - 1

_NARROW_ROWS_PER_TASK = (2**14, 2**20)


def read(spark: SparkSession, data_dir: DataFolder, name: str) -> DataFrame:
    """Read all columns of a table in a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def store_narrow(rows: DataFrame, count: int) -> DataFrame:
    """Materialize about ``count`` narrow numeric rows, coalescing to minimize tasks and files."""
    return materialize(
        rows.coalesce(
            choose_partition_count(rows.sparkSession, count, *_NARROW_ROWS_PER_TASK)
        )
    )


def cast_id(column: str = "doc_id") -> Column:
    """Cast an id column to a 64-bit integer."""
    return col(column).cast("long").alias(column)


def null_safe_id(column: str = "doc_id") -> Column:
    """Return an id as a join and sort key, replacing null with ``MAX_ID`` so it sorts last."""
    return coalesce(col(column).cast("long"), lit(MAX_ID))


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def sanitize_utf8(column: str = "text") -> Column:
    """Apply :func:`text_or_empty` and replace invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string, modulo ``num_folds``, equals ``fold``.

    Null ids belong to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def add_document_keys(docs: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct with the composite key ``(id, digest)``.

    Only duplicate rows share a key. Unlike a row number, the key is deterministic across scans.
    Null and duplicate ids are allowed.
    """
    row = struct("*")
    digest = xxhash64(row.cast("string"), col("text").cast("string"))
    return docs.select(
        null_safe_id().alias("id"), digest.alias("digest"), row.alias("row")
    )
