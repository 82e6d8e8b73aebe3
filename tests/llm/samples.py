"""Synthetic documents for the text operator tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from duelrank.session import create_inline_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row id digest words hashes size score spans key address copies rank _salt".split()
)

EDGE_CASE_DOCS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (903, "One"),
    (903, "One"),
    (904, "two rows share an id"),
    (904, "but NOT their Text"),
    (None, "a row without id"),
    (None, None),
    (-5, "ÄÖÜ äöü İstanbul ǅ 中文 😀\x00nul\x1cfile space"),
    (2**62, "12 345 ..."),
]


def random_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pé ra Si to"
) -> str:
    """Generate text of random words with one to four syllables each."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, ``extra_schema`` and name-collision columns."""
    df = create_inline_table(spark, rows, f"doc_id bigint, text string{extra_schema}")
    conflicting_cols = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return df.withColumns(
        conflicting_cols | {"odd.name": create_map(lit("a"), col("doc_id"))}
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, df.select(*(columns or ["*"])).collect()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
