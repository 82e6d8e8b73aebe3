"""Tests for skew-aware joins, row numbering, vector arithmetic and unions."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from duelrank.functions import vectors
from duelrank.operators.joins import Lookup, join_lookups
from duelrank.operators.numbering import number_rows, running_totals
from duelrank.operators.ratings import union_all
from duelrank.session import create_inline_table
from duelrank.sources.scratch import materialize
from duelrank.sources.tables import read_table
from tests.compare import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return skewed rows: a third share one (user, movie) key and a sixth have a null user_id."""
    user_expr = (
        "CASE WHEN id % 3 = 0 THEN -7L WHEN id % 6 != 1 THEN id % 1009 END AS user_id"
    )
    movie_expr = "IF(id % 3 = 0, 1, id % 5) AS movie_id"
    return materialize(
        spark.range(0, 30_000, numPartitions=16).selectExpr(user_expr, movie_expr)
    )


def _largest_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_joins_match_unsalted_joins(spark, skewed, how, as_if_large):
    users = spark.range(-9, 700, 2).selectExpr("id AS user_id", "id * 2 AS double_id")
    pairs = spark.range(-9, 900).selectExpr(
        "id AS user_id", "int(pmod(id, 4)) AS movie_id"
    )
    lookups = Lookup(users, "user_id", how), Lookup(pairs, ["user_id", "movie_id"], how)
    expected = skewed.join(*lookups[0]).join(*lookups[1])
    assert "_salt" in get_physical_plan(salted := join_lookups(skewed, *lookups))
    assert_same_rows(salted, expected)


def test_salting_spreads_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(0, 30_000, numPartitions=32).selectExpr(
        "IF(id % 3 = 0, 7, id) AS user_id"
    )
    users = spark.range(30_000).toDF("user_id")
    assert _largest_partition_fraction(df.join(users, "user_id")) > 1 / 3
    assert (
        _largest_partition_fraction(join_lookups(df, Lookup(users, "user_id"))) < 1 / 4
    )


def test_small_lookup_is_broadcast_without_shuffle(spark, skewed):
    plan = get_physical_plan(
        join_lookups(
            skewed, Lookup(spark.range(100).toDF("user_id"), "user_id", "semi")
        )
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_is_filtered_by_semi_join_before_shuffle(spark, skewed):
    plan = get_physical_plan(
        join_lookups(
            skewed, Lookup(spark.range(10**12).toDF("user_id"), "user_id", "left")
        )
    )
    assert (
        plan.index("SortMergeJoin")
        < plan.index("LeftSemi, BuildRight")
        < plan.index("Range")
    )


def test_row_numbers_and_running_totals_are_ordered_across_partitions(
    spark, as_if_large
):
    keys = random.Random(1).sample(range(-(2**40), 2**40), 500)
    df = create_inline_table(
        spark, [(key, key % 7) for key in keys], "key bigint, amount bigint"
    )
    numbered = number_rows(df, ["key"], "place", start=5)
    assert numbered.count == len(keys) and len(numbered.rows.inputFiles()) > 1
    assert dict(numbered.rows.select("place", "key").collect()) == dict(
        enumerate(sorted(keys), 5)
    )
    totals = dict(
        zip(sorted(keys), accumulate(key % 7 for key in sorted(keys)), strict=True)
    )
    assert dict(running_totals(df, "key", ["amount"]).collect()) == totals


@pytest.mark.parametrize("length", [1, 25, vectors.MAX_UNROLL_LENGTH + 1])
def test_vector_arithmetic(spark, length):
    a, b = np.random.default_rng(length).normal(size=(2, length))
    df = create_inline_table(
        spark, [(a, b), (b, None)], "a array<double>, b array<double>"
    )
    expected_by_expr = {
        vectors.dot("a", "b", length): a @ b,
        vectors.norm("a"): np.linalg.norm(a),
        vectors.subtract("a", "b"): a - b,
        vectors.add("a", "b"): a + b,
        vectors.divide("a", "4D"): a / 4,
    }
    computed = df.filter("b IS NOT NULL").selectExpr(*expected_by_expr).first()
    for value, expected in zip(computed, expected_by_expr.values(), strict=True):
        np.testing.assert_allclose(value, expected)
    np.testing.assert_allclose(
        df.selectExpr(vectors.mean("a", length)).first()[0], (a + b) / 2
    )


def test_addition_treats_null_as_zero(spark):
    df = create_inline_table(
        spark, [([1.5], None)], "v array<double>, nothing array<double>"
    )
    sum_exprs = (
        vectors.add("v", "nothing"),
        vectors.add("nothing", "v"),
        vectors.null_safe_add("v[0]", "nothing[0]"),
        vectors.null_safe_add("nothing[0]", "nothing[0]"),
    )
    assert df.selectExpr(*sum_exprs).first() == ([1.5], [1.5], 1.5, 0)


def test_union_all_matches_columns_by_name_and_requires_input(spark):
    df = create_inline_table(spark, [(1, 2)], "a int, b int")
    assert union_all(df, df.select("b", "a"), df).collect() == [(1, 2)] * 3
    with pytest.raises(ValueError, match="at least one"):
        union_all()
