"""Tests that jobs match their reference SQL definitions and have scalable physical plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from duelrank.cli import Job
from tests.compare import get_physical_plan

# Matches joins without join keys, row-at-a-time Python UDFs, and single-partition sorts or windows.
_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort \[.*\n.*Exchange SinglePartition, ENSURE"
)


def _run_with_plans(spark, job: Job, data_dir: str) -> tuple[DataFrame, str]:
    """Run a job and return its result, plus the physical plans of its writes and its result."""
    plans = []

    def recording_writer(df: DataFrame) -> DataFrameWriter:
        plans.append(get_physical_plan(df))
        return DataFrameWriter(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark.range(0)), "write", property(recording_writer))
        result = job(spark, data_dir)
    return result, "".join([*plans, get_physical_plan(result)])


def test_plan_check_detects_unpartitioned_window(spark):
    numbered = spark.range(9).selectExpr("row_number() OVER (ORDER BY -id)")
    assert _UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(numbered))
