"""Global row numbers and running totals, without moving all rows into a single partition.

The table is range-partitioned, sorted and materialized with each row's partition id and position.
Per-partition totals then determine each partition's offset. It must be materialized first: range
boundaries are sampled, so a second evaluation could partition the table differently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from duelrank.functions.sql import bigint_array_literal
from duelrank.sources.scratch import materialize

# monotonically_increasing_id() puts the row index in the low 33 bits and the partition id above.
_PARTITION_ID_EXPR = "int(shiftright(_slot, 33))"
_ROW_INDEX_EXPR = f"(_slot & {2**33 - 1})"


@dataclass(frozen=True)
class NumberedRows:
    """A consecutively numbered DataFrame and its row count."""

    rows: DataFrame
    count: int


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, start: int = 1
) -> NumberedRows:
    """Add row numbers from ``start`` as ``output_col``. ``order_by`` must not have ties."""
    return number_sorted(df.orderBy(*order_by), output_col, start)


def number_sorted(df: DataFrame, output_col: str, start: int = 1) -> NumberedRows:
    """Like :func:`number_rows`, for rows already sorted within and across partitions."""
    materialized = _materialize_with_row_ids(df)
    partition_sizes = dict(
        materialized.groupBy(expr(_PARTITION_ID_EXPR)).count().collect()
    )
    row_number_expr = f"{_partition_offset_expr(partition_sizes, start)} + {_ROW_INDEX_EXPR} AS {output_col}"
    return NumberedRows(
        materialized.selectExpr("* EXCEPT (_slot)", row_number_expr),
        sum(partition_sizes.values()),
    )


def running_totals(
    df: DataFrame, order_by: str, count_cols: Sequence[str]
) -> DataFrame:
    """Replace ``count_cols`` with inclusive cumulative sums. ``order_by`` must be a unique column."""
    materialized = _materialize_with_row_ids(df.orderBy(order_by))
    partition_totals = (
        materialized.groupBy(expr(_PARTITION_ID_EXPR)).sum(*count_cols).collect()
    )
    cumulative_cols = {}
    for index, name in enumerate(count_cols, start=1):
        offset_expr = _partition_offset_expr(
            {row[0]: row[index] for row in partition_totals}, 0
        )
        local_sum_expr = (
            f"sum({name}) OVER (PARTITION BY {_PARTITION_ID_EXPR} ORDER BY {order_by})"
        )
        cumulative_cols[name] = expr(f"{offset_expr} + {local_sum_expr}")
    return materialized.withColumns(cumulative_cols).drop("_slot")


def batch_number_expr(row_number: str, batch_size: int) -> str:
    """Return a SQL expression for the 1-based batch number of a 1-based row number."""
    if batch_size < 1:
        raise ValueError(f"a batch must hold at least 1 row, not {batch_size}")
    return f"(({row_number} - 1) DIV {batch_size} + 1)"


def position_in_batch(row_number: str, batch_size: int) -> str:
    """Return a SQL expression for a row's 1-based position within its batch."""
    return f"int(({row_number} - 1) % {batch_size} + 1)"


def _materialize_with_row_ids(df: DataFrame) -> DataFrame:
    return materialize(df.selectExpr("*", "monotonically_increasing_id() AS _slot"))


def _partition_offset_expr(partition_totals: dict[int, int], start: int) -> str:
    ordered_totals = (
        partition_totals.get(index, 0)
        for index in range(max(partition_totals, default=0))
    )
    return f"get({bigint_array_literal(accumulate(ordered_totals, initial=start))}, {_PARTITION_ID_EXPR})"
