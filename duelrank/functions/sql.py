"""Helpers for building SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Parse SQL expressions, for methods such as ``agg`` that take only columns."""
    return [expr(expression) for expression in expressions]


def double_literal(value: float) -> str:
    """Format a double literal; without the suffix Spark would parse it as a decimal."""
    return f"({float(value)!r}D)"


def bigint_array_literal(values: Iterable[int]) -> str:
    """Format an ``array<bigint>`` literal."""
    return f"CAST(array({', '.join(f'{int(value)}L' for value in values)}) AS array<bigint>)"


def truncate_to_month(timestamp: str) -> str:
    """Truncate a wall-clock timestamp to the first day of its month, independent of time zone."""
    return f"trunc(CAST({timestamp} AS date), 'MM')"


def format_month(month: str) -> str:
    """Format a date as ``YYYY-MM``, or ``unknown`` if it is null."""
    return f"coalesce(substring_index(CAST({month} AS string), '-', 2), 'unknown')"
