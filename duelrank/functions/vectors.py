"""Arithmetic on ``array<double>`` columns, all of it inside the JVM.

The dot product of short vectors is unrolled into one term for each factor, which generated code
runs several times faster than a higher-order function. A generated method has room for about one
such product before it is too long for the JVM to compile, so everything else is left rolled up.
Both forms add from left to right and give the same bits.
"""

from __future__ import annotations

from collections.abc import Callable

MAX_UNROLL_LENGTH = 28

ElementExpr = Callable[[int], str]
"""Maps a factor index to the SQL text of a number."""


def get_element(vector: str, index: int | str) -> str:
    """The element at a zero-based index; null outside the vector."""
    return f"get({vector}, {index})"


def build(formula: ElementExpr, length: int) -> str:
    """The vector whose every element follows ``formula``."""
    return f"array({', '.join(formula(f) for f in range(length))})"


def dot(left: str, right: str, length: int | None = None) -> str:
    """The dot product; it is unrolled if the length is given and short."""
    if length is None or length > MAX_UNROLL_LENGTH:
        return f"aggregate(zip_with({left}, {right}, (_x, _y) -> _x * _y), 0D, (_s, _p) -> _s + _p)"
    return f"({' + '.join(f'{get_element(left, f)} * {get_element(right, f)}' for f in range(length))})"


def norm(vector: str) -> str:
    """The Euclidean length."""
    return f"sqrt({squared_norm(vector)})"


def squared_norm(vector: str) -> str:
    """The dot product of a vector with itself."""
    return f"aggregate({vector}, 0D, (_s, _x) -> _s + _x * _x)"


def divide(vector: str, number: str) -> str:
    """A vector divided by a number, which stays outside the lambda so as to be computed once."""
    return f"zip_with({vector}, array_repeat({number}, size({vector})), (_x, _n) -> _x / _n)"


def subtract(left: str, right: str) -> str:
    """The element-wise difference."""
    return f"zip_with({left}, {right}, (_x, _y) -> _x - _y)"


def add(left: str, right: str) -> str:
    """The element-wise sum, in which a null vector leaves the other one as it is."""
    return f"coalesce(zip_with({left}, {right}, (_x, _y) -> _x + _y), {left}, {right})"


def null_safe_add(left: str, right: str) -> str:
    """The sum of two numbers, in which null counts as zero."""
    return f"(coalesce({left}, 0D) + coalesce({right}, 0D))"


def elementwise_mean(formula: ElementExpr, length: int) -> str:
    """Aggregate: the vector of the means of ``formula``, which must not be null.

    Each factor is an ordinary sum, so groups are combined before the shuffle and no group's
    vectors are ever gathered in one place.
    """
    return build(lambda f: f"sum({formula(f)}) / count(*)", length)


def mean(vector: str, length: int) -> str:
    """Aggregate: the element-wise mean of a vector column without nulls."""
    return elementwise_mean(lambda f: get_element(vector, f), length)


def collect_vector(index: str, value: str, length: int) -> str:
    """Aggregate: the vector that rows of (index, value) spell, null where no row has the index."""
    return build(lambda f: f"max({value}) FILTER (WHERE {index} = {f})", length)
