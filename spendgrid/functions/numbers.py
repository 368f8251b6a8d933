"""Arithmetic helpers with explicit null and zero handling."""

from collections.abc import Hashable, Iterable, Mapping
from functools import reduce
from operator import add
from typing import Any, TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    lit,
    map_from_arrays,
    try_divide,
)

Number = TypeVar("Number", Column, float)

# Outlier threshold, in interquartile ranges above the third quartile.
IQR_MULTIPLIER = 3.0


def double_literal(value: float | None) -> Column:
    """Return a literal of type double, even if the value is null."""
    return expr("double(NULL)") if value is None else lit(float(value))


def look_up(mapping: Mapping[Hashable, Any], key: Column) -> Column:
    """Look up ``key`` in a small dictionary of constants; return null if it is not found."""
    if not mapping:
        return lit(None)
    values = array(*[lit(value) for value in mapping.values()])
    return map_from_arrays(lit(list(mapping)), values)[key]


def total(terms: Iterable[Column]) -> Column:
    """Sum columns row-wise; return null if any of them is null."""
    return reduce(add, terms)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns; return 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def upper_fence(q1: Number, q3: Number, width: float = IQR_MULTIPLIER) -> Number:
    """Compute the upper outlier threshold (Tukey fence) from the first and third quartiles."""
    return q3 + width * (q3 - q1)
