"""Arithmetic with explicit handling of missing values."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    from_json,
    lit,
    log1p,
    try_divide,
    when,
)


def constant(value: object, data_type: str) -> Column:
    """Convert a nested Python list or dict to a single array or map literal of the given type."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def linear_map(terms: Sequence[str], matrix: Sequence[Sequence[float]]) -> Column:
    """Return ``terms @ matrix`` as an array, where the terms are SQL expressions."""
    sums = [
        " + ".join(
            f"{term} * {float(weight)!r}D"
            for term, weight in zip(terms, weights)
            if weight
        )
        or "0D"
        for weights in zip(*matrix)
    ]
    return expr(f"array({', '.join(sums)})")


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return null_to_zero(F.sum(value))


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def clip(value: Column, lower: float = -math.inf, upper: float = math.inf) -> Column:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def per_capita(amount: Column, population: Column) -> Column:
    """Return ``amount / population``, or null if either is missing or the population is 0."""
    return finite(try_divide(amount, population))


def divide_if_positive(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` where the denominator is positive, otherwise null."""
    return try_divide(numerator, when(denominator > 0, denominator))


def log_stock(stock: Column) -> Column:
    """Return ``ln(1 + stock)``, treating a negative stock as zero."""
    return log1p(clip(stock, lower=0))
