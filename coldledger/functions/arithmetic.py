"""Percentages and sums using exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide


def percentage(numerator: str, denominator: str, scale: int = 2) -> Column:
    """Return one count as a percentage of another, rounded HALF_UP; null if the denominator is 0."""
    return F.round(
        try_divide(col(numerator).cast("decimal(19,0)") * 100, col(denominator)), scale
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]
