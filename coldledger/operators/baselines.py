"""Trailing baselines and outlier detection for daily time series.

Each series has one row per calendar day, so windows stay small regardless of input volume.
Values are shifted by a reference value from the series in exact decimal arithmetic before being
cast to double, so rounding error scales with their spread rather than their magnitude.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    get,
    lit,
    size,
    sqrt,
    struct,
    transform,
    unix_date,
    when,
)
from pyspark.sql.types import DecimalType

# Upper bound on rounding error in the distance from the mean, relative to the standard deviation.
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Moments:
    """Sample statistics: a reference value, the mean's offset from it, and the sample stddev."""

    origin: Column
    mean_offset: Column
    stddev: Column

    @property
    def mean(self) -> Column:
        """The mean as a double."""
        return self.origin.cast("double") + self.mean_offset

    def offset(self, value: Column) -> Column:
        """Return ``value - origin`` as a double."""
        return (value - self.origin).cast("double")

    def rule_out(self, value: Column, sigmas: int) -> Column:
        """Return whether ``value`` is an outlier, or false if the standard deviation is null."""
        exceeds_threshold = is_outlier(
            self.offset(value), self.mean_offset, self.stddev, sigmas
        )
        return exceeds_threshold.eqNullSafe(True)


def cast_for_subtraction(df: DataFrame, col_name: str) -> Column:
    """Return the column, casting decimals to precision 37 so that subtraction preserves scale."""
    data_type = df.schema[col_name].dataType
    is_decimal = isinstance(data_type, DecimalType)
    return col(col_name).cast(
        DecimalType(37, data_type.scale) if is_decimal else data_type
    )


def with_moments(values: Column, result_fn: Callable[[Moments], Column]) -> Column:
    """Apply ``result_fn`` to the moments of a null-free array (Welford's one-pass algorithm)."""
    origin = get(values, 0)

    def make_state(count: Column, mean: Column, sum_squares: Column) -> Column:
        return struct(
            count.alias("count"), mean.alias("mean"), sum_squares.alias("squares")
        )

    def update(acc: Column, value: Column) -> Column:
        count = acc["count"] + 1
        delta = value - acc["mean"]
        mean = acc["mean"] + delta / count
        return make_state(count, mean, acc["squares"] + delta * (value - mean))

    def finish(acc: Column) -> Column:
        stddev = when(acc["count"] > 1, sqrt(acc["squares"] / (acc["count"] - 1)))
        return result_fn(Moments(origin, acc["mean"], stddev))

    offsets = transform(values, lambda value: (value - origin).cast("double"))
    return aggregate(offsets, make_state(lit(0), lit(0.0), lit(0.0)), update, finish)


def with_trailing_baseline(
    daily_df: DataFrame,
    series: Sequence[str],
    date_col: str,
    value_col: str,
    window_days: int,
) -> DataFrame:
    """Add baseline_days, baseline_mean, baseline_stddev and excess over a trailing window.

    The window is measured in calendar days and excludes the current day. Missing and null days are
    ignored rather than treated as zero. A constant baseline has a standard deviation of exactly 0.
    ``excess`` is the current day's value minus the baseline mean.
    """
    window = (
        Window.partitionBy(*series)
        .orderBy(unix_date(date_col))
        .rangeBetween(-window_days, -1)
    )
    amount = cast_for_subtraction(daily_df, value_col)

    def build_stats(moments: Moments) -> Column:
        excess = moments.offset(amount) - moments.mean_offset
        return when(size("_earlier") > 0, array(moments.mean, moments.stddev, excess))

    stat_cols = ("baseline_mean", "baseline_stddev", "excess")
    return (
        daily_df.withColumn("_earlier", collect_list(amount).over(window))
        .withColumn("baseline_days", size("_earlier").cast("bigint"))
        .withColumn("_baseline", with_moments(col("_earlier"), build_stats))
        .withColumns({name: col("_baseline")[i] for i, name in enumerate(stat_cols)})
        .drop("_earlier", "_baseline")
    )


def is_outlier(
    value: Column, mean: Column, stddev: Column, sigmas: Column | int
) -> Column:
    """Return true if ``value`` is strictly more than ``sigmas`` standard deviations from ``mean``.

    Pass ``value`` and ``mean`` as offsets from a nearby origin, so that floating-point error does
    not flag a value that is exactly on the threshold.
    """
    return F.abs(value - mean) > stddev * sigmas * (1 + _ROUNDING_TOLERANCE)
