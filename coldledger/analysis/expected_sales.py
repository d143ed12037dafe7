"""Daily sales baselines using sigma clipping and day-of-week seasonality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bit_or,
    col,
    collect_list,
    count_if,
    datediff,
    expr,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    weekday,
    when,
)

from coldledger.models.sales import ANOMALY_Z_THRESHOLD
from coldledger.operators.baselines import cast_for_subtraction, with_moments

_ALL_WEEKDAYS = 0b1111111


def compute_clipped_baseline(
    daily_sales: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of ``sales`` for each series.

    A series has one value per calendar day, so it fits in a small array. Clipping iterates within
    that row until no more outliers are removed, which avoids a shuffle per iteration.
    """

    def clip_outliers(state: Column, _: Column) -> Column:
        values = state["kept"]
        inliers = with_moments(
            values,
            lambda moments: F.filter(
                values, lambda value: ~moments.rule_out(value, ANOMALY_Z_THRESHOLD)
            ),
        )
        next_state = _clipping_state(inliers, size(values), state["removals"] + 1)
        return when(size(values) == state["size_before"], state).otherwise(next_state)

    # Every iteration except the last removes a value, so the array size bounds the iteration count.
    final_state = aggregate(
        "amounts", _clipping_state(col("amounts"), lit(0), lit(-1)), clip_outliers
    )
    baseline_stats = with_moments(
        col("settled.kept"),
        lambda moments: struct(
            moments.mean.alias("baseline_mean"), moments.stddev.alias("baseline_stddev")
        ),
    )
    return (
        daily_sales.dropna(subset="sales")
        .groupBy(*series_keys)
        .agg(
            sort_array(collect_list(cast_for_subtraction(daily_sales, "sales"))).alias(
                "amounts"
            )
        )
        .withColumn("settled", final_state)
        .withColumn("moments", baseline_stats)
        .selectExpr(
            *series_keys,
            "bigint(size(amounts)) AS observed_days",
            "bigint(size(settled.kept)) AS kept_days",
            "bigint(settled.removals) AS rounds",
            "moments.*",
        )
    )


def fit_seasonal_baseline(
    daily_sales: DataFrame, series_keys: Sequence[str], cutoff: date
) -> DataFrame:
    """Predict ``expected_sales`` from ``cutoff`` onward using a least-squares fit to earlier days.

    The model has an intercept per weekday and a shared slope. Centring days and sales by weekday
    eliminates the intercepts, so the slope is a ratio of two sums. Series with fewer than two
    training days for any weekday are excluded.
    """
    series_window = Window.partitionBy(*series_keys)
    weekday_window = Window.partitionBy(*series_keys, weekday("business_date"))
    day, sales = col("day"), col("sales")
    is_training = day < 0
    day_offset = day - col("mean_day")
    slope = try_divide(
        F.sum(when(is_training, day_offset * (sales - col("mean_sales")))).over(
            series_window
        ),
        F.sum(when(is_training, day_offset * day_offset)).over(series_window),
    )
    weekday_bit = expr(
        "IF(weekday_count >= 2, shiftleft(1, weekday(business_date)), 0)"
    )
    return (
        daily_sales.dropna(subset="sales")
        .withColumns(
            {
                "sales": sales.cast("double"),
                "day": datediff("business_date", lit(cutoff)),
            }
        )
        .withColumns(
            {
                "weekday_count": count_if(is_training).over(weekday_window),
                "mean_day": avg(when(is_training, day)).over(weekday_window),
                "mean_sales": avg(when(is_training, sales)).over(weekday_window),
            }
        )
        .withColumns(
            {
                "expected_sales": col("mean_sales") + slope * day_offset,
                "training_days": count_if(is_training).over(series_window),
                "weekdays": bit_or(weekday_bit).over(series_window),
            }
        )
        .filter(~is_training & (col("weekdays") == _ALL_WEEKDAYS))
        .select(
            *series_keys, "business_date", "sales", "expected_sales", "training_days"
        )
    )


def _clipping_state(
    inliers: Column, previous_size: Column, removal_rounds: Column
) -> Column:
    return struct(
        inliers.alias("kept"),
        previous_size.alias("size_before"),
        removal_rounds.alias("removals"),
    )
