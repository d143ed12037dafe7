"""Feed completeness context and threshold calibration for the advisory three-sigma rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from coldledger.feeds import POS
from coldledger.models import sales
from coldledger.models.files import with_partition_status


def add_feed_status(lines: DataFrame, completeness: DataFrame) -> DataFrame:
    """Return daily sales anomalies per channel with that day's POS partition status.

    An incomplete partition may explain the anomaly.
    """
    daily_sales = sales.build_daily_series(
        lines, ["channel"], *sales.get_measure_columns("sales_lines", "late_lines")
    )
    anomalies = sales.with_z_scores(daily_sales, ["channel"]).filter(sales.is_anomaly())
    return with_partition_status(anomalies, completeness, POS, "business_date").select(
        "business_date",
        "channel",
        "sales",
        "z_score",
        when(col("z_score") > 0, "SPIKE").otherwise("DIP").alias("direction"),
        "completeness_status",
        (~col("completeness_status").eqNullSafe("COMPLETE")).alias("feed_suspect"),
        "sales_lines",
        "late_lines",
    )


def calibrate_thresholds(
    lines: DataFrame,
    window_sizes: Sequence[int] = (14, 28, 56),
    sigmas: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Count the days flagged per channel for each baseline window size and sigma threshold."""
    daily_sales = sales.build_daily_series(lines, ["channel"])
    for window_days in window_sizes:
        stats = struct(
            lit(window_days).cast("bigint").alias("window_days"),
            "baseline_mean",
            "baseline_stddev",
            "z_score",
        )
        daily_sales = sales.with_z_scores(
            daily_sales, ["channel"], window_days
        ).withColumn(f"after_{window_days}", stats)
    window_stats = array(*(f"after_{window_days}" for window_days in window_sizes))
    is_flagged = sales.is_anomaly(col("sigmas"))
    return (
        daily_sales.select("channel", "sales", inline(window_stats))
        .withColumn("sigmas", explode(lit(list(sigmas)).cast("array<bigint>")))
        .groupBy("channel", "window_days", "sigmas")
        .agg(
            count("z_score").alias("tested_days"),
            count_if(is_flagged & (col("z_score") > 0)).alias("spike_days"),
            count_if(is_flagged & (col("z_score") < 0)).alias("dip_days"),
        )
        .withColumn("flag_rate", expr("try_divide(spike_days + dip_days, tested_days)"))
    )
