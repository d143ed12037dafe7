"""Arrival lag of POS sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff

from coldledger.models import sales


def compute_arrival_lag_distribution(lines: DataFrame) -> DataFrame:
    """Return line counts, gross sales and cumulative line share by channel and days of lag."""
    channel_window = Window.partitionBy("channel")
    cumulative_lines = F.sum("sales_lines").over(channel_window.orderBy("lag_days"))
    lag_days = datediff("ingest_date", "business_date").cast("bigint").alias("lag_days")
    return (
        lines.groupBy("channel", lag_days)
        .agg(*sales.get_measure_columns("sales_lines", "gross_sales_inr"))
        .withColumn(
            "cumulative_line_share",
            cumulative_lines / F.sum("sales_lines").over(channel_window),
        )
    )
