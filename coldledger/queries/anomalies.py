"""Daily sales anomaly and baseline reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coldledger.analysis import anomalies, expected_sales
from coldledger.feeds import POS
from coldledger.models import sales
from coldledger.operators.frames import select_for_report
from coldledger.operators.staging import stage
from coldledger.operators.validation import filter_accepted
from coldledger.queries.common import (
    completeness,
    get_lines_with_outlet,
    sales_lines,
    materialise_validated_rows,
)
from coldledger.sources.tables import FeedTables

FORECAST_START_DATE = date(2025, 12, 1)

_FLAG_COLUMNS = (
    "sales",
    "baseline_days",
    "baseline_mean",
    "baseline_stddev",
    "z_score",
)


def sales_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag daily channel sales over three standard deviations from the prior 28-day mean."""
    anomalies_df = sales.sales_anomalies(sales_lines(FeedTables(spark, tables_dir)))
    return select_for_report(
        anomalies_df, "business_date", "channel", *_FLAG_COLUMNS, "rule"
    )


def outlet_sales_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the ``sales_anomalies`` rule to each outlet's daily sales."""
    anomalies_df = sales.sales_anomalies(
        sales_lines(FeedTables(spark, tables_dir)), ["outlet_code"]
    )
    return select_for_report(
        anomalies_df, "outlet_code", "business_date", *_FLAG_COLUMNS
    )


def anomalies_with_feed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each channel sales anomaly with the delivery status of that day's POS partition."""
    tables = FeedTables(spark, tables_dir)
    validated_df = materialise_validated_rows(
        tables, POS, "channel", *sales.REVENUE_FIELDS
    )
    lines_df = sales.with_revenue(stage(filter_accepted(validated_df), POS))
    return select_for_report(
        anomalies.add_feed_status(lines_df, completeness(tables, POS, validated_df))
    )


def anomaly_threshold_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare anomaly flags across alternative baseline lengths and thresholds."""
    return anomalies.calibrate_thresholds(sales_lines(FeedTables(spark, tables_dir)))


def clipped_sales_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each outlet's daily sales baseline by three-sigma clipping until convergence."""
    daily_df = sales.build_daily_series(
        sales_lines(FeedTables(spark, tables_dir)), ["outlet_code"]
    )
    return expected_sales.compute_clipped_baseline(daily_df, ["outlet_code"])


def seasonal_sales_baseline(
    spark: SparkSession, tables_dir: str, cutoff: date = FORECAST_START_DATE
) -> DataFrame:
    """Compare sales per channel and warehouse with a weekday and trend forecast from ``cutoff``."""
    series_key = ["channel", "warehouse_code"]
    daily_df = sales.build_daily_series(
        get_lines_with_outlet(FeedTables(spark, tables_dir)), series_key
    )
    return expected_sales.fit_seasonal_baseline(daily_df, series_key, cutoff)
