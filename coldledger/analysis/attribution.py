"""Sales attribution by outlet channel and product category, using master data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, trunc

from coldledger.functions.arithmetic import sum_columns
from coldledger.models import sales
from coldledger.operators.interval_join import VersionIndex


def build_channel_matrix(
    lines_with_outlet: DataFrame, active_outlets: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by captured channel and by historical and current master channel.

    Pre-aggregating by outlet reduces the join input and avoids a distinct count of outlets.
    """
    outlet_sales = lines_with_outlet.groupBy(
        trunc("business_date", "month").alias("month"),
        col("channel").alias("captured_channel"),
        col("historical_outlet_channel").alias("historical_channel"),
        "outlet_code",
    ).agg(*sales.get_measure_columns("sales_lines", "gross_sales_inr"))
    current_channels = active_outlets.selectExpr(
        "outlet_code", "channel AS current_channel"
    )
    return (
        outlet_sales.join(current_channels, "outlet_code", "left")
        .fillna({"current_channel": sales.UNKNOWN})
        .groupBy("month", "captured_channel", "historical_channel", "current_channel")
        .agg(
            *sum_columns("sales_lines"),
            count("*").alias("outlets"),
            *sum_columns("gross_sales_inr"),
        )
    )


def sales_by_category(
    lines: DataFrame, product_history: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate sales and eaches by fiscal month and product category as of the time of sale.

    Lines outside the calendar are retained with a null fiscal year and month.
    """
    categories = product_history.filter("NOT is_deleted").select(
        "sku_code", "valid_from", "valid_to", "category"
    )
    measures = (
        "sales_lines",
        "gross_sales_inr",
        "units_eaches",
        "units_eligible_lines",
    )
    return (
        VersionIndex(categories, "sku_code")
        .join(lines, "event_ts")
        .fillna({"category": sales.UNKNOWN})
        .groupBy("business_date", "category")
        .agg(*sales.get_measure_columns(*measures))
        .join(calendar, col("business_date") == col("calendar_date"), "left")
        .groupBy("fiscal_year", "fiscal_month_no", "category")
        .agg(*sum_columns(*measures))
    )
