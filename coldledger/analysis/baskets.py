"""Distinct basket counts, which are non-additive because baskets can span days and channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    count,
    date_format,
    expr,
    hll_union_agg,
)

from coldledger.feeds import CHANNELS
from coldledger.functions.arithmetic import sum_columns
from coldledger.functions.sketches import distinct_sketch, estimate_distinct
from coldledger.functions.sqltext import literals
from coldledger.models import sales


def build_daily_sketches(lines: DataFrame) -> DataFrame:
    """Return the line count and a mergeable HLL sketch of baskets per business date and channel."""
    return lines.groupBy("business_date", "channel").agg(
        *sales.get_measure_columns("sales_lines"),
        distinct_sketch("basket_id").alias("baskets"),
    )


def estimate_basket_counts(daily_sketches: DataFrame) -> DataFrame:
    """Return line and approximate basket counts by month and channel, with ``ALL`` subtotals."""
    return (
        daily_sketches.withColumn("period", date_format("business_date", "yyyy-MM"))
        .cube("period", "channel")
        .agg(
            *sum_columns("sales_lines"),
            estimate_distinct(hll_union_agg("baskets")).alias("approx_baskets"),
        )
        .fillna("ALL", ["period", "channel"])
    )


def count_baskets_by_span(lines: DataFrame) -> DataFrame:
    """Count baskets by the number of business dates and channels they span.

    ``overcount`` is the amount by which summed counts per day and channel exceed the true count.
    """
    channel_bit = expr(
        f"shiftleft(1, int(array_position(array({literals(CHANNELS)}), channel)))"
    )
    return (
        lines.dropna(subset="basket_id")
        .groupBy("basket_id", "business_date")
        .agg(
            bit_or(channel_bit).alias("channel_bits"),
            *sales.get_measure_columns("sales_lines"),
        )
        .groupBy("basket_id")
        .agg(
            count("*").alias("days"),
            bit_count(bit_or("channel_bits")).cast("bigint").alias("channels"),
            (F.sum(bit_count("channel_bits")) - 1).alias("overcount"),
            *sum_columns("sales_lines"),
        )
        .groupBy("days", "channels")
        .agg(count("*").alias("baskets"), *sum_columns("sales_lines", "overcount"))
    )
