"""Incremental updates to sales lines and daily sales from batches of landed POS lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc, when

from coldledger.feeds import POS
from coldledger.functions.arithmetic import sum_columns
from coldledger.incremental.keys import IS_STAGED, upsert_keys, validated_feed_job
from coldledger.incremental.totals import merge_deltas
from coldledger.models import sales
from coldledger.operators.interval_join import VersionIndex
from coldledger.operators.staging import get_payload_identity_columns
from coldledger.storage.batches import Batch, Table
from coldledger.storage.folders import materialise

LINES = Table("sales_lines", key=POS.key)
COUNTED_LINES = Table("counted_lines", key=POS.key)
RUNNING_TOTALS = Table("running_sales", key=sales.DAILY_GRAIN)
LINES_BY_MONTH = Table(
    "staged_lines",
    key=POS.key,
    partition_by=("business_month",),
    sought_by=("business_date",),
)
DAILY_MART = Table(
    "sales_daily", key=("business_date",), partition_by=("business_date",)
)


@validated_feed_job(POS)
def merge_lines(batch: Batch, rows: DataFrame) -> None:
    """Insert new lines into ``LINES``, ignore duplicates, and retract conflicting lines."""
    derived_columns = ["business_date", "gross_sales_inr", "net_sales_inr"]
    upsert_keys(
        batch, LINES, sales.with_revenue(rows), POS, *POS.attributes, *derived_columns
    )


def get_line_states(lines_df: DataFrame) -> DataFrame:
    """Return each key in ``LINES`` as LIVE with its values, or RETRACTED with null values."""
    value_columns = ("business_date", "channel", "gross_sales_inr")
    return lines_df.selectExpr(
        *POS.key,
        f"IF({IS_STAGED}, 'LIVE', 'RETRACTED') AS line_state",
        "first_batch",
        "conflict_batch",
        *(f"IF({IS_STAGED}, {column}, NULL) AS {column}" for column in value_columns),
    )


@validated_feed_job(POS, fields=(*sales.REVENUE_FIELDS, "outlet_code", "channel"))
def update_running_totals(batch: Batch, rows: DataFrame, outlets: VersionIndex) -> None:
    """Add new lines to ``RUNNING_TOTALS`` and subtract lines retracted by a conflict.

    Each line is stored with the warehouse it was aggregated under, so a retraction always applies
    to the original group. Totals use exact decimals, so rounding errors do not accumulate.
    """
    lines_df = sales.with_revenue(sales.with_outlet(rows, outlets))
    count_column_by_amount = {
        "gross_sales_inr": "revenue_eligible_lines",
        "net_sales_inr": "net_eligible_lines",
    }
    value_columns = [*sales.DAILY_GRAIN, *count_column_by_amount]
    lines_df = materialise(
        lines_df.select(
            *get_payload_identity_columns(POS), *POS.provenance, *value_columns
        ),
        "lines",
    )
    changes_df = upsert_keys(batch, COUNTED_LINES, lines_df, POS, *value_columns)
    delta_aggs = [F.sum("weight").alias("sales_lines")]
    merge_aggs = sum_columns("sales_lines", *count_column_by_amount.values())
    for amount, count_column in count_column_by_amount.items():
        delta_aggs.append(
            expr(f"sum(IF({amount} IS NULL, 0, weight)) AS {count_column}")
        )
        delta_aggs.append(expr(f"sum(IF(weight > 0, {amount}, -{amount})) AS {amount}"))
        merge_aggs.append(when(F.sum(count_column) > 0, F.sum(amount)).alias(amount))
    deltas_df = (
        changes_df.filter("weight <> 0").groupBy(*sales.DAILY_GRAIN).agg(*delta_aggs)
    )
    merge_deltas(batch, RUNNING_TOTALS, deltas_df, merge_aggs, keep="sales_lines > 0")


@validated_feed_job(POS)
def refresh_mart(
    batch: Batch, rows: DataFrame, outlets: VersionIndex, case_factors: DataFrame
) -> None:
    """Recompute only the ``DAILY_MART`` date partitions that have added or retracted lines."""
    business_month = trunc("business_date", "month")
    lines_df = sales.with_revenue(rows).withColumn("business_month", business_month)
    fields = [*sales.REVENUE_FIELDS, "outlet_code", "channel", "sku_code", "uom"]
    fields += ["business_date", "business_month"]
    changes_df = upsert_keys(batch, LINES_BY_MONTH, lines_df, POS, *fields)

    affected_dates_df = batch.delete(DAILY_MART, changes_df)
    months = [
        row[0] for row in affected_dates_df.select(business_month).distinct().collect()
    ]
    affected_lines_df = batch.look_up(LINES_BY_MONTH, affected_dates_df).filter(
        col("business_month").isin(months)
    )
    enriched_df = sales.with_outlet(affected_lines_df.filter(IS_STAGED), outlets)
    mart_df = sales.sales_daily(
        sales.with_units(sales.with_revenue(enriched_df), case_factors)
    )
    batch.append(DAILY_MART, mart_df.hint("rebalance", "business_date"))


def find_restatements(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two snapshots of the daily mart and classify the change in each group."""

    def select_metrics(mart_df: DataFrame, suffix: str) -> DataFrame:
        return mart_df.selectExpr(
            *sales.DAILY_GRAIN,
            f"sales_lines AS lines_{suffix}",
            f"gross_sales_inr AS gross_{suffix}",
        )

    change_type = (
        when(col("lines_before") == 0, "ADDED")
        .when(col("lines_after") == 0, "REMOVED")
        .when(
            expr("lines_before = lines_after AND gross_before <=> gross_after"),
            "UNCHANGED",
        )
        .otherwise("RESTATED")
    )
    return (
        select_metrics(before_df, "before")
        .join(select_metrics(after_df, "after"), list(sales.DAILY_GRAIN), "full")
        .fillna(0, ["lines_before", "lines_after"])
        .select(
            *sales.DAILY_GRAIN,
            "lines_before",
            "lines_after",
            "gross_before",
            "gross_after",
            change_type.alias("change_type"),
        )
    )
