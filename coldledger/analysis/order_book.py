"""Order reconciliation with warehouse scans, delivery performance and month-end snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    last_day,
    lead,
    max_by,
    struct,
    trunc,
    when,
)

from coldledger.feeds import ORDERS
from coldledger.functions.arithmetic import percentage, sum_columns
from coldledger.functions.timekeeping import business_date
from coldledger.models import orders, scans
from coldledger.models.calendar import month_ends


def reconcile_with_scans(
    current_orders: DataFrame, staged_scans: DataFrame
) -> DataFrame:
    """Full outer join ERP orders with warehouse scans and assign each order a match status."""
    dispatch_date = when(col("event_type") == "DISPATCH", col("business_date"))
    scan_summary = (
        scans.with_local_date(staged_scans)
        .groupBy("order_number")
        .agg(
            count("*").alias("scans"),
            count(dispatch_date).alias("dispatch_scans"),
            F.min(dispatch_date).alias("first_dispatch_date"),
        )
    )
    is_dispatched = col("dispatch_scans") > 0
    status = (
        when(isnull("is_deleted"), "UNKNOWN_ORDER")
        .when(col("is_deleted") & is_dispatched, "DELETED_BUT_DISPATCHED")
        .when(col("is_deleted"), "DELETED")
        .when(col("scans") == 0, "NOT_SCANNED")
        .when(~is_dispatched, "NOT_DISPATCHED")
        .otherwise("DISPATCHED")
    )
    return (
        current_orders.join(scan_summary, "order_number", "full")
        .fillna(0, ["scans", "dispatch_scans"])
        .select(
            "order_number",
            status.alias("match_status"),
            "order_status",
            "comparable_order_value_inr",
            "scans",
            "dispatch_scans",
            "first_dispatch_date",
        )
    )


def build_month_end_snapshots(
    accepted_changes: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate live orders by source and status, using the changes extracted by each month end.

    Duplicates and conflicts are resolved once, giving each change an interval of months in which
    it had no conflict. Among an order's changes with the same interval, only the latest change and
    the last delete affect its state, so only those are exploded over the interval's month ends.
    """
    fields = ["cdc_op", "order_status", *orders.VALUE_COLUMNS]
    key_window = Window.partitionBy(*ORDERS.key).orderBy("landed_by")
    is_conflict_free = F.min("lowest").over(key_window) == F.max("highest").over(
        key_window
    )
    in_interval_sql = (
        "day -> day >= landed_by AND (next_landing IS NULL OR day < next_landing)"
    )
    change = struct("cdc_ts", "cdc_seq", *fields)
    delete_seq = when(col("cdc_op") == "D", col("cdc_seq"))
    as_of_changes = (
        accepted_changes.groupBy(
            *ORDERS.key, last_day("extract_date").alias("landed_by")
        )
        .agg(
            *(F.max(name).alias(name) for name in fields),
            F.min("payload_digest").alias("lowest"),
            F.max("payload_digest").alias("highest"),
        )
        .withColumns(
            {
                "undisputed": is_conflict_free,
                "next_landing": lead("landed_by").over(key_window),
            }
        )
        .filter("undisputed")
        .groupBy(ORDERS.entity, "landed_by", "next_landing")
        .agg(array(F.max(change), max_by(change, delete_seq)).alias("deciding"))
        .select("*", inline(array_distinct(array_compact("deciding"))))
        .withColumn("month_ends", month_ends(calendar))
        .selectExpr(
            *ORDERS.key,
            *fields,
            f"explode(filter(month_ends, {in_interval_sql})) AS as_of",
        )
    )
    return (
        orders.live_orders(as_of_changes, per=["as_of"])
        .groupBy("as_of", "source_system", "order_status")
        .agg(
            count("*").alias("orders"),
            F.sum("order_value_gross").alias("recorded_order_value_inr"),
            *sum_columns("comparable_order_value_inr"),
        )
    )


def delivery_performance(staged_changes: DataFrame) -> DataFrame:
    """Compute on-time delivery metrics for live orders by requested delivery month.

    The denominator of ``on_time_pct`` is all orders due, so undelivered orders lower it. It uses
    the first change to status DELIVERED and is null for months with no delivered orders. A dispatch
    does not confirm delivery, but a late dispatch confirms a miss, giving the rate an upper bound.
    """

    def get_first_status_date(status: str) -> Column:
        first_ts = F.min(when(col("order_status") == status, col("cdc_ts")))
        return business_date(first_ts).alias(f"{status.lower()}_on")

    due_date = col("requested_delivery_date")
    is_late = coalesce("delivered_on", "dispatched_on") > due_date
    on_time_pct = when(
        col("delivered_orders") > 0, percentage("on_time_orders", "orders_due")
    )
    milestones = [
        get_first_status_date("DELIVERED"),
        get_first_status_date("DISPATCHED"),
    ]
    return (
        orders.current_orders(staged_changes, extras=milestones)
        .filter(~col("is_deleted") & due_date.isNotNull())
        .groupBy(trunc(due_date, "month").alias("month"))
        .agg(
            count("*").alias("orders_due"),
            count("delivered_on").alias("delivered_orders"),
            count_if(col("delivered_on") <= due_date).alias("on_time_orders"),
            count("dispatched_on").alias("dispatched_orders"),
            count_if(col("dispatched_on") <= due_date).alias("dispatched_in_time"),
            (count("*") - count_if(is_late)).alias("not_known_late"),
        )
        .withColumns(
            {
                "on_time_pct": on_time_pct,
                "delivery_coverage_pct": percentage("delivered_orders", "orders_due"),
                "on_time_ceiling_pct": percentage("not_known_late", "orders_due"),
            }
        )
    )
