"""Incremental updates to the live orders table from batches of landed CDC records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from coldledger.feeds import ORDERS
from coldledger.incremental.keys import IS_STAGED, upsert_keys, validated_feed_job
from coldledger.models.orders import live_orders
from coldledger.storage.batches import Batch, Table

CHANGES = Table("order_changes", key=ORDERS.key)
LIVE_ORDERS = Table("live_orders", key=(ORDERS.entity,))
BATCH_REPORT = Table("batch_report")


@validated_feed_job(ORDERS)
def merge_orders(batch: Batch, rows: DataFrame) -> None:
    """Insert, update or delete the orders that have added or retracted CDC records.

    Superseded records are retained, because a late-arriving conflict may make one current again.
    """
    _merge(batch, rows)


@validated_feed_job(ORDERS)
def merge_and_report(batch: Batch, rows: DataFrame) -> None:
    """Merge orders as in ``merge_orders`` and append the batch's metrics to ``BATCH_REPORT``."""
    affected_keys_df, after_df = _merge(batch, rows)
    table_exists = batch.before.has(LIVE_ORDERS)
    before_df = (
        batch.before.look_up(LIVE_ORDERS, affected_keys_df)
        if table_exists
        else after_df.limit(0)
    )

    def select_versions(orders_df: DataFrame, alias: str) -> DataFrame:
        return orders_df.select(
            "order_number", struct("cdc_ts", "cdc_seq").alias(alias)
        )

    totals_df = batch.read(LIVE_ORDERS).selectExpr(
        "(count(*) AS live_orders, sum(comparable_order_value_inr) AS comparable_order_value_inr)"
    )
    report_df = (
        select_versions(before_df, "old")
        .join(select_versions(after_df, "new"), "order_number", "full")
        .selectExpr(
            "count_if(old IS NULL) AS inserted",
            "count_if(old <> new) AS updated",
            "count_if(new IS NULL) AS removed",
        )
        .select(lit(batch.name).alias("batch"), "*", totals_df.scalar().alias("book"))
    )
    batch.append(BATCH_REPORT, report_df.select("*", "book.*").drop("book"))


def _merge(batch: Batch, accepted_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply CDC records and return the affected order keys and their current live rows."""
    changes_df = upsert_keys(batch, CHANGES, accepted_df, ORDERS, *ORDERS.attributes)
    affected_keys_df = batch.delete(LIVE_ORDERS, changes_df)
    staged_df = batch.look_up(CHANGES, affected_keys_df).filter(IS_STAGED)
    current_df = live_orders(
        staged_df.select(*ORDERS.key, *ORDERS.attributes, *ORDERS.provenance)
    )
    return affected_keys_df, batch.append(LIVE_ORDERS, current_df)
