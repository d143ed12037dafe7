"""Outlet and product dimensions, rebuilt from their staged CDC logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coldledger.operators import changes


def outlet_history(staged_changes: DataFrame) -> DataFrame:
    """Build each outlet's validity intervals, with the previous channel and CDC operation."""
    history = changes.versions(
        staged_changes, "outlet_code", previous=["channel", "cdc_op"]
    )
    return history.withColumnRenamed("previous_cdc_op", "previous_operation")


def active_outlets(staged_changes: DataFrame) -> DataFrame:
    """Return the current attributes of every outlet whose latest change is not a delete."""
    current = changes.get_active_entities(staged_changes, "outlet_code")
    return current.selectExpr("*", "cdc_ts AS valid_from")


def build_product_history(staged_changes: DataFrame) -> DataFrame:
    """Build each product's validity intervals."""
    return changes.versions(staged_changes, "sku_code")


def current_products(staged_changes: DataFrame) -> DataFrame:
    """Return the current attributes of every product whose latest change is not a delete."""
    return changes.get_active_entities(staged_changes, "sku_code")
