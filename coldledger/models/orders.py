"""Current-state model for sales orders."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from coldledger.operators.changes import get_latest_changes

# The source system that overstates order values, and the factor it overstates them by.
UPLIFTED_SOURCE = "PARTNER_API"
UPLIFT = Decimal("1.085")

# Columns used to derive the comparable order value.
VALUE_COLUMNS = ("source_system", "order_value_gross")

_COMPARABLE_VALUE = "decimal(30,18)"


def current_orders(
    staged_changes: DataFrame, per: Sequence[str] = (), extras: Sequence[Column] = ()
) -> DataFrame:
    """Return the latest CDC record for each order and ``per`` group, including deleted orders.

    The ERP sometimes emits a delete with a stale timestamp. Such a delete is not the latest record
    by time, so it is detected by sequence number: it still marks the order as deleted, and sets
    ``deletion_timestamp_exception``. ``extras`` are additional aggregates over an order's changes.
    """
    last_delete_seq = F.max(when(col("cdc_op") == "D", col("cdc_seq"))).alias(
        "deletion_seq"
    )
    is_deleted = col("deletion_seq") >= col("cdc_seq")
    is_uplifted = col("source_system") == UPLIFTED_SOURCE
    divisor = when(is_uplifted, UPLIFT).otherwise(Decimal(1))
    comparable_value = col("order_value_gross").cast(_COMPARABLE_VALUE) / divisor
    latest_df = get_latest_changes(
        staged_changes, ["order_number", *per], last_delete_seq, *extras
    )
    return latest_df.withColumns(
        {
            "comparable_order_value_inr": comparable_value.cast(_COMPARABLE_VALUE),
            "has_adjustment": is_uplifted,
            "is_deleted": is_deleted.eqNullSafe(True),
            "deletion_timestamp_exception": is_deleted & (col("cdc_op") != "D"),
        }
    )


def live_orders(staged_changes: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the current orders, excluding deleted ones."""
    return current_orders(staged_changes, per).filter("NOT is_deleted")
