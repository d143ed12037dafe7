"""Current state and history from a staged CDC log with ``cdc_op``, ``cdc_ts`` and ``cdc_seq``.

Changes are ordered by source timestamp, with the sequence number as tiebreaker. The latest record
is selected by aggregation, so entities with many changes are reduced map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from coldledger.operators.sequences import with_lag_lead

CHANGE_COLUMNS = ("cdc_op", "cdc_ts", "cdc_seq")


def get_latest_changes(
    cdc_df: DataFrame, group_cols: Sequence[str], *extras: Column
) -> DataFrame:
    """Return the full latest CDC record for each group, plus any aggregates in ``extras``."""
    order_cols = [name for name in ("cdc_ts", "cdc_seq") if name not in group_cols]
    value_cols = [
        name for name in cdc_df.columns if name not in (*group_cols, *order_cols)
    ]
    latest_df = cdc_df.groupBy(*group_cols).agg(
        expr(f"max(struct({', '.join(order_cols + value_cols)})) AS _latest"), *extras
    )
    select_exprs = [
        name if name in group_cols else f"_latest.{name}" for name in cdc_df.columns
    ]
    return latest_df.selectExpr(
        *select_exprs, *latest_df.columns[len(group_cols) + 1 :]
    )


def get_active_entities(cdc_df: DataFrame, entity_key: str) -> DataFrame:
    """Return the latest CDC record for each entity, unless that record is a delete."""
    return get_latest_changes(cdc_df, [entity_key]).filter("cdc_op <> 'D'")


def versions(
    cdc_df: DataFrame, entity_key: str, previous: Sequence[str] = ()
) -> DataFrame:
    """Build SCD Type 2 history with one version per entity and source timestamp.

    Deletes are kept as versions flagged ``is_deleted``. ``valid_to`` is exclusive, and null for the
    latest version. Each column in ``previous`` also gets its value from the preceding version.
    """
    latest_df = get_latest_changes(cdc_df, [entity_key, "cdc_ts"])
    return (
        with_lag_lead(latest_df, entity_key, "cdc_ts", previous, following=["cdc_ts"])
        .withColumnRenamed("next_cdc_ts", "valid_to")
        .withColumns({"valid_from": col("cdc_ts"), "is_deleted": col("cdc_op") == "D"})
    )
