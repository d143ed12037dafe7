"""Detect entities with irregular CDC logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    greatest,
    lag,
    struct,
)

from coldledger.operators.sequences import assign_block_ids
from coldledger.storage.folders import materialise


def audit_change_logs(changes_df: DataFrame, block_rows: int = 65_536) -> DataFrame:
    """Find entities with tied or backdated changes, updates after a delete, or no initial insert.

    ``changes_df`` must have feed, entity, cdc_seq, cdc_ts and cdc_op, and is scanned three times.
    To handle skew, each entity's changes are processed in blocks of at most ``block_rows``, with
    state carried forward from earlier blocks. This avoids sorting a hot key in a single task,
    even if its cdc_seq never advances.
    """
    entity_key = ["feed", "entity"]
    blocks_df = materialise(
        assign_block_ids(
            changes_df, [*entity_key, "cdc_seq", "cdc_ts"], block_rows, "block"
        ),
        "change-blocks",
    )
    cdc_sort_key = struct("cdc_seq", "cdc_ts", "cdc_op")

    entity_window = Window.partitionBy(*entity_key).orderBy("block")
    prior_state_df = (
        blocks_df.groupBy(*entity_key, "block")
        .agg(
            F.max("cdc_ts").alias("newest"),
            F.max(cdc_sort_key)["cdc_op"].alias("last_op"),
        )
        .select(
            *entity_key,
            "block",
            F.max("newest")
            .over(_preceding_rows_window(entity_window))
            .alias("carried_newest"),
            lag("last_op").over(entity_window).alias("carried_op"),
        )
    )

    block_window = Window.partitionBy(*entity_key, "block").orderBy("cdc_seq", "cdc_ts")
    max_prior_ts = greatest(
        F.max("cdc_ts").over(_preceding_rows_window(block_window)), "carried_newest"
    )
    findings_df = (
        blocks_df.join(prior_state_df, [*entity_key, "block"])
        .withColumn("is_backdated", col("cdc_ts") < max_prior_ts)
        .withColumn(
            "previous_op", coalesce(lag("cdc_op").over(block_window), "carried_op")
        )
        .groupBy(*entity_key)
        .agg(
            expr("count(*) AS changes"),
            expr("count_if(is_backdated) AS backdated_changes"),
            expr("count_if(is_backdated AND cdc_op = 'D') AS stale_deletes"),
            expr(
                "count_if(previous_op = 'D' AND cdc_op = 'U') AS updates_after_delete"
            ),
            expr("any(previous_op IS NULL AND cdc_op <> 'I') AS starts_without_insert"),
        )
    )
    timestamp_counts_df = changes_df.groupBy(*entity_key).agg(
        count_distinct("cdc_ts").alias("instants")
    )
    return (
        findings_df.join(timestamp_counts_df, entity_key)
        .selectExpr(
            *entity_key,
            "changes",
            "changes - instants AS tied_changes",
            "backdated_changes",
            "stale_deletes",
            "updates_after_delete",
            "starts_without_insert",
        )
        .filter(
            "starts_without_insert OR tied_changes + backdated_changes + updates_after_delete > 0"
        )
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
