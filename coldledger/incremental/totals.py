"""Incremental updates to stored aggregates without rescanning the source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from coldledger.storage.batches import Batch, Table
from coldledger.storage.folders import materialise


def merge_deltas(
    batch: Batch,
    table: Table,
    deltas_df: DataFrame,
    merge_aggs: Sequence[Column],
    keep: str = "true",
) -> None:
    """Merge per-key deltas into ``table`` using the aggregate expressions ``merge_aggs``.

    Only keys in ``deltas_df`` are written. Keys whose new totals fail the ``keep`` filter are deleted.
    """
    deltas_df = materialise(deltas_df, "deltas")
    if batch.before.has(table):
        affected_keys_df = batch.delete(table, deltas_df)
        deltas_df = deltas_df.unionByName(batch.before.look_up(table, affected_keys_df))
    batch.append(table, deltas_df.groupBy(*table.key).agg(*merge_aggs).filter(keep))
