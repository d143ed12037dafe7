"""Incremental updates to warehouse cycles from batches of landed scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coldledger.feeds import WMS
from coldledger.incremental.keys import IS_STAGED, upsert_keys, validated_feed_job
from coldledger.models import scans
from coldledger.storage.batches import Batch, Table

SCANS = Table("scans", key=WMS.key, sought_by=scans.CYCLE_GRAIN[:1])
CYCLES = Table("warehouse_cycles", key=scans.CYCLE_GRAIN)


@validated_feed_job(WMS)
def merge_cycles(batch: Batch, rows: DataFrame) -> None:
    """Recompute cycles for each order and day with an added or retracted STAGE or DISPATCH scan.

    Other scan types are stored too, since any of them can conflict with a boundary scan's ID.
    """
    scans_df = scans.with_local_date(rows)
    changes_df = upsert_keys(
        batch, SCANS, scans_df, WMS, *scans.CYCLE_GRAIN, "event_type", "event_ts"
    )
    is_boundary = col("event_type").isin(*scans.BOUNDARY_EVENTS)
    affected_keys_df = batch.delete(CYCLES, changes_df.filter(is_boundary))
    boundary_scans_df = (
        batch.look_up(SCANS, affected_keys_df).filter(IS_STAGED).filter(is_boundary)
    )
    batch.append(
        CYCLES, scans.pair_boundary_scans(boundary_scans_df, scans.CYCLE_GRAIN)
    )
