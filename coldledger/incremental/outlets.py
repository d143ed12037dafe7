"""Incremental updates to the outlet history from batches of landed CDC records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coldledger.feeds import OUTLETS
from coldledger.incremental.keys import IS_STAGED, upsert_keys, validated_feed_job
from coldledger.models.masters import outlet_history
from coldledger.storage.batches import Batch, Table

CHANGES = Table("outlet_changes", key=OUTLETS.key)
HISTORY = Table("outlet_history", key=(OUTLETS.entity,))


@validated_feed_job(OUTLETS)
def merge_history(batch: Batch, rows: DataFrame) -> None:
    """Rebuild validity intervals only for outlets that have added or retracted CDC records.

    Rebuilding from an outlet's full change log lets a late-arriving record split an interval,
    and restores a record that lost a tie-break if the winning record is retracted.
    """
    changes_df = upsert_keys(batch, CHANGES, rows, OUTLETS, *OUTLETS.attributes)
    affected_keys_df = batch.delete(HISTORY, changes_df)
    staged_df = batch.look_up(CHANGES, affected_keys_df).filter(IS_STAGED)
    columns = [*OUTLETS.key, *OUTLETS.attributes, *OUTLETS.provenance]
    batch.append(HISTORY, outlet_history(staged_df.select(*columns)))
