"""Incremental staging that produces the same result as staging the whole feed at once.

The stored table has one row for every key ever accepted. A key with conflicting payloads is kept
as a tombstone, so that a later duplicate cannot reinsert it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from coldledger.declarations import Feed
from coldledger.operators.key_filters import split_duplicate_candidates
from coldledger.operators.staging import summarise_keys
from coldledger.operators.validation import (
    filter_accepted,
    validate_rows,
    filter_rejected,
)
from coldledger.session import run_concurrently
from coldledger.storage.batches import Batch, Table
from coldledger.storage.folders import materialise, create_scratch_folder

QUARANTINE = Table("quarantine", key=("file_path",))

IS_STAGED = "conflict_batch IS NULL"


@dataclass(frozen=True)
class FeedJob:
    """A job that validates landed rows once, quarantines rejected rows and merges accepted ones.

    If ``raw_table`` is set, the full accepted rows are appended to it. Otherwise their payload
    hash, schema version and issues are dropped. If ``fields`` is set, only those attributes are
    retained, although all attributes are validated.
    """

    feed: Feed
    fold: Callable[..., None] | None = None
    fields: tuple[str, ...] = ()
    raw_table: Table | None = None

    def __call__(self, batch: Batch, landed_df: DataFrame, **reference_data) -> None:
        self.apply_checked(
            batch,
            self.receive(batch, validate_rows(landed_df, self.feed)),
            **reference_data,
        )

    def receive(
        self, batch: Batch, validated_df: DataFrame, carried: Sequence[str] = ()
    ) -> DataFrame:
        """Materialise the output of ``validate_rows`` once for reuse within the batch."""
        if self.raw_table is None:
            return self.store_checked(validated_df)
        columns = filter_accepted(validated_df).drop(*carried).columns
        return batch.append_split(self.raw_table, validated_df, "accepted", columns)

    def store_checked(self, validated_df: DataFrame) -> DataFrame:
        """Write the output of ``validate_rows`` to scratch storage, dropping unused columns.

        The data is partitioned by ``accepted`` so that the quarantine step reads only rejected rows.
        """
        validated_df = validated_df.drop("payload_hash", "schema_version", "issues")
        if self.fields:
            validated_df = validated_df.drop(
                *set(self.feed.attributes).difference(self.fields)
            )
        folder = (
            create_scratch_folder(validated_df.sparkSession, self.feed.short_name)
            / "rows"
        )
        return folder.write_table(validated_df, partition_by=["accepted"])

    def apply_checked(
        self, batch: Batch, validated_df: DataFrame, **reference_data
    ) -> None:
        """Merge the accepted rows returned by ``receive`` and quarantine the rejected ones."""
        rejected_df = filter_rejected(validated_df, self.feed).withColumn(
            "batch", lit(batch.name)
        )
        run_concurrently(
            batch.spark,
            lambda: self.fold
            and self.fold(batch, filter_accepted(validated_df), **reference_data),
            lambda: batch.append(QUARANTINE, rejected_df),
        )


def validated_feed_job(
    feed: Feed, fields: Sequence[str] = ()
) -> Callable[[Callable], FeedJob]:
    """Return a decorator that wraps a function of a batch and its accepted rows in a ``FeedJob``."""
    return lambda merge_fn: FeedJob(feed, merge_fn, tuple(fields))


def upsert_keys(
    batch: Batch, table: Table, accepted_df: DataFrame, feed: Feed, *fields: str
) -> DataFrame:
    """Upsert accepted rows into ``table`` by key, retaining ``fields``; return the changed rows.

    ``first_batch`` and ``conflict_batch`` record when a key first arrived and first conflicted.
    ``weight`` is the change's effect on the staged rows: 1 inserts the row, -1 retracts it, and 0
    does neither, because the key conflicted on arrival or was only duplicated in an earlier file.

    Materialise ``accepted_df`` first, since it is read repeatedly. Rows with a new, unique key are
    appended directly. Only the remaining rows are deduplicated and compared with the table.
    """
    value_columns = [*fields, *feed.provenance, "payload_digest"]
    accepted_df = accepted_df.selectExpr(*feed.key, *value_columns)
    table_exists = batch.before.has(table)
    existing_key_dfs = (
        [batch.before.keys_near(table, accepted_df.select(*feed.key))]
        if table_exists
        else []
    )
    duplicate_candidates_df, unique_df = split_duplicate_candidates(
        accepted_df, feed.key, *existing_key_dfs
    )
    incoming_df = summarise_keys(duplicate_candidates_df, feed)
    batch_name = lit(batch.name)
    weight_if_new = when(col("in_conflict"), 0).otherwise(1)
    tracking_columns = {
        "first_batch": batch_name,
        "conflict_batch": when(col("in_conflict"), batch_name),
        "weight": weight_if_new,
    }

    def build_inserts(summary_df: DataFrame) -> DataFrame:
        return summary_df.withColumns(tracking_columns).selectExpr(
            *feed.key, *value_columns, *tracking_columns
        )

    inserts_df = build_inserts(unique_df.withColumn("in_conflict", lit(False)))
    if not table_exists:
        return batch.append(table, build_inserts(incoming_df).unionByName(inserts_df))

    incoming_df = materialise(incoming_df, "arrived-keys")
    # Force a sort-merge join: parts that are small on disk can hold too many rows to broadcast.
    existing_df = batch.before.look_up(table, incoming_df.select(*feed.key)).hint(
        "merge"
    )
    is_new = isnull("first_batch")
    has_conflict = expr("in_conflict OR new.payload_digest <> old.payload_digest")
    landed_earlier = expr(
        "(new.file_path, new.file_row) < (old.file_path, old.file_row)"
    )
    old_row, new_row = (
        expr(f"struct({', '.join(f'{side}.{column}' for column in value_columns)})")
        for side in ("old", "new")
    )
    changes_df = batch.append(
        table,
        incoming_df.alias("new")
        .join(existing_df.alias("old"), list(feed.key), "left")
        .filter(is_new | (expr(IS_STAGED) & (has_conflict | landed_earlier)))
        .select(
            *feed.key,
            when(~is_new & has_conflict, old_row).otherwise(new_row).alias("kept"),
            coalesce("first_batch", batch_name).alias("first_batch"),
            when(has_conflict, batch_name).alias("conflict_batch"),
            when(is_new, weight_if_new)
            .when(has_conflict, -1)
            .otherwise(0)
            .alias("weight"),
        )
        .select(*feed.key, "kept.*", "first_batch", "conflict_batch", "weight")
        .unionByName(inserts_df),
    )
    batch.delete(table, changes_df.filter(col("first_batch") != batch_name))
    return changes_df
