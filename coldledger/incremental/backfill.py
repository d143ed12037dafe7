"""Idempotent backfill of landed rows through an incremental job, ingesting each source file once.

The store tracks the files processed by each batch. Rerunning a month is a no-op unless new files
have landed in it, in which case they are applied as a separate batch.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last_day, lit, substring_index, trunc

from coldledger.declarations import Feed
from coldledger.incremental.keys import QUARANTINE
from coldledger.session import run_concurrently
from coldledger.sources.tables import FeedTables
from coldledger.storage.batches import Batch, BatchStore, Job, Table
from coldledger.storage.folders import materialise, scratch_scope

SOURCE_FILES = Table("source_files", sought_by=("file_path",))

# Name of the batch that initialises empty tables when a feed has no rows yet.
NO_MONTH = "none"


def apply_new_files(
    store: BatchStore,
    batch_name: str,
    job: Job,
    landed_df: DataFrame,
    feed: Feed,
    files_df: DataFrame | None = None,
) -> bool:
    """Apply the landed rows as batch ``batch_name``; return False if this is a no-op.

    If that batch was already applied, only unprocessed files are applied, as a batch named
    ``<batch_name>+<position>``. A file that has gained rows is reprocessed: the job treats its
    earlier rows as duplicates, and their quarantine entries are replaced.

    Pass the ``landed_files`` manifest for exactly these rows as ``files_df`` to avoid an extra scan.
    """
    files_df = _count_rows(landed_df, feed) if files_df is None else files_df
    applied_batches = store.applied()
    is_rerun = batch_name in applied_batches

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        if is_rerun:
            batch.delete(QUARANTINE, files_df)
        run_concurrently(
            store.spark,
            lambda: job(batch, batch_df),
            lambda: batch.append(SOURCE_FILES, files_df),
        )

    with scratch_scope():
        if is_rerun:
            files_df = _find_new_files(store, materialise(files_df, "offered-files"))
            min_path, max_path = files_df.agg(
                F.min("file_path"), F.max("file_path")
            ).first()
            if min_path is None:
                return False
            in_range_df = landed_df.filter(col("file_path").between(min_path, max_path))
            landed_df = in_range_df.join(files_df, "file_path", "left_semi")
            batch_name = f"{batch_name}+{len(applied_batches) + 1:08d}"
        return store.apply(batch_name, process_batch, landed_df)


def landed_files(tables: FeedTables, feed: Feed) -> DataFrame:
    """Materialise a manifest of the feed's files, partition dates and row counts in one scan."""
    return materialise(_count_rows(tables.landed(feed), feed), "landed-files")


def list_landed_months(
    tables: FeedTables, feed: Feed, files_df: DataFrame | None = None
) -> list[date]:
    """Return the first day of each month that has landed rows, in ascending order.

    Pass the ``landed_files`` manifest as ``files_df`` to avoid scanning the feed.
    """
    source_df = tables.landed(feed) if files_df is None else files_df
    months_df = source_df.select(trunc(feed.partition_column, "month")).distinct()
    return sorted(row[0] for row in months_df.collect())


def apply_monthly_batches(
    store: BatchStore,
    job: Job,
    tables: FeedTables,
    feed: Feed,
    months: Iterable[date],
    files_df: DataFrame | None = None,
) -> None:
    """Apply each month's unprocessed files as a batch named after the month's first day.

    If the ``landed_files`` manifest is passed as ``files_df``, only the job scans a month's rows.
    """
    landed_df = tables.landed(feed)
    for month in months:
        in_month = col(feed.partition_column).between(month, last_day(lit(month)))
        month_files_df = None if files_df is None else files_df.filter(in_month)
        apply_new_files(
            store,
            month.isoformat(),
            job,
            landed_df.filter(in_month),
            feed,
            month_files_df,
        )
    if not store.applied():
        store.apply(NO_MONTH, job, landed_df.limit(0))


def parse_batch_month(batch_column: str) -> Column:
    """Parse the month from a column of batch names generated by ``apply_monthly_batches``."""
    return substring_index(batch_column, "+", 1).try_cast("date")


def _count_rows(landed_df: DataFrame, feed: Feed) -> DataFrame:
    return landed_df.groupBy("file_path", feed.partition_column).agg(
        count("*").alias("rows")
    )


def _find_new_files(store: BatchStore, files_df: DataFrame) -> DataFrame:
    snapshot = store.snapshot()
    if not snapshot.has(SOURCE_FILES):
        return files_df
    new_files_df = files_df.join(
        snapshot.look_up(SOURCE_FILES, files_df), files_df.columns, "left_anti"
    )
    return materialise(new_files_df, "unseen-files")
