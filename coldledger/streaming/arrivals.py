"""Watch a folder for new files and run an incremental job on each micro-batch.

The stream contains only file metadata. Each micro-batch processes its files the same way as a
build: it validates their columns and Parquet pages, audits them, rejects invalid files entirely,
and preserves every column of the valid files in the payload.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr
from pyspark.sql.streaming import StreamingQuery

from coldledger.declarations import Feed
from coldledger.incremental.keys import FeedJob
from coldledger.models.files import audit_files, count_rows_per_file
from coldledger.session import run_concurrently, apply_default_conf
from coldledger.sources import deliveries, provenance
from coldledger.storage.batches import Batch, BatchStore, Table
from coldledger.storage.folders import Folder, materialise

FILE_AUDIT = Table("file_audit")


@dataclass(frozen=True)
class Arrivals:
    """A stream of a feed's ``files`` as they arrive in an input folder."""

    feed: Feed
    inbox: Folder
    files: DataFrame


def read_arrivals(
    spark: SparkSession, path: str, feed: Feed, files_per_batch: int = 1000
) -> Arrivals:
    """Stream the Parquet files found recursively under ``path``, each once it is non-empty.

    ``path`` can be the feed's landing folder, or hold files that already have provenance columns.
    """
    input_folder = Folder(apply_default_conf(spark), path)
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path STRING, modificationTime TIMESTAMP_LTZ, length BIGINT, content BINARY"
        )
        .options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
        .option("pathGlobFilter", "*.parquet")
        .load(input_folder.path)
        .select(
            lit(feed.name).alias("feed"),
            substr("path", lit(len(input_folder.absolute_path) + 2)).alias("name"),
            col("length").alias("byte_count"),
            provenance.file_path(col("path")).alias("file_path"),
        )
    )
    return Arrivals(feed, input_folder, files_df)


def start_stream(
    arrivals: Arrivals,
    store: BatchStore,
    job: FeedJob,
    interval: str | None = None,
    **references,
) -> StreamingQuery:
    """Start a query that applies each micro-batch of files to the store exactly once.

    The query triggers every ``interval``, or processes the available files and stops if none is
    given. The checkpoint is kept in the store, so a restarted query resumes. Spark may then replay
    the last micro-batch, which the store detects by its batch ID.
    """
    feed, folder = arrivals.feed, arrivals.inbox
    if job.feed is not feed:
        raise ValueError(
            f"The job takes {job.feed.name}, but the arrivals are {feed.name}"
        )

    def process_batch(batch: Batch, files_df: DataFrame) -> None:
        listing = materialise(
            deliveries.inspect_files(folder, files_df, gathered=feed), "arrivals"
        )
        usable_files = deliveries.filter_usable_files(listing, feed)
        input_df = deliveries.checked_rows(folder, usable_files, feed)
        checked_df = job.receive(batch, input_df, carried=[deliveries.ARRIVED_IN])

        def write_audit() -> None:
            status_df = checked_df.selectExpr(
                f"{deliveries.ARRIVED_IN} AS file_path", "accepted"
            )
            audit_df = audit_files(
                listing, count_rows_per_file(status_df, feed), [feed]
            )
            stored_df = batch.append(
                FILE_AUDIT, audit_df.withColumn("batch", lit(batch.name))
            )
            deliveries.require_unchanged(stored_df)

        df = checked_df.drop(deliveries.ARRIVED_IN)
        run_concurrently(
            batch.spark, lambda: job.apply_checked(batch, df, **references), write_audit
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        arrivals.files.writeStream.option(
            "checkpointLocation", (store.root / "checkpoint").path
        )
        .foreachBatch(
            lambda df, batch_id: store.apply(f"stream-{batch_id}", process_batch, df)
        )
        .trigger(**trigger)
        .start()
    )
