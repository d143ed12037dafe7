"""Streaming jobs for POS lines: continuous validation and running daily sales totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from coldledger.feeds import POS
from coldledger.incremental.keys import QUARANTINE, FeedJob
from coldledger.incremental.sales import update_running_totals
from coldledger.models import sales
from coldledger.operators.frames import union_all
from coldledger.operators.interval_join import VersionIndex
from coldledger.storage.batches import BatchStore, Table
from coldledger.streaming.arrivals import Arrivals, start_stream

RAW_LINES = Table(POS.raw_table)


def ingest(
    arrivals: Arrivals, store: BatchStore, interval: str | None = None
) -> StreamingQuery:
    """Write each incoming line once: to ``RAW_LINES`` if valid, otherwise to the quarantine."""
    return start_stream(arrivals, store, FeedJob(POS, raw_table=RAW_LINES), interval)


def daily_sales(
    arrivals: Arrivals,
    store: BatchStore,
    interval: str | None = None,
    *,
    outlet_history: DataFrame | VersionIndex,
) -> StreamingQuery:
    """Maintain running totals per day, channel and warehouse. Late lines are never dropped.

    To reuse the same history across stream starts, pass the result of ``sales.index_outlets``.
    """
    is_indexed = isinstance(outlet_history, VersionIndex)
    outlet_index = outlet_history if is_indexed else sales.index_outlets(outlet_history)
    return start_stream(
        arrivals, store, update_running_totals, interval, outlets=outlet_index
    )


def summarise_ingest(store: BatchStore) -> DataFrame:
    """Return row counts and gross sales per ingest date for the data written by ``ingest``."""
    snapshot = store.snapshot()
    accepted_df = sales.with_revenue(snapshot.read(RAW_LINES))
    rejected_df = snapshot.read(QUARANTINE).selectExpr(
        "partition_date AS ingest_date", "reasons"
    )
    return (
        union_all(
            [
                accepted_df.select("ingest_date", "issues", "gross_sales_inr"),
                rejected_df,
            ]
        )
        .groupBy("ingest_date")
        .agg(
            count("issues").alias("accepted_rows"),
            count("reasons").alias("quarantined_rows"),
            count_if(col("issues").contains("NEGATIVE_REVIEW:")).alias("review_rows"),
            *sales.get_measure_columns("gross_sales_inr"),
        )
    )
