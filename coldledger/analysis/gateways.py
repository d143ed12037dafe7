"""Gateway outage detection and activity sessionization.

Both use at most a few rows per gateway and calendar day, so window partitions stay small
regardless of how many readings a gateway sends.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, lag

from coldledger.operators.sequences import assign_run_ids, is_within_gap

SESSION_GAP = timedelta(hours=24)


def find_outages(gaps: DataFrame) -> DataFrame:
    """Group each gateway's consecutive missing dates into outages and count the confirmed days."""
    window = Window.partitionBy("gateway_id").orderBy("missing_date")
    is_consecutive = lag("missing_date").over(window) + 1 == col("missing_date")
    is_confirmed = col("gap_status") == "GATEWAY_SILENCE"
    return (
        assign_run_ids(gaps, window, is_consecutive, "outage")
        .groupBy("gateway_id", "outage")
        .agg(
            F.min("missing_date").alias("first_date"),
            F.max("missing_date").alias("last_date"),
            count("*").alias("gap_days"),
            count_if(is_confirmed).alias("confirmed_days"),
            every(is_confirmed).alias("fully_confirmed"),
        )
        .drop("outage")
    )


def aggregate_daily_activity(readings: DataFrame) -> DataFrame:
    """Aggregate readings into one activity interval per gateway and day.

    This is safe because a gap within one day is too short to end a session.
    """
    return (
        readings.groupBy("gateway_id", "reading_date")
        .agg(
            F.min("corrected_ts").alias("first_seen"),
            F.max("corrected_ts").alias("last_seen"),
            count("*").alias("readings"),
        )
        .drop("reading_date")
    )


def merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge intervals or existing sessions that overlap or are at most ``SESSION_GAP`` apart."""
    window = Window.partitionBy("gateway_id").orderBy("first_seen")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    is_same_session = is_within_gap(
        SESSION_GAP, F.max("last_seen").over(preceding_window), col("first_seen")
    )
    return (
        assign_run_ids(intervals, window, is_same_session, "session")
        .groupBy("gateway_id", "session")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("readings").alias("readings"),
        )
        .drop("session")
    )
