"""Warehouse scans normalised to UTC, and STAGE-to-DISPATCH cycle times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, struct, when
from pyspark.sql.types import StringType

from coldledger.functions import timekeeping
from coldledger.functions.parsing import is_populated

CYCLE_GRAIN = ("order_number", "warehouse_code", "business_date")
BOUNDARY_EVENTS = ("STAGE", "DISPATCH")


def with_local_date(scans: DataFrame) -> DataFrame:
    """Add ``business_date`` in the warehouse's local time."""
    return scans.withColumn("business_date", col("event_ts").cast("date"))


def wms_scan_fact(staged_scans: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Build the scan fact, converting local timestamps to UTC using each warehouse's time zone.

    Unknown warehouses and those without a time zone default to the business time zone. A non-IANA
    zone name produces a null UTC timestamp instead of falling back to the default.
    """
    default_zone = lit(timekeeping.BUSINESS_ZONE)
    declared_zone = col("timezone")
    site_zone = when(~expr(is_populated("timezone", StringType())), default_zone).when(
        timekeeping.is_iana_zone(warehouses.sparkSession, declared_zone), declared_zone
    )
    sites_df = warehouses.select(
        "warehouse_code", struct(site_zone.alias("zone")).alias("site")
    )
    is_unknown_site = col("site").isNull()
    zone = when(is_unknown_site, default_zone).otherwise(col("site.zone"))
    return (
        with_local_date(staged_scans)
        .join(sites_df, "warehouse_code", "left")
        .withColumns(
            {
                "event_ts_utc": timekeeping.local_to_instant(col("event_ts"), zone),
                "missing_warehouse_reference": is_unknown_site,
            }
        )
        .drop("site")
    )


def pair_boundary_scans(scans: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Pair each group's first STAGE and DISPATCH scans and derive the cycle status and duration."""
    stage_ts, dispatch_ts = (
        when(col("event_type") == event, col("event_ts")) for event in BOUNDARY_EVENTS
    )
    status = (
        when(cycle_duration_micros().isNull(), "MISSING_BOUNDARY")
        .when(cycle_duration_micros() < 0, "NEGATIVE_DURATION")
        .when(greatest("stage_scans", "dispatch_scans") > 1, "AMBIGUOUS_BOUNDARY")
        .otherwise("ELIGIBLE")
    )
    return (
        scans.groupBy(*grain)
        .agg(
            F.min(stage_ts).alias("staged_at"),
            F.min(dispatch_ts).alias("dispatched_at"),
            count(stage_ts).alias("stage_scans"),
            count(dispatch_ts).alias("dispatch_scans"),
        )
        .withColumn("cycle_status", status)
        .withColumn(
            "cycle_minutes", eligible_duration_micros() / timekeeping.MICROS_PER_MINUTE
        )
    )


def warehouse_cycles(scans: DataFrame) -> DataFrame:
    """Return one cycle per order, warehouse and local date. Cycles never span dates or sites."""
    return pair_boundary_scans(with_local_date(scans), CYCLE_GRAIN)


def cycle_duration_micros() -> Column:
    """Return the exact wall-clock microseconds from ``staged_at`` to ``dispatched_at``."""
    return timekeeping.wall_clock_micros(col("staged_at"), col("dispatched_at"))


def eligible_duration_micros() -> Column:
    """Return the duration in microseconds for eligible cycles, and null otherwise."""
    return when(col("cycle_status") == "ELIGIBLE", cycle_duration_micros())
