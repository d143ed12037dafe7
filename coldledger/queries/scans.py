"""Reports on warehouse scans and cycle times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldledger.analysis import cycle_times
from coldledger.feeds import WMS
from coldledger.metrics import kpis
from coldledger.metrics.parameters import DEFAULTS, Parameters
from coldledger.models import scans
from coldledger.operators.frames import select_for_report
from coldledger.queries.common import publish_model
from coldledger.references import WAREHOUSES
from coldledger.sources.tables import FeedTables


def wms_scan_fact(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the scan fact table, with UTC timestamps and local business dates."""
    tables = FeedTables(spark, tables_dir)
    fact = scans.wms_scan_fact(tables.staged(WMS), tables.reference(WAREHOUSES))
    return publish_model(tables, output_dir, "wms_scan_fact", fact).select(
        "scan_id",
        "warehouse_code",
        "order_number",
        "event_type",
        "event_ts",
        "event_ts_utc",
        "business_date",
        "missing_warehouse_reference",
    )


def warehouse_cycles(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the STAGE and DISPATCH scan pair for each order, warehouse and day."""
    tables = FeedTables(spark, tables_dir)
    return publish_model(
        tables, output_dir, "warehouse_cycles", _get_warehouse_cycles(tables)
    )


def kpi_cycle_median(
    spark: SparkSession, tables_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return the exact median cycle time and its coverage for each warehouse."""
    return select_for_report(
        kpis.cycle_median(
            _get_warehouse_cycles(FeedTables(spark, tables_dir)), parameters
        )
    )


def approx_cycle_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of cycle time for each warehouse."""
    return cycle_times.estimate_cycle_time_percentiles(
        _get_warehouse_cycles(FeedTables(spark, tables_dir))
    )


def cross_day_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report cycles missed by the same-day rule and their effect on each warehouse's median."""
    return cycle_times.cross_day_cycles(FeedTables(spark, tables_dir).staged(WMS))


def _get_warehouse_cycles(tables: FeedTables) -> DataFrame:
    return scans.warehouse_cycles(tables.staged(WMS))
