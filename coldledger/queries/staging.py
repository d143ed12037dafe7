"""Reports on duplicates and key conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coldledger.feeds import CDC_FEEDS, FEEDS, KEYED_FEEDS, POS, TELEMETRY, WMS
from coldledger.models import conflicts
from coldledger.operators.frames import select_for_report, union_all
from coldledger.quality import deliveries
from coldledger.quality.change_logs import audit_change_logs
from coldledger.queries.common import materialise_validated_rows
from coldledger.session import parallel_map_to_dict
from coldledger.sources.tables import FeedTables
from coldledger.storage.folders import materialise


def stage_pos_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return deduplicated transaction lines, excluding keys with conflicting payloads."""
    return select_for_report(
        FeedTables(spark, tables_dir).staged(POS),
        *POS.key,
        "basket_id",
        "outlet_code",
        "channel",
        "sku_code",
        "event_ts",
        "quantity",
        "uom",
        "unit_price",
        "discount_amount",
        "tax_amount",
        "ingest_date",
        "file_path",
        "file_row",
    )


def stage_telemetry_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return valid, deduplicated telemetry readings."""
    return select_for_report(
        FeedTables(spark, tables_dir).staged(TELEMETRY),
        *TELEMETRY.provenance,
        "device_id",
        "telemetry_vendor",
        "firmware_version",
        "warehouse_code",
        "gateway_id",
        "reading_ts",
        "temp_value",
        "temp_unit",
    )


def stage_wms_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return deduplicated warehouse scans, excluding keys with conflicting payloads."""
    return select_for_report(
        FeedTables(spark, tables_dir).staged(WMS),
        "scan_id",
        "warehouse_code",
        "event_type",
        "order_number",
        "sku_code",
        "qty_cases",
        "dock_door",
        "event_ts",
        "dt",
        "file_path",
        "file_row",
    )


def stage_erp_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return deduplicated changes from all CDC feeds, excluding keys with conflicting payloads."""
    tables = FeedTables(spark, tables_dir)
    return union_all(
        changes.select(
            lit(feed.name).alias("feed"),
            col(feed.entity).alias("entity"),
            "cdc_ts",
            "cdc_seq",
            "cdc_op",
            "extract_date",
            "file_path",
            "file_row",
        )
        for feed, changes in parallel_map_to_dict(
            spark, tables.staged, CDC_FEEDS
        ).items()
    )


def key_conflict_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the business keys that were excluded because their payloads differ."""
    tables = FeedTables(spark, tables_dir)
    return conflicts.key_conflict_report(
        parallel_map_to_dict(spark, tables.accepted, KEYED_FEEDS)
    )


def conflict_field_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which raw columns cause the key conflicts in each feed."""
    tables = FeedTables(spark, tables_dir)
    causes = parallel_map_to_dict(
        spark,
        lambda feed: deliveries.conflict_causes(tables.landed(feed), feed),
        KEYED_FEEDS,
    )
    return union_all(causes.values())


def feed_row_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count landed rows per feed and day as rejected, duplicate, conflicting or staged."""
    tables = FeedTables(spark, tables_dir)
    funnels = parallel_map_to_dict(
        spark,
        lambda feed: deliveries.row_funnel(
            materialise_validated_rows(tables, feed), feed
        ),
        FEEDS,
    )
    return union_all(funnels.values())


def change_log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find outlets, products and orders with tied, backdated or out-of-order changes."""
    changes = stage_erp_changes(spark, tables_dir).drop(
        "extract_date", "file_path", "file_row"
    )
    return audit_change_logs(materialise(changes, "changes"))
