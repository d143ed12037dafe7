"""Reports on landed row validation and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coldledger.declarations import Feed
from coldledger.feeds import CDC_FEEDS, FEEDS, POS, TELEMETRY, WMS
from coldledger.operators.changes import CHANGE_COLUMNS
from coldledger.operators.frames import select_for_report, union_all
from coldledger.operators.validation import filter_accepted, get_rejected_rows
from coldledger.plans.ingest import load_rows, write_quarantine
from coldledger.quality import deliveries, replay
from coldledger.queries.common import open_ingest_run
from coldledger.session import parallel_map_to_dict
from coldledger.sources.tables import FeedTables
from coldledger.storage.folders import materialise
from coldledger.storage.warehouse import QUARANTINE

_VALIDATION_COLUMNS = ("accepted", "errors", "issues")


def ingest_pos_rows(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load POS lines into the raw and quarantine tables; return per-row validation results."""
    (lines,) = _ingest_feeds(FeedTables(spark, tables_dir), output_dir, POS)
    return select_for_report(
        lines,
        *POS.provenance,
        "schema_version",
        *POS.key,
        "outlet_code",
        "channel",
        "sku_code",
        "event_ts",
        "quantity",
        "uom",
        "unit_price",
        "discount_amount",
        "tax_amount",
        *_VALIDATION_COLUMNS,
    )


def ingest_telemetry_rows(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load telemetry into the raw and quarantine tables; return per-row validation results."""
    (readings,) = _ingest_feeds(FeedTables(spark, tables_dir), output_dir, TELEMETRY)
    return select_for_report(
        readings,
        *TELEMETRY.provenance,
        "device_id",
        "telemetry_vendor",
        "firmware_version",
        "warehouse_code",
        "gateway_id",
        "reading_ts",
        "temp_value",
        "temp_unit",
        "humidity_pct",
        "door_open_flag",
        "battery_pct",
        *_VALIDATION_COLUMNS,
    )


def ingest_wms_rows(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load WMS scans into the raw and quarantine tables; return per-row validation results."""
    (scans,) = _ingest_feeds(FeedTables(spark, tables_dir), output_dir, WMS)
    return select_for_report(
        scans,
        *WMS.provenance,
        "scan_id",
        "warehouse_code",
        "event_type",
        "order_number",
        "sku_code",
        "qty_cases",
        "dock_door",
        "event_ts",
        *_VALIDATION_COLUMNS,
    )


def ingest_erp_changes(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CDC feeds into the raw and quarantine tables; return per-row validation results."""
    change_logs = _ingest_feeds(FeedTables(spark, tables_dir), output_dir, *CDC_FEEDS)
    return union_all(
        changes.select(
            lit(feed.name).alias("feed"),
            *feed.provenance,
            col(feed.entity).alias("entity"),
            *CHANGE_COLUMNS,
            *_VALIDATION_COLUMNS,
        )
        for feed, changes in zip(CDC_FEEDS, change_logs, strict=True)
    )


def quarantine_rejected_rows(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append all feeds' rejected rows to the quarantine under a new run and read them back."""
    tables = FeedTables(spark, tables_dir)
    rejected_by_feed = parallel_map_to_dict(
        spark, lambda feed: get_rejected_rows(tables.landed(feed), feed), FEEDS
    )
    with open_ingest_run(tables, output_dir) as run:
        write_quarantine(run, rejected_by_feed.values())
    return run.tables[QUARANTINE].select(
        "feed", "file_path", "file_row", "reasons", "payload"
    )


def replay_quarantined_rows(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected POS lines; report which are recovered by upper-casing channel and UOM."""
    tables = FeedTables(spark, tables_dir)
    corrections = {"channel": replay.ascii_upper_case, "uom": replay.ascii_upper_case}
    with open_ingest_run(tables, output_dir) as run:
        write_quarantine(run, [get_rejected_rows(tables.landed(POS), POS)])
        replayed = replay.replay_quarantine(run.tables[QUARANTINE], POS, corrections)
        recovered_table_name = f"recovered_{POS.short_name}"
        replayed = run.write_split(recovered_table_name, replayed, "accepted", True)
        run.narrow(recovered_table_name, filter_accepted(replayed).schema)
    return replayed.selectExpr(
        "file_path",
        "file_row",
        *corrections,
        "errors_before",
        "errors AS errors_after",
        "accepted AS recovered",
    )


def validation_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise how often and when each validation error and warning occurs in each feed."""
    tables = FeedTables(spark, tables_dir)
    return deliveries.reason_summary(parallel_map_to_dict(spark, tables.checked, FEEDS))


def payload_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each landed row's payload hash, copy count and first-occurrence flag."""
    return deliveries.count_copies(
        _materialise_payload_hashes(FeedTables(spark, tables_dir))
    )


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find files that partly or fully duplicate the rows of earlier files."""
    return deliveries.resent_files(
        _materialise_payload_hashes(FeedTables(spark, tables_dir))
    )


def approx_feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile missing values and approximate cardinality for each feed's raw columns."""
    tables = FeedTables(spark, tables_dir)
    profiles = parallel_map_to_dict(
        spark, lambda feed: deliveries.column_profile(tables.landed(feed), feed), FEEDS
    )
    return union_all(profiles.values())


def _materialise_payload_hashes(tables: FeedTables) -> DataFrame:
    landed_by_feed = parallel_map_to_dict(tables.spark, tables.landed, FEEDS)
    payload_hashes = union_all(
        deliveries.hash_payloads(df, feed) for feed, df in landed_by_feed.items()
    )
    return materialise(payload_hashes, "payload-hashes")


def _ingest_feeds(
    tables: FeedTables, output_dir: str | None, *feeds: Feed
) -> list[DataFrame]:
    with open_ingest_run(tables, output_dir) as run:
        return list(load_rows(run, tables, feeds).values())
