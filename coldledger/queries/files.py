"""Reports on landed files and partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldledger.feeds import FEEDS
from coldledger.models import files
from coldledger.quality.deliveries import schema_drift
from coldledger.queries import common
from coldledger.references import CALENDAR, MANIFEST
from coldledger.sources.tables import FeedTables
from coldledger.storage.warehouse import FILE_AUDIT


def file_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each readable file's schema version and its missing or extra columns."""
    schema_checks = files.check_schemas(
        FeedTables(spark, tables_dir).listing(*FEEDS), FEEDS
    )
    return schema_checks.filter("is_readable").select(
        "file_path",
        "feed",
        "partition_date",
        "schema_version",
        "missing_columns",
        "extra_columns",
        "schema_ok",
    )


def file_audit(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append every landed file to the file audit under a new run and return that run's rows."""
    audit = _get_current_run_audit(FeedTables(spark, tables_dir), output_dir)
    return audit.drop("missing_columns", "footer_rows", "read_error")


def schema_drift_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report when each column was added to or dropped from a feed's files."""
    return schema_drift(FeedTables(spark, tables_dir).listing(*FEEDS), FEEDS)


def feed_completeness(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the files and reconcile that run's audit against the manifest and the calendar."""
    tables = FeedTables(spark, tables_dir)
    audit = _get_current_run_audit(tables, output_dir)
    return files.feed_completeness(
        audit, tables.reference(MANIFEST), tables.reference(CALENDAR)
    )


def _get_current_run_audit(tables: FeedTables, output_dir: str | None) -> DataFrame:
    """Write the file audit and return only this run's rows. Earlier runs remain in storage."""
    with common.open_ingest_run(tables, output_dir) as run:
        run.write(FILE_AUDIT, common.audit_feed_files(tables, *FEEDS))
    return run.tables[FILE_AUDIT]
