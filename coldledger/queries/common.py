"""Shared helpers for reports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from coldledger.declarations import Feed
from coldledger.feeds import OUTLETS, POS, PRODUCTS, TELEMETRY
from coldledger.models import cold_chain, files, finance, masters, sales
from coldledger.operators.frames import union_all
from coldledger.operators.staging import (
    get_conflicting_rows,
    get_payload_identity_columns,
    summarise_keys,
)
from coldledger.operators.validation import filter_accepted, get_validation_status
from coldledger.plans.build import publish, write_model
from coldledger.references import CALENDAR, CASE_FACTORS, FINANCE_REPORT, MANIFEST
from coldledger.session import parallel_map_to_dict
from coldledger.sources.tables import FeedTables
from coldledger.storage.folders import materialise, create_scratch_folder
from coldledger.storage.warehouse import Run, Warehouse


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, label: str
) -> str:
    """Return ``output_dir`` if set, otherwise the path of a new scratch folder."""
    return output_dir or create_scratch_folder(spark, label).path


def get_report_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Return the warehouse for report tables, isolated from any build in the same folder."""
    return Warehouse(
        spark, resolve_output_folder(spark, output_dir, "report")
    ).reports()


def open_ingest_run(
    tables: FeedTables, output_dir: str | None
) -> AbstractContextManager[Run]:
    """Open a run that ingests from ``tables`` and commits when the context exits."""
    return get_report_warehouse(tables.spark, output_dir).start_ingest(tables.location)


@contextmanager
def open_model_run(tables: FeedTables, output_dir: str | None) -> Iterator[Run]:
    """Open a run that publishes its tables on exit, provided they pass the invariant checks."""
    with get_report_warehouse(tables.spark, output_dir).start_run(
        tables.location
    ) as run:
        yield run
        publish(run)


def publish_model(
    tables: FeedTables, output_dir: str | None, name: str, df: DataFrame
) -> DataFrame:
    """Publish a single model the same way a build does and return the written table."""
    with open_model_run(tables, output_dir) as run:
        write_model(run, name, df)
    return run.tables[name].selectExpr(*df.columns)


def get_staged_changes(tables: FeedTables, feed: Feed, *columns: str) -> DataFrame:
    """Select the key, CDC operation and given columns from a staged change log."""
    return tables.staged(feed).selectExpr(*feed.key, "cdc_op", *columns)


def sales_lines(tables: FeedTables) -> DataFrame:
    """Return staged POS lines with business date and gross and net sales."""
    return sales.with_revenue(tables.staged(POS))


def get_outlet_versions(tables: FeedTables) -> DataFrame:
    """Return the outlet history with only the attributes needed for sales."""
    return masters.outlet_history(
        get_staged_changes(tables, OUTLETS, "channel", "warehouse_code")
    )


def get_lines_with_outlet(tables: FeedTables) -> DataFrame:
    """Enrich ``sales_lines`` with the outlet's channel and warehouse as of the time of sale."""
    return sales.with_outlet(
        sales_lines(tables), sales.index_outlets(get_outlet_versions(tables))
    )


def build_full_sales_fact(
    tables: FeedTables, staged_df: DataFrame, history_df: DataFrame | None = None
) -> DataFrame:
    """Build the sales fact enriched with all reference data.

    Pass ``history_df`` to reuse the result of ``get_outlet_versions``.
    """
    history_df = get_outlet_versions(tables) if history_df is None else history_df
    products_df = masters.current_products(get_staged_changes(tables, PRODUCTS))
    factors_df = tables.reference(CASE_FACTORS)
    return sales.sales_fact(staged_df, history_df, products_df, factors_df)


def materialise_validated_rows(
    tables: FeedTables, feed: Feed, *columns: str
) -> DataFrame:
    """Materialise a projection of a feed's validated rows for reports that scan them repeatedly.

    Includes the columns required for staging, ``accepted`` and any additional ``columns``.
    """
    selected_columns = [
        *get_payload_identity_columns(feed),
        *feed.provenance,
        "accepted",
        *columns,
    ]
    return materialise(
        tables.checked(feed).selectExpr(*selected_columns), feed.short_name
    )


def get_accepted_lines(tables: FeedTables, *columns: str) -> DataFrame:
    """Validate POS lines once and return the accepted ones with their amounts and ``columns``."""
    return filter_accepted(
        materialise_validated_rows(
            tables, POS, "channel", *sales.REVENUE_FIELDS, *columns
        )
    )


def materialise_key_summary(accepted_df: DataFrame) -> DataFrame:
    """Materialise the POS key summary so downstream steps share a single aggregation by key."""
    folder = create_scratch_folder(accepted_df.sparkSession, "line-keys") / "rows"
    return folder.write_table(
        summarise_keys(accepted_df, POS), partition_by=["in_conflict"]
    )


def build_finance_bridge(
    tables: FeedTables, accepted_df: DataFrame, key_summary_df: DataFrame | None = None
) -> DataFrame:
    """Build the finance reconciliation for the accepted POS lines.

    Pass ``key_summary_df`` to reuse the result of ``materialise_key_summary``.
    """
    key_summary_df = (
        materialise_key_summary(accepted_df)
        if key_summary_df is None
        else key_summary_df
    )
    return finance.finance_reconciliation(
        accepted_df,
        key_summary_df.filter("NOT in_conflict"),
        get_conflicting_rows(accepted_df, key_summary_df, POS),
        tables.reference(FINANCE_REPORT),
        tables.reference(CALENDAR),
    )


def readings(tables: FeedTables) -> DataFrame:
    """Build the telemetry fact from staged readings."""
    return cold_chain.telemetry_fact(tables.staged(TELEMETRY))


def get_readings_with_duplicates(tables: FeedTables) -> DataFrame:
    """Build the telemetry fact without deduplication, avoiding one shuffle.

    Use only for results that duplicate readings cannot affect.
    """
    return cold_chain.telemetry_fact(tables.accepted(TELEMETRY))


def find_gateway_gaps(tables: FeedTables) -> DataFrame:
    """Find gateway gaps, counting readings in one scan for both gateways and the file audit."""
    readings_df = cold_chain.telemetry_fact(tables.checked(TELEMETRY))
    counts_df = readings_df.groupBy(
        "file_path", "accepted", "gateway_id", "reading_date"
    ).count()
    counts_df = materialise(counts_df, "gateway-days")
    completeness_df = completeness(tables, TELEMETRY, counts_df, col("count"))
    return cold_chain.gateway_gaps(
        counts_df.filter("accepted"), tables.reference(CALENDAR), completeness_df
    )


def audit_feed_files(tables: FeedTables, *feeds: Feed) -> DataFrame:
    """Build the file audit for the given feeds."""

    def count_rows(feed: Feed) -> DataFrame:
        return files.count_rows_per_file(
            get_validation_status(tables.landed(feed), feed), feed
        )

    counts_by_feed = parallel_map_to_dict(tables.spark, count_rows, feeds)
    return files.audit_files(
        tables.listing(*feeds), union_all(counts_by_feed.values()), feeds
    )


def completeness(
    tables: FeedTables, feed: Feed, validated_df: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Compute a feed's partition completeness from its materialised validation results."""
    counts_df = files.count_rows_per_file(validated_df, feed, weight)
    audit_df = files.audit_files(tables.listing(feed), counts_df, [feed])
    references = tables.reference(MANIFEST), tables.reference(CALENDAR)
    return files.feed_completeness(audit_df, *references).filter(
        col("feed") == feed.name
    )
