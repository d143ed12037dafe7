"""Reports on sales: the fact table, the daily mart, the governed metrics and attribution."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coldledger.analysis import attribution, baskets, lateness, returns
from coldledger.feeds import OUTLETS, POS, PRODUCTS
from coldledger.functions.parsing import trimmed_match_prefilter
from coldledger.metrics import kpis
from coldledger.metrics.parameters import DEFAULTS, Parameters
from coldledger.models import masters, sales
from coldledger.models.calendar import get_previous_quarter_days
from coldledger.operators.frames import select_for_report, union_all
from coldledger.operators.staging import stage, stage_landed
from coldledger.operators.validation import get_accepted_rows
from coldledger.quality import references
from coldledger.queries import common
from coldledger.references import CALENDAR, CASE_FACTORS
from coldledger.sources.tables import FeedTables
from coldledger.storage.folders import materialise

# Default as-of dates for the quarterly report.
QUARTER_REPORT_DATES = (date(2025, 11, 15), date(2026, 1, 1))

FACT_COLUMNS = (
    *POS.key,
    "outlet_code",
    "sku_code",
    "channel",
    "business_date",
    "gross_sales_inr",
    "net_sales_inr",
    "units_eaches",
    "unit_status",
    "historical_outlet_channel",
    "warehouse_code",
    "missing_outlet_reference",
    "missing_current_product_reference",
    "late_arrival",
)


def sales_fact(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sales fact table and return its derived columns. Fails on duplicate lines."""
    tables = FeedTables(spark, tables_dir)
    fact = common.build_full_sales_fact(tables, stage_landed(tables.landed(POS), POS))
    return select_for_report(
        common.publish_model(tables, output_dir, "sales_fact", fact), *FACT_COLUMNS
    )


def sales_daily(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return sales and coverage per day, channel and warehouse."""
    tables = FeedTables(spark, tables_dir)
    lines = sales.with_units(
        common.get_lines_with_outlet(tables), tables.reference(CASE_FACTORS)
    )
    return select_for_report(
        common.publish_model(
            tables, output_dir, "sales_daily", sales.sales_daily(lines)
        )
    )


def kpi_sales_by_channel(
    spark: SparkSession, tables_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return gross and net sales, distinct baskets and line coverage by channel."""
    lines = common.get_lines_with_outlet(FeedTables(spark, tables_dir))
    return select_for_report(kpis.sales_by_channel(lines, parameters))


def kpi_fiscal_quarter_sales(
    spark: SparkSession,
    tables_dir: str,
    parameters: Parameters = DEFAULTS,
    as_of_dates: Sequence[date] = QUARTER_REPORT_DATES,
) -> DataFrame:
    """Return gross sales by channel for the fiscal quarter before each as-of date.

    Only quarters that the calendar fully covers are reported.
    """
    tables = FeedTables(spark, tables_dir)
    daily_sales = _aggregate_daily(
        _get_filtered_lines(tables, parameters), "gross_sales_inr"
    )
    calendar = tables.reference(CALENDAR)
    quarter_days = union_all(
        get_previous_quarter_days(calendar, as_of) for as_of in as_of_dates
    )
    return select_for_report(kpis.sales_in_quarters(daily_sales, quarter_days))


def kpi_confirmed_units(
    spark: SparkSession, tables_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return confirmed units in eaches by channel, with the share of convertible lines."""
    tables = FeedTables(spark, tables_dir)
    lines = sales.with_units(
        _get_filtered_lines(tables, parameters), tables.reference(CASE_FACTORS)
    )
    return select_for_report(
        kpis.confirmed_units(_aggregate_daily(lines, *kpis.UNIT_MEASURES), parameters)
    )


def kpi_sales_trace(
    spark: SparkSession, tables_dir: str, lookup_key: str | None = None
) -> DataFrame:
    """Trace one transaction's lines to their source rows. Defaults to the lowest transaction ID."""
    tables = FeedTables(spark, tables_dir)

    def stage_transaction(txn_id: str) -> DataFrame:
        candidates = get_accepted_rows(
            tables.landed(POS).filter(trimmed_match_prefilter("txn_id", txn_id)), POS
        )
        return materialise(
            stage(candidates.filter(col("txn_id") == txn_id), POS), "traced-lines"
        )

    target_txn_id = (
        kpis.first_transaction(tables.accepted(POS))
        if lookup_key is None
        else lookup_key
    )
    lines = stage_transaction(target_txn_id)
    if lookup_key is None and lines.isEmpty():
        # Stage the whole feed only when every line of the lowest ID has a key conflict.
        target_txn_id = kpis.first_transaction(tables.staged(POS))
        lines = stage_transaction(target_txn_id)

    changes = tables.accepted(OUTLETS).join(lines, "outlet_code", "left_semi")
    changes = stage(changes, OUTLETS).select(
        *OUTLETS.key, "cdc_op", "channel", "warehouse_code"
    )
    lines = sales.with_outlet(
        lines, sales.index_outlets(masters.outlet_history(changes))
    )
    lines = sales.with_units(sales.with_revenue(lines), tables.reference(CASE_FACTORS))
    return select_for_report(
        kpis.sales_trace(lines, Parameters(lookup_key=target_txn_id))
    )


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distribution of POS line arrival lag in days, per channel."""
    return select_for_report(
        lateness.compute_arrival_lag_distribution(
            common.sales_lines(FeedTables(spark, tables_dir))
        )
    )


def channel_attribution_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return sales by captured channel and the outlet's historical and current master channels."""
    tables = FeedTables(spark, tables_dir)
    outlets = masters.active_outlets(
        common.get_staged_changes(tables, OUTLETS, "channel")
    )
    return select_for_report(
        attribution.build_channel_matrix(common.get_lines_with_outlet(tables), outlets)
    )


def sales_by_historical_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return sales and eaches by fiscal month and the product's category at the time of sale."""
    tables = FeedTables(spark, tables_dir)
    lines = sales.with_units(common.sales_lines(tables), tables.reference(CASE_FACTORS))
    history = masters.build_product_history(
        common.get_staged_changes(tables, PRODUCTS, "category")
    )
    return select_for_report(
        attribution.sales_by_category(lines, history, tables.reference(CALENDAR))
    )


def approx_basket_counts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a basket sketch per day and channel, and estimate counts from the sketches alone."""
    tables = FeedTables(spark, tables_dir)
    with common.open_model_run(tables, output_dir) as run:
        run.write(
            "basket_summaries", baskets.build_daily_sketches(common.sales_lines(tables))
        )
    return baskets.estimate_basket_counts(run.tables["basket_summaries"])


def basket_span_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count baskets spanning multiple days or channels, and the overcount they cause in rollups."""
    return baskets.count_baskets_by_span(
        common.sales_lines(FeedTables(spark, tables_dir))
    )


def negative_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise returns and unexplained negative values per outlet and month, with gross sales."""
    return select_for_report(
        returns.summarise_negative_lines(
            common.sales_lines(FeedTables(spark, tables_dir))
        )
    )


def case_pack_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find products with a missing or conflicting approved case factor, and the affected eaches."""
    tables = FeedTables(spark, tables_dir)
    products = masters.current_products(
        common.get_staged_changes(tables, PRODUCTS, "case_pack")
    )
    factors = tables.reference(CASE_FACTORS)
    return select_for_report(
        references.find_case_pack_gaps(tables.staged(POS), factors, products)
    )


def _get_filtered_lines(tables: FeedTables, parameters: Parameters) -> DataFrame:
    """Return the filtered sales lines. Outlets are joined only when filtering by warehouse."""
    lines = (
        common.get_lines_with_outlet(tables)
        if parameters.warehouse
        else common.sales_lines(tables)
    )
    return parameters.narrow(lines)


def _aggregate_daily(lines: DataFrame, *measures: str) -> DataFrame:
    return lines.groupBy("business_date", "channel").agg(
        *sales.get_measure_columns(*measures)
    )
