"""Reports on van temperatures and gateways."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coldledger.analysis import excursion_risk, gateways, temperatures
from coldledger.metrics import kpis
from coldledger.metrics.parameters import DEFAULTS, Parameters
from coldledger.models import cold_chain
from coldledger.operators.frames import select_for_report
from coldledger.queries import common
from coldledger.sources.tables import FeedTables
from coldledger.storage.folders import materialise

SCORING_START_TS = datetime(2025, 12, 1, tzinfo=UTC)


def telemetry_fact(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish readings in Celsius with corrected timestamps and return their derived values."""
    tables = FeedTables(spark, tables_dir)
    return select_for_report(
        common.publish_model(
            tables, output_dir, "telemetry_fact", common.readings(tables)
        ),
        "file_path",
        "file_row",
        "device_id",
        "warehouse_code",
        "gateway_id",
        "telemetry_vendor",
        "temp_value",
        "resolved_unit",
        "unit_resolution_method",
        "temperature_c",
        "corrected_ts",
        "reading_date",
        "is_excursion",
        "is_below_band",
    )


def cold_chain_daily(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return reading, excursion and correction counts by day, warehouse and vendor."""
    tables = FeedTables(spark, tables_dir)
    daily_df = cold_chain.cold_chain_daily(common.readings(tables))
    return common.publish_model(tables, output_dir, "cold_chain_daily", daily_df)


def kpi_excursion_rate(
    spark: SparkSession, tables_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Compute the share of valid readings above 8 C by month and vendor."""
    daily_df = cold_chain.cold_chain_daily(
        common.readings(FeedTables(spark, tables_dir))
    )
    return select_for_report(kpis.excursion_rate(daily_df, parameters))


def naive_vs_normalised_excursions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the excursions detected with and without temperature unit conversion."""
    return select_for_report(
        temperatures.compare_unit_conversion(
            common.readings(FeedTables(spark, tables_dir))
        )
    )


def approx_temperature_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate temperature percentiles per month and warehouse."""
    return temperatures.estimate_monthly_percentiles(
        common.readings(FeedTables(spark, tables_dir))
    )


def excursion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group each device's consecutive excursion readings into episodes."""
    readings_df = common.get_readings_with_duplicates(FeedTables(spark, tables_dir))
    return temperatures.find_excursion_episodes(readings_df)


def trip_excursions_by_carrier(
    spark: SparkSession, tables_dir: str, carriers: DataFrame | None = None
) -> DataFrame:
    """Report inferred trips with excursions by month and carrier.

    The carrier is UNKNOWN unless the device is mapped in ``carriers``.
    """
    readings_df = common.get_readings_with_duplicates(FeedTables(spark, tables_dir))
    return select_for_report(
        temperatures.compute_trip_excursion_rates(readings_df, carriers)
    )


def excursion_risk_model(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = SCORING_START_TS,
) -> DataFrame:
    """Train the risk model on readings before ``cutoff``, save it and score the remainder."""
    tables = FeedTables(spark, tables_dir)
    readings_df = common.get_readings_with_duplicates(tables)
    examples_df = materialise(
        excursion_risk.build_training_examples(readings_df), "risk-examples"
    )
    with common.open_model_run(tables, output_dir) as run:
        model_dir = run.folder("excursion_risk_model").path
        excursion_risk.train(examples_df, cutoff, model_dir)
    scored_df = excursion_risk.score(
        examples_df.filter(col("corrected_ts") >= cutoff), model_dir
    )
    return scored_df.drop("next_corrected_ts")


def gateway_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report days with no readings from an active gateway, and whether each gap is confirmed."""
    return common.find_gateway_gaps(FeedTables(spark, tables_dir))


def gateway_outage_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each gateway's consecutive days without readings into candidate outages."""
    return gateways.find_outages(
        common.find_gateway_gaps(FeedTables(spark, tables_dir))
    )
