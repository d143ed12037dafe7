"""Temperature analyses: excursion episodes, trips, percentiles and unit conversion errors."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, trunc, unix_micros

from coldledger.functions.arithmetic import percentage
from coldledger.functions.sketches import estimate_quantiles
from coldledger.functions.timekeeping import MICROS_PER_MINUTE, utc_date
from coldledger.models import cold_chain
from coldledger.operators.sequences import runs

# Vans report every 15 minutes in transit; a gap longer than this threshold starts a new session.
MAX_READING_GAP = timedelta(minutes=60)


def points(readings: DataFrame, *sensor_columns: str) -> DataFrame:
    """Return the maximum temperature and sensor values per device and corrected timestamp.

    Duplicates do not affect a maximum, so ``readings`` need not be deduplicated.
    """
    max_exprs = (F.max(name).alias(name) for name in ("temperature_c", *sensor_columns))
    return readings.groupBy("device_id", "corrected_ts").agg(*max_exprs)


def find_excursion_episodes(readings: DataFrame) -> DataFrame:
    """Group each device's consecutive readings above the upper limit into episodes.

    This distinguishes brief spikes from sustained cooling failures.
    """
    is_excursion = col("temperature_c") > cold_chain.BAND_HIGH_C
    duration = (unix_micros("ended_at") - unix_micros("started_at")) / MICROS_PER_MINUTE
    return (
        _sessionize_readings(readings.dropna(subset="temperature_c"), is_excursion)
        .filter("state")
        .select(
            "device_id",
            "started_at",
            "ended_at",
            duration.alias("duration_minutes"),
            "points",
            col("peak").alias("peak_c"),
        )
    )


def compute_trip_excursion_rates(
    readings: DataFrame, carriers: DataFrame | None = None
) -> DataFrame:
    """Compute the percentage of inferred trips with an excursion, by departure month and carrier.

    The feeds record neither trips nor carriers. Trips are inferred by sessionizing each device's
    readings. ``carriers`` is a lookup table with one ``carrier`` per ``device_id``; unmatched
    devices are reported under UNKNOWN.
    """
    trips = _sessionize_readings(readings, lit("on the road"))
    if carriers is None:
        trips = trips.withColumn("carrier", lit(None).cast("string"))
    else:
        trips = trips.join(carriers.select("device_id", "carrier"), "device_id", "left")
    return (
        trips.fillna({"carrier": "UNKNOWN"})
        .groupBy(trunc(utc_date("started_at"), "month").alias("month"), "carrier")
        .agg(
            count("*").alias("inferred_trips"),
            count("peak").alias("measured_trips"),
            count_if(col("peak") > cold_chain.BAND_HIGH_C).alias("breached_trips"),
        )
        .withColumn("breached_trip_pct", percentage("breached_trips", "measured_trips"))
    )


def compare_unit_conversion(readings: DataFrame) -> DataFrame:
    """Compare excursions with and without unit conversion by vendor, unit and resolution method."""
    is_naive_excursion = expr(cold_chain.IS_NAIVE_EXCURSION)
    return (
        readings.dropna(subset="temperature_c")
        .groupBy("telemetry_vendor", "resolved_unit", "unit_resolution_method")
        .agg(
            *cold_chain.counts("valid_readings"),
            count_if(is_naive_excursion).alias("naive_excursions"),
            count_if("is_excursion").alias("normalised_excursions"),
            count_if(is_naive_excursion & ~col("is_excursion")).alias("false_alarms"),
        )
        .withColumns(
            {
                f"{kind}_rate_pct": percentage(f"{kind}_excursions", "valid_readings")
                for kind in ("naive", "normalised")
            }
        )
    )


def estimate_monthly_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate the p5, p50 and p95 temperature in Celsius per month and warehouse."""
    quantiles = {"p05_c": 0.05, "p50_c": 0.5, "p95_c": 0.95}
    return (
        readings.dropna(subset="temperature_c")
        .groupBy(trunc("reading_date", "month").alias("month"), "warehouse_code")
        .agg(
            *cold_chain.counts("valid_readings"),
            *estimate_quantiles("temperature_c", quantiles),
        )
    )


def _sessionize_readings(readings: DataFrame, state: Column) -> DataFrame:
    return runs(
        points(readings),
        "device_id",
        "corrected_ts",
        "temperature_c",
        state,
        MAX_READING_GAP,
    )
