"""Van telemetry with unit and clock corrections, the daily cold-chain mart, and gateway gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    date_from_unix_date,
    expr,
    greatest,
    isnull,
    lead,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from coldledger.feeds import TELEMETRY
from coldledger.functions.timekeeping import MICROS_PER_HOUR, utc_date
from coldledger.models.calendar import first_day, last_day
from coldledger.models.files import with_partition_status

# Permitted temperature band in Celsius; both limits are inclusive.
BAND_LOW_C = 2
BAND_HIGH_C = 8
# Default unit per vendor, used when a reading has no unit.
VENDOR_UNITS = {"THERMLOG": "C", "COLDEYE": "F"}
# The firmware version whose clock runs ahead, and its offset in hours.
FAST_CLOCK_FIRMWARE = "2.1.4"
FAST_CLOCK_HOURS = 7

# Input columns that ``telemetry_fact`` requires in addition to the timestamp.
MEASUREMENT_FIELDS = (
    "telemetry_vendor",
    "firmware_version",
    "temp_value",
    "temp_unit",
    "unit_from_column",
)

# Threshold check on the raw value, without unit conversion.
IS_NAIVE_EXCURSION = f"temp_value > {BAND_HIGH_C}"

READING_COUNT_EXPRS = {
    "readings": "count(*)",
    "valid_readings": "count(temperature_c)",
    "excursion_readings": "count_if(is_excursion)",
    "below_band_readings": "count_if(is_below_band)",
    "inferred_unit_readings": "count_if(unit_resolution_method <> 'EXPLICIT')",
    "corrected_clock_readings": "count_if(corrected_ts <> reading_ts)",
    "missing_temperature_readings": "count(*) - count(temperature_c)",
}


def telemetry_fact(readings: DataFrame) -> DataFrame:
    """Add the Celsius value, corrected timestamp, band flags and unit resolution method."""
    vendor_units = create_map(
        *(lit(part) for pair in VENDOR_UNITS.items() for part in pair)
    )
    unit = coalesce("temp_unit", vendor_units[col("telemetry_vendor")])
    resolution_method = (
        when(isnull("temp_unit"), "VENDOR_CONVENTION")
        .when(col("unit_from_column"), "COLUMN")
        .otherwise("EXPLICIT")
    )
    # Compute the numerator as a decimal so 46.4 F converts to exactly 8 C, not slightly above.
    from_fahrenheit = ((col("temp_value") - 32) * 5).cast("double") / 9
    celsius = when(unit == "F", from_fahrenheit).otherwise(
        col("temp_value").cast("double")
    )
    has_fast_clock = (col("firmware_version") == FAST_CLOCK_FIRMWARE).cast("bigint")
    clock_offset_micros = has_fast_clock * (FAST_CLOCK_HOURS * MICROS_PER_HOUR)
    return readings.withColumns(
        {
            "resolved_unit": unit,
            "unit_resolution_method": resolution_method,
            "temperature_c": celsius,
            "corrected_ts": timestamp_micros(
                unix_micros("reading_ts") - clock_offset_micros
            ),
        }
    ).withColumns(
        {
            "reading_date": utc_date("corrected_ts"),
            "is_excursion": col("temperature_c") > BAND_HIGH_C,
            "is_below_band": col("temperature_c") < BAND_LOW_C,
        }
    )


def counts(*names: str) -> list[Column]:
    """Return the named count aggregations for the telemetry fact, or all of them by default."""
    return [
        expr(f"{READING_COUNT_EXPRS[name]} AS {name}")
        for name in names or READING_COUNT_EXPRS
    ]


def cold_chain_daily(fact: DataFrame) -> DataFrame:
    """Count readings, excursions and applied corrections per day, warehouse and vendor."""
    return fact.groupBy("reading_date", "warehouse_code", "telemetry_vendor").agg(
        *counts()
    )


def gateway_gaps(
    fact: DataFrame, calendar: DataFrame, completeness: DataFrame
) -> DataFrame:
    """Find calendar days with no readings between each gateway's first and last reading.

    Only the missing dates between consecutive active days are generated. A gap is confirmed as
    gateway silence only if that day's telemetry partition is complete.
    """
    next_active = lead("reading_date").over(
        Window.partitionBy("gateway_id").orderBy("reading_date")
    )
    gaps = (
        fact.select("gateway_id", "reading_date")
        .distinct()
        .withColumn("next_active", next_active)
        .filter(col("next_active").isNotNull())
        .select(
            "gateway_id",
            greatest(col("reading_date") + 1, first_day(calendar)).alias("silent_from"),
            least(col("next_active") - 1, last_day(calendar)).alias("silent_to"),
        )
        .filter("silent_from <= silent_to")
    )
    missing_dates = (
        gaps.selectExpr(
            "gateway_id",
            "explode(sequence(unix_date(silent_from), unix_date(silent_to))) AS day",
        )
        .select("gateway_id", date_from_unix_date("day").alias("missing_date"))
        .join(
            calendar.selectExpr("calendar_date AS missing_date"),
            "missing_date",
            "left_semi",
        )
    )
    status = when(
        col("completeness_status") == "COMPLETE", "GATEWAY_SILENCE"
    ).otherwise("GATEWAY_SILENCE_OR_INCOMPLETE_PARTITION")
    with_status = with_partition_status(
        missing_dates, completeness, TELEMETRY, "missing_date"
    )
    return with_status.select("gateway_id", "missing_date", status.alias("gap_status"))
