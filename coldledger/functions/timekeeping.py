"""Dates, durations and time zone conversions that do not depend on the session time zone."""

from __future__ import annotations

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    find_in_set,
    floor,
    from_utc_timestamp,
    lit,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

BUSINESS_ZONE = "Asia/Kolkata"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# IANA names that the JVM resolves although it does not list them.
_FIXED_OFFSET_ZONES = ("EST", "MST", "HST", "GMT+0", "GMT-0")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of an instant."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Truncate an instant to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(instant) / 3_600) * 3_600)


def business_date(instant: Column | str) -> Column:
    """Return the date of an instant in the business time zone."""
    return utc_date(from_utc_timestamp(instant, BUSINESS_ZONE))


def micros_to_utc_ntz(micros: str) -> str:
    """Return SQL that converts Unix epoch microseconds to a TIMESTAMP_NTZ in UTC."""
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '0.000001' SECOND * ({micros}))"


def wall_clock_micros(start: Column, end: Column) -> Column:
    """Return the wall-clock difference between two local timestamps in microseconds."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def local_to_instant(local_time: Column, zone: Column) -> Column:
    """Convert ``local_time`` in time zone ``zone`` to an instant.

    A nonexistent time (DST gap) uses the offset before the transition. An ambiguous time (overlap)
    resolves to the later instant; Spark picks the earlier, so the next day's offset is tried first.
    """
    micros_per_day = 24 * MICROS_PER_HOUR
    local_micros = wall_clock_micros(expr(micros_to_utc_ntz("0")), local_time)
    local_as_utc = timestamp_micros(local_micros)
    next_day = to_utc_timestamp(timestamp_micros(local_micros + micros_per_day), zone)
    candidate = timestamp_micros(unix_micros(next_day) - micros_per_day)
    round_trips = from_utc_timestamp(candidate, zone) == local_as_utc
    return when(round_trips, candidate).otherwise(to_utc_timestamp(local_as_utc, zone))


def is_iana_zone(spark: SparkSession, zone_name: Column) -> Column:
    """Check for an IANA time zone name, rejecting the offsets and abbreviations Spark also accepts."""
    return find_in_set(zone_name, lit(_iana_zone_list(spark))) > 0


@cache
def _iana_zone_list(spark: SparkSession) -> str:
    jvm_zones = (
        spark._jvm.java.time.ZoneId.getAvailableZoneIds()
        .toString()
        .strip("[]")
        .split(", ")
    )
    return ",".join(sorted(available_timezones() & {*jvm_zones, *_FIXED_OFFSET_ZONES}))
