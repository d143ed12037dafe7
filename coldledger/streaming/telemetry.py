"""Streaming jobs for van telemetry: hourly excursion counts and gateway activity sessions.

Readings can arrive weeks late and must not be dropped, so there is no watermark. Previously seen
payloads are stored in a table, and each micro-batch updates only the affected results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from coldledger.analysis import gateways
from coldledger.feeds import TELEMETRY
from coldledger.functions.arithmetic import sum_columns
from coldledger.functions.timekeeping import utc_hour
from coldledger.incremental.keys import validated_feed_job
from coldledger.incremental.totals import merge_deltas
from coldledger.models import cold_chain
from coldledger.storage.batches import Batch, BatchStore, Table
from coldledger.storage.folders import materialise
from coldledger.streaming.arrivals import Arrivals, start_stream

SEEN_READINGS = Table(
    "seen_readings", key=("reading_micros", "device_id", "payload_digest")
)
HOURLY = Table("cold_chain_hourly", key=("warehouse_code", "hour_start"))
SESSIONS = Table("gateway_sessions", key=("gateway_id",))

_HOURLY_COUNTS = (
    "readings",
    "valid_readings",
    "excursion_readings",
    "below_band_readings",
)
_READING_FIELDS = (*TELEMETRY.locator, *cold_chain.MEASUREMENT_FIELDS)


def hourly_excursions(
    arrivals: Arrivals, store: BatchStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``HOURLY``: reading and excursion counts per warehouse and UTC hour."""
    return start_stream(arrivals, store, _update_hourly_aggregates, interval)


def gateway_sessions(
    arrivals: Arrivals, store: BatchStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``SESSIONS``. A late reading may extend a session or merge two sessions."""
    return start_stream(arrivals, store, _extend_sessions, interval)


@validated_feed_job(TELEMETRY, fields=(*_READING_FIELDS, "warehouse_code"))
def _update_hourly_aggregates(batch: Batch, accepted: DataFrame) -> None:
    columns = (
        "warehouse_code",
        "corrected_ts",
        "temperature_c",
        "is_excursion",
        "is_below_band",
    )
    readings = _deduplicate_readings(batch, accepted, *columns)
    deltas = readings.groupBy(
        "warehouse_code", utc_hour("corrected_ts").alias("hour_start")
    ).agg(
        *cold_chain.counts(*_HOURLY_COUNTS),
        F.max("temperature_c").alias("max_temperature_c"),
    )
    max_temperature = F.max("max_temperature_c").alias("max_temperature_c")
    merge_deltas(
        batch, HOURLY, deltas, [*sum_columns(*_HOURLY_COUNTS), max_temperature]
    )


@validated_feed_job(TELEMETRY, fields=(*_READING_FIELDS, "gateway_id"))
def _extend_sessions(batch: Batch, accepted: DataFrame) -> None:
    readings = _deduplicate_readings(
        batch, accepted, "gateway_id", "corrected_ts", "reading_date"
    )
    intervals = materialise(gateways.aggregate_daily_activity(readings), "spans")
    if batch.before.has(SESSIONS):
        affected_keys = batch.delete(SESSIONS, intervals)
        intervals = intervals.unionByName(batch.before.look_up(SESSIONS, affected_keys))
    batch.append(SESSIONS, gateways.merge_sessions(intervals))


def _deduplicate_readings(
    batch: Batch, accepted: DataFrame, *columns: str
) -> DataFrame:
    """Return telemetry fact ``columns``, deduplicated by payload within and across batches."""
    fact = cold_chain.telemetry_fact(accepted)
    readings = fact.withColumn("reading_micros", unix_micros("reading_ts"))
    readings = readings.select(*SEEN_READINGS.key, *columns).distinct()
    if batch.before.has(SEEN_READINGS):
        readings = materialise(readings, "readings")
        seen_readings = batch.before.look_up(
            SEEN_READINGS, readings.select(*SEEN_READINGS.key)
        )
        readings = readings.join(seen_readings, list(SEEN_READINGS.key), "left_anti")
    return batch.append(SEEN_READINGS, readings)
