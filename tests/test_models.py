"""Tests for business rules, using small hand-written datasets that are easy to verify."""

from __future__ import annotations

import statistics
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from coldledger.analysis import expected_sales, order_book, temperatures
from coldledger.feeds import ORDERS, POS, TELEMETRY, WMS
from coldledger.models import cold_chain, finance, orders, sales, scans
from coldledger.models.calendar import get_previous_quarter_days
from coldledger.operators.staging import stage
from coldledger.operators.validation import get_accepted_rows
from tests.comparison import collect_records, collect_tuples
from tests.rows import change, landed, line, reading, scan


def staged(spark, feed, rows):
    return stage(get_accepted_rows(landed(spark, feed, rows), feed), feed)


def make_calendar_df(spark, start_date: date, num_days: int):
    dates = [(start_date + timedelta(offset),) for offset in range(num_days)]
    return spark.createDataFrame(dates, "calendar_date DATE")


def test_temperature_band_is_inclusive_after_unit_conversion(spark):
    values = [35.599999, 35.6, 46.4, 46.400001, None]
    rows = [reading(telemetry_vendor="COLDEYE", temp_value=value) for value in values]
    fact_df = cold_chain.telemetry_fact(staged(spark, TELEMETRY, rows))
    assert collect_tuples(fact_df, "file_row", "is_below_band", "is_excursion") == [
        (1, True, False),
        (2, False, False),
        (3, False, False),
        (4, False, True),
        (5, None, None),
    ]


def test_utc_conversion_handles_dst_transitions_and_invalid_timezones(spark):
    cases = {
        "twice": (
            "Europe/London",
            "2025-10-26 01:30:00",
            datetime(2025, 10, 26, 1, 30),
        ),
        "just before": (
            "Europe/London",
            "2025-10-26 00:59:59",
            datetime(2025, 10, 25, 23, 59, 59),
        ),
        "skipped": (
            "Europe/London",
            "2025-03-30 01:30:00",
            datetime(2025, 3, 30, 1, 30),
        ),
        "in the session's gap": (
            "UTC",
            "2025-03-09 02:30:00",
            datetime(2025, 3, 9, 2, 30),
        ),
        "blank zone": (" ", "2025-01-01 05:30:00", datetime(2025, 1, 1)),
        "abbreviation": ("IST", "2025-01-01 00:00:00", None),
        "offset": ("+01:00", "2025-01-01 00:00:00", None),
        "wrong case": ("asia/dubai", "2025-01-01 00:00:00", None),
    }
    rows = [
        scan(name, "PICK", ts, warehouse_code=name)
        for name, (_, ts, _) in cases.items()
    ]
    warehouses_df = spark.createDataFrame(
        [(name, case[0]) for name, case in cases.items()],
        "warehouse_code STRING, timezone STRING",
    )
    fact_df = scans.wms_scan_fact(staged(spark, WMS, rows), warehouses_df)
    assert dict(collect_tuples(fact_df, "scan_id", "event_ts_utc")) == {
        name: case[2] for name, case in cases.items()
    }


def test_cdc_delete_is_ordered_by_log_position_despite_stale_timestamp(spark):
    monday = "2025-09-01T00:00:00Z"
    tuesday = "2025-09-02T00:00:00Z"
    partner_fields = {"source_system": "PARTNER_API", "order_value_gross": 217.0}
    rows = [
        change("U", tuesday, 1, order_number="stale delete"),
        change("D", monday, 2, order_number="stale delete"),
        change("D", monday, 3, order_number="revived"),
        change("I", tuesday, 4, order_number="revived"),
        change("I", monday, 5, order_number="partner", **partner_fields),
    ]
    columns = (
        "is_deleted",
        "deletion_timestamp_exception",
        "comparable_order_value_inr",
    )
    assert collect_tuples(
        orders.current_orders(staged(spark, ORDERS, rows)), "order_number", *columns
    ) == [
        ("partner", False, None, 200),
        ("revived", False, False, None),
        ("stale delete", True, True, None),
    ]


def test_first_published_week_has_twelve_day_lookback(spark):
    anchor = date(2025, 9, 14)
    rows = [
        line(
            f"TX{offset}", qty=1, unit_price=1.0, ingest_date=anchor + timedelta(offset)
        )
        for offset in (-13, -12, 0, 1)
    ]
    accepted_df = get_accepted_rows(landed(spark, POS, rows), POS)
    report_df = spark.sql(
        f"SELECT DATE '{anchor}' week_ending, 'GT' channel, 5.0 gross_sales_inr"
    )

    line_dfs = accepted_df, stage(accepted_df, POS), accepted_df.limit(0)
    weekly_df = finance.finance_reconciliation(
        *line_dfs, report_df, make_calendar_df(spark, date(2025, 9, 8), 7)
    )

    # All four lines were sold on 1 September, which is thirteen days before the anchor.
    columns = (
        "week_ending",
        "raw_ingest_sales",
        "date_effect",
        "total_variance",
        "partial_week",
    )
    assert collect_tuples(weekly_df, *columns) == [
        (date(2025, 9, 7), 1, 1 - 4, None, True),
        (date(2025, 9, 14), 2, 2, 5, False),
        (date(2025, 9, 21), 1, 1, None, True),
    ]


@pytest.mark.parametrize(("days", "reported"), [(92, 92), (91, 0)])
def test_previous_quarter_requires_full_calendar_coverage(spark, days, reported):
    quarter_df = get_previous_quarter_days(
        make_calendar_df(spark, date(2025, 10, 1), days), date(2026, 3, 31)
    )
    assert quarter_df.count() == reported


def test_anomaly_requires_minimum_baseline_length_and_nonzero_variance(spark):
    baselines = {"varied": [10, 12] * 7, "short": [10, 12] * 6, "flat": [10.1] * 20}
    rows = [
        (channel, date(2025, 9, 1) + timedelta(day), float(amount))
        for channel, baseline in baselines.items()
        for day, amount in enumerate([*baseline, 99])
    ]
    schema = "channel STRING, business_date DATE, gross_sales_inr DOUBLE"
    daily_df = spark.createDataFrame(rows, schema)
    assert collect_tuples(
        sales.sales_anomalies(daily_df), "channel", "baseline_days"
    ) == [("varied", 14)]


def test_outlier_detection_is_exact_for_large_values_with_low_variance(spark):
    # Measured in thousandths above the level, the baseline has mean 0 and standard deviation 1.
    level = Decimal("100000000000.1")
    baseline = [-1, 1] * 7 + [0]
    last_deltas = {
        "far": 18,
        "on the limit": 3,
        "just above": Decimal("3.000000001"),
        "low": -3,
    }
    rows = [
        (channel, date(2025, 9, 1) + timedelta(day), level + Decimal(delta) / 1000)
        for channel, last_delta in last_deltas.items()
        for day, delta in enumerate([*baseline, last_delta])
    ]
    daily_df = spark.createDataFrame(
        rows, "channel STRING, business_date DATE, gross_sales_inr DECIMAL(38,12)"
    )
    assert collect_tuples(sales.sales_anomalies(daily_df), "channel", "z_score") == [
        ("far", pytest.approx(18, rel=1e-12)),
        ("just above", pytest.approx(3.000000001, rel=1e-12)),
    ]
    clipped_df = expected_sales.compute_clipped_baseline(
        sales.build_daily_series(daily_df, ["channel"]), ["channel"]
    )
    assert collect_tuples(clipped_df.filter("rounds > 0"), "channel", "kept_days") == [
        ("far", 15)
    ]


def test_sigma_clipping_iterates_until_convergence(spark):
    series = {
        "masked": [10.0, 11.0] * 20 + [8.0**power for power in range(2, 14)],
        "flat": [0.1] * 30,
        "single": [5.0],
    }

    def sigma_clip(values):
        iterations = 0
        while len(values) > 1:
            mean, threshold = statistics.mean(values), 3 * statistics.stdev(values)
            inliers = [value for value in values if abs(value - mean) <= threshold]
            if inliers == values:
                break
            values, iterations = inliers, iterations + 1
        return len(values), iterations, pytest.approx(statistics.mean(values))

    rows = [
        (name, value) for name, values in series.items() for value in [*values, None]
    ]
    daily_df = spark.createDataFrame(rows, "name STRING, sales DOUBLE")
    clipped_df = expected_sales.compute_clipped_baseline(daily_df, ["name"])

    assert collect_tuples(
        clipped_df, "name", "kept_days", "rounds", "baseline_mean"
    ) == [(name, *sigma_clip(series[name])) for name in sorted(series)]
    assert sigma_clip(series["masked"])[1] == 12


def test_seasonal_baseline_matches_ordinary_least_squares(spark):
    cutoff = date(2025, 12, 1)
    rng = np.random.default_rng(1)
    offsets = np.array([offset for offset in range(-50, 10) if offset % 11])
    amounts = (
        100 + 2 * offsets + 30 * (offsets % 7 == 5) + rng.normal(0, 5, len(offsets))
    )
    design_matrix = np.column_stack([np.eye(7)[offsets % 7], offsets])
    coefficients = np.linalg.lstsq(design_matrix[offsets < 0], amounts[offsets < 0])[0]
    rows = [
        (name, cutoff + timedelta(int(offset)), float(amount))
        for name in ("long", "too short")
        for offset, amount in zip(offsets, amounts, strict=True)
        if name == "long" or offset >= -14
    ]
    daily_df = spark.createDataFrame(
        rows, "name STRING, business_date DATE, sales DOUBLE"
    )

    forecast_df = expected_sales.fit_seasonal_baseline(
        daily_df, ["name"], cutoff
    ).orderBy("business_date")

    expected = design_matrix[offsets >= 0] @ coefficients
    assert [
        row["expected_sales"] for row in collect_records(forecast_df)
    ] == pytest.approx(expected)


def test_trips_are_attributed_to_mapped_carrier_or_unknown(spark):
    rows = [
        reading(reading_ts="2025-09-01T08:00:00Z"),
        reading(reading_ts="2025-09-01T09:00:00Z", temp_value=9.0),
        reading(reading_ts="2025-09-01T10:00:01Z"),
        reading(device_id="RF-2", temp_value=None),
    ]
    carriers_df = spark.createDataFrame(
        [("RF-1", "Polar")], "device_id STRING, carrier STRING"
    )
    fact_df = cold_chain.telemetry_fact(staged(spark, TELEMETRY, rows))
    assert collect_tuples(
        temperatures.compute_trip_excursion_rates(fact_df, carriers_df).drop("month")
    ) == [
        ("Polar", 2, 2, 1, 50),
        ("UNKNOWN", 1, 0, 0, None),
    ]


def test_dispatched_orders_are_not_counted_as_delivered(spark):
    order_fields = {
        "requested_delivery_date": "2025-09-01",
        "order_status": "DISPATCHED",
    }
    rows = [
        change("I", "2025-09-01T18:29:59Z", 1, order_number="in time", **order_fields),
        change(
            "I",
            "2025-09-01T18:30:00Z",
            2,
            order_number="next day in Kolkata",
            **order_fields,
        ),
    ]
    monthly_df = order_book.delivery_performance(staged(spark, ORDERS, rows))
    assert collect_tuples(
        monthly_df, "on_time_pct", "delivery_coverage_pct", "on_time_ceiling_pct"
    ) == [(None, 0, 50)]
