"""Tests comparing the skew-safe operators with simple in-memory reference implementations."""

from __future__ import annotations

import random
import statistics
from bisect import bisect_right
from datetime import UTC, date, datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros

from coldledger.feeds import POS, TELEMETRY
from coldledger.operators import staging
from coldledger.operators.baselines import is_outlier
from coldledger.operators.interval_join import MAX_CANDIDATES, VersionIndex
from coldledger.operators.sequences import runs, with_lag_lead
from coldledger.operators.validation import get_accepted_rows
from tests.comparison import collect_tuples
from tests.rows import landed, line, reading

ORIGIN = datetime(1969, 12, 31)


def at(minutes: float) -> datetime:
    """Return a timestamp near the Unix epoch, where flooring and truncation differ."""
    return ORIGIN + timedelta(minutes=minutes)


def make_df(spark, rows, schema):
    def localise_to_utc(value):
        return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value

    return spark.createDataFrame(
        [tuple(map(localise_to_utc, row)) for row in rows], schema
    )


@pytest.fixture
def points() -> list[tuple[str, datetime, int]]:
    """Return sorted (key, time, value) points for a dense, a sparse and a single-point key."""
    rng = random.Random(3)
    points_per_key = {"dense": 900, "single": 1, "sparse": 60}
    return sorted(
        (key, at(minute), rng.randrange(10))
        for key, count in points_per_key.items()
        for minute in rng.sample(range(0, 6000, 5), count)
    )


def test_staging_keeps_first_duplicate_and_drops_conflicting_keys(spark):
    late_arrival = {"ingest_date": date(2025, 10, 2), "file_path": "a", "file_row": 9}
    rows = [
        line("repeated"),
        line("repeated", **late_arrival),
        line("disputed"),
        line("disputed"),
        line(" disputed"),
        line("beside a rejected row"),
        line("beside a rejected row", channel="?"),
    ]
    accepted_df = get_accepted_rows(landed(spark, POS, rows), POS)

    assert collect_tuples(
        staging.stage(accepted_df, POS), "txn_id", "file_row", "schema_version"
    ) == [
        ("beside a rejected row", 6, "pos-v1"),
        ("repeated", 9, "pos-v2"),
    ]
    conflicts_df = staging.find_key_conflicts(accepted_df, POS)
    assert collect_tuples(conflicts_df, "txn_id", "raw_rows", "distinct_payloads") == [
        ("disputed", 3, 2)
    ]


def test_staging_keyless_feed_drops_only_exact_duplicates(spark):
    landed_df = landed(
        spark, TELEMETRY, [reading(), reading(), reading(signal_dbm=-70)]
    )
    staged_df = staging.stage(get_accepted_rows(landed_df, TELEMETRY), TELEMETRY)
    assert collect_tuples(staged_df, "file_row") == [(1,), (3,)]


def test_lag_lead_within_and_across_hour_buckets(spark, points):
    expected = []
    for _, group in groupby(points, key=lambda point: point[0]):
        padded = [(None, None, None), *group, (None, None, None)]
        for prev_point, point, next_point in zip(
            padded, padded[1:], padded[2:], strict=False
        ):
            expected.append((*point, prev_point[2], next_point[1]))

    df = make_df(spark, points, "key STRING, time TIMESTAMP, value INT")

    assert (
        collect_tuples(with_lag_lead(df, "key", "time", ["value"], ["time"]))
        == expected
    )


@pytest.mark.parametrize("gap_minutes", [10, 60, 400])
def test_runs_continue_across_hour_buckets(spark, points, gap_minutes):
    max_gap = timedelta(minutes=gap_minutes)
    expected = []
    for key, time, value in points:
        last_run = expected[-1] if expected else None
        if (
            last_run
            and last_run[:2] == (key, value > 0)
            and time - last_run[3] <= max_gap
        ):
            expected[-1] = (
                *last_run[:3],
                time,
                last_run[4] + 1,
                max(last_run[5], value),
            )
        else:
            expected.append((key, value > 0, time, time, 1, value))

    df = make_df(spark, points, "key STRING, time TIMESTAMP, value INT")

    assert collect_tuples(
        runs(df, "key", "time", "value", col("value") > 0, max_gap)
    ) == sorted(expected)


def test_lag_lead_and_runs_handle_subsecond_timestamps(spark):
    rng = random.Random(4)
    ticks = sorted(rng.sample(range(-400, 400), 300))
    points = [
        ("key", at(60) + timedelta(milliseconds=50 * tick), tick) for tick in ticks
    ]
    df = make_df(spark, points, "key STRING, time TIMESTAMP, value INT")

    result_df = with_lag_lead(df, "key", "time", ["value"], ["value"])
    expected = zip(ticks, [None, *ticks], [*ticks[1:], None], strict=False)
    assert collect_tuples(result_df, "value", "previous_value", "next_value") == list(
        expected
    )

    run_ends = [
        tick for tick, next_tick in pairwise([*ticks, 999]) if next_tick - tick > 7
    ]
    result_df = runs(df, "key", "time", "value", lit(True), timedelta(milliseconds=350))
    assert collect_tuples(result_df, "peak") == [(tick,) for tick in run_ends]
    assert result_df.agg(F.sum("points")).first()[0] == len(ticks)


def test_interval_join_matches_version_valid_at_event_time(spark, points):
    sentinels = [("dense", datetime(1900, 1, 1), 7), ("dense", datetime(9000, 1, 1), 8)]
    starts = sorted(points + sentinels)
    versions = [
        (key, start, next_version[1] if next_version[0] == key else None, value)
        for (key, start, value), next_version in pairwise([*starts, (None,)])
        if value != 0
    ]
    times = [datetime(1800, 1, 1), *map(at, range(-20, 6020, 7)), datetime(9999, 1, 1)]
    facts = [
        (key, time)
        for key in ("dense", "single", "sparse", "unknown")
        for time in times
    ]

    def get_value_as_of(key, time):
        matches = (
            value
            for version_key, start, end, value in versions
            if version_key == key and start <= time < (end or datetime.max)
        )
        return next(matches, None)

    schema = "key STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, value INT"
    index = VersionIndex(make_df(spark, versions, schema), "key")
    joined_df = index.join(make_df(spark, facts, "key STRING, time TIMESTAMP"), "time")

    assert collect_tuples(joined_df) == [
        (*fact, get_value_as_of(*fact)) for fact in sorted(facts)
    ]
    assert get_max_candidates(index) <= MAX_CANDIDATES


def get_max_candidates(index: VersionIndex) -> int:
    """Return the maximum number of candidate rows per join key across the index levels."""
    count_dfs = (level.groupBy("_key", "_parent").count() for level in index._levels)
    return max(df.agg(F.max("count")).first()[0] for df in count_dfs)


def test_interval_join_bounds_candidates_for_version_bursts(spark):
    starts = [burst + tick * 3 for burst in (0, 10**13) for tick in range(10_000)]
    versions_df = spark.createDataFrame(
        pairwise([*starts, None]), "start LONG, stop LONG"
    ).selectExpr(
        "'hot' AS key",
        "timestamp_micros(start) AS valid_from",
        "timestamp_micros(stop) AS valid_to",
        "start",
    )
    times = [start + offset for start in starts[::7] for offset in (-1, 0, 1)] + [
        10**12,
        10**14,
    ]
    facts_df = spark.createDataFrame(
        [("hot", time) for time in times], "key STRING, micros LONG"
    )

    index = VersionIndex(versions_df, "key")
    joined_df = index.join(
        facts_df.withColumn("time", timestamp_micros("micros")), "time"
    )

    padded_starts = [None, *starts]
    expected = [
        (time, padded_starts[bisect_right(starts, time)]) for time in sorted(times)
    ]
    assert collect_tuples(joined_df, "micros", "start") == expected
    assert len(index._levels) == 3
    assert get_max_candidates(index) <= MAX_CANDIDATES


def test_value_exactly_at_threshold_is_not_an_outlier(spark):
    df = spark.createDataFrame(
        [(0.4,), (0.4000001,), (-0.2,), (-0.2000001,)], "value DOUBLE"
    )
    outliers_df = df.filter(is_outlier(col("value"), lit(0.1), lit(0.3) / 3, 3))
    assert collect_tuples(outliers_df) == [(-0.2000001,), (0.4000001,)]
