"""Skew-resistant lag/lead and run detection (gaps and islands) over keyed time series.

A window partitioned only by key sends all rows of a hot key to one task. These operators first
partition by key and one-second bucket. Only the first and last row of each bucket are promoted to
the hourly level, and likewise from there to the whole key. With at most one row per key and
microsecond, a window partition holds at most a million rows, or two per hour of the key's history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnull,
    lag,
    lead,
    lit,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

# Bucket width in seconds at each level; the last level is unbounded.
_BUCKET_SECONDS = (1, 3_600, None)


def with_lag_lead(
    df: DataFrame,
    key: str,
    time_col: str,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous_<column>`` and ``next_<column>`` from the adjacent rows of the same key.

    Rows must be unique by ``key`` and ``time_col``.
    """
    value_struct = struct(*dict.fromkeys([*previous, *following]))
    window = Window.partitionBy(key, "_scope").orderBy(time_col)
    lag_lead_exprs = {
        "_previous": lag(value_struct).over(window),
        "_next": lead(value_struct).over(window),
    }
    result_df = df.withColumn("_scope", _time_bucket(col(time_col), 0)).withColumns(
        lag_lead_exprs
    )
    is_boundary = isnull("_previous") | isnull("_next")
    for level in range(1, len(_BUCKET_SECONDS)):
        result_df = result_df.withColumn(
            "_scope", _promote_time_bucket(is_boundary, time_col, level)
        ).withColumns(
            {name: coalesce(name, expr) for name, expr in lag_lead_exprs.items()}
        )
    return result_df.selectExpr(
        *df.columns,
        *(f"_previous.{name} AS previous_{name}" for name in previous),
        *(f"_next.{name} AS next_{name}" for name in following),
    )


def runs(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    state: Column,
    max_gap: timedelta,
) -> DataFrame:
    """Group consecutive rows with the same key and ``state``, at most ``max_gap`` apart, into runs.

    Rows must be unique by ``key`` and ``time_col``. Returns one row per maximal run with the key,
    ``state``, ``started_at``, ``ended_at``, ``points`` (row count) and ``peak`` (maximum value).
    """
    runs_df = df.select(
        key,
        state.alias("state"),
        col(time_col).alias("started_at"),
        col(time_col).alias("ended_at"),
        lit(1).alias("points"),
        col(value_col).alias("peak"),
        lit(None).cast("bigint").alias("_scope"),
        lit(True).alias("_on_edge"),
    )
    window = Window.partitionBy(key, "_scope").orderBy("started_at")
    prev_end = lag("ended_at").over(window)
    start = col("started_at")
    same_state = lag("state").over(window).eqNullSafe(col("state"))
    is_boundary = col("_on_edge") & (
        prev_end.isNull() | lead("points").over(window).isNull()
    )
    for level in range(len(_BUCKET_SECONDS)):
        # Don't merge the first and last runs of one lower-level bucket: other runs separate them.
        is_adjacent = (
            _time_bucket(prev_end, level - 1) != _time_bucket(start, level - 1)
            if level
            else True
        )
        bucketed_df = runs_df.withColumn(
            "_scope", _promote_time_bucket(col("_on_edge"), "started_at", level)
        )
        continues_run = (
            same_state & is_within_gap(max_gap, prev_end, start) & is_adjacent
        )
        runs_df = (
            assign_run_ids(
                bucketed_df.withColumn("_on_edge", is_boundary),
                window,
                continues_run,
                "_run",
            )
            .groupBy(key, "_scope", "_run", "state")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("points").alias("points"),
                F.max("peak").alias("peak"),
                F.max("_on_edge").alias("_on_edge"),
            )
        )
    return runs_df.drop("_scope", "_run", "_on_edge")


def assign_block_ids(
    df: DataFrame, order_cols: Sequence[str], size: int, id_col: str
) -> DataFrame:
    """Assign IDs to blocks of at most ``size`` consecutive rows, ascending by ``order_cols``.

    The sort is range-partitioned on all sort columns, so a hot leading key is split across tasks.
    Materialise the result before reading it more than once, since Spark samples the range bounds.
    """
    block_id = F.expr(f"monotonically_increasing_id() div {size}")
    return df.orderBy(*order_cols).withColumn(id_col, block_id)


def assign_run_ids(
    df: DataFrame, window: WindowSpec, continues_run: Column, id_col: str
) -> DataFrame:
    """Give consecutive rows the same ID while ``continues_run`` holds. For bounded windows only."""
    run_starts_df = df.withColumn(id_col, when(continues_run, 0).otherwise(1))
    return run_starts_df.withColumn(id_col, F.sum(id_col).over(window))


def is_within_gap(max_gap: timedelta, start_ts: Column, end_ts: Column) -> Column:
    """Return true if ``end_ts`` is at most ``max_gap`` after ``start_ts``."""
    return unix_micros(end_ts) - unix_micros(start_ts) <= max_gap // timedelta(
        microseconds=1
    )


def _time_bucket(timestamp: Column, level: int) -> Column:
    """Return the timestamp's bucket ID at ``level``. IDs never collide across levels."""
    seconds = _BUCKET_SECONDS[level]
    bucket_index = floor(unix_seconds(timestamp) / seconds) if seconds else lit(0)
    return bucket_index * len(_BUCKET_SECONDS) + level


def _promote_time_bucket(should_promote: Column, time_col: str, level: int) -> Column:
    """Return the bucket ID at ``level`` for promoted rows; other rows keep their current bucket."""
    return when(should_promote, _time_bucket(col(time_col), level)).otherwise(
        col("_scope")
    )
