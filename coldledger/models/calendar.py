"""Fiscal calendar lookups."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit


def first_day(calendar: DataFrame) -> Column:
    """Return the calendar's first date as a scalar subquery."""
    return calendar.agg(F.min("calendar_date")).scalar()


def last_day(calendar: DataFrame) -> Column:
    """Return the calendar's last date as a scalar subquery."""
    return calendar.agg(F.max("calendar_date")).scalar()


def bounds(calendar: DataFrame) -> tuple[date | None, date | None]:
    """Return the calendar's first and last dates."""
    return tuple(calendar.agg(F.min("calendar_date"), F.max("calendar_date")).first())


def month_ends(calendar: DataFrame) -> Column:
    """Return the calendar's month-end dates as an array-valued scalar subquery."""
    month_end_days = calendar.filter("calendar_date = last_day(calendar_date)")
    return month_end_days.agg(collect_list("calendar_date")).scalar()


def get_previous_quarter_days(calendar: DataFrame, as_of: date) -> DataFrame:
    """Return the days of the quarter before ``as_of``'s quarter, or no rows if any are missing."""
    end_date = _quarter_start(as_of) - timedelta(days=1)
    start_date = _quarter_start(end_date)
    days = calendar.filter(col("calendar_date").between(start_date, end_date))
    is_complete = days.agg(count("*")).scalar() == (end_date - start_date).days + 1
    return days.filter(is_complete).withColumns(
        {"as_of": lit(as_of), "first_day": lit(start_date), "last_day": lit(end_date)}
    )


def _quarter_start(day: date) -> date:
    return date(day.year, day.month - (day.month - 1) % 3, 1)
