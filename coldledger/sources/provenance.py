"""Derive row provenance from the source file path: raw/<feed>/<column>=<date>/<name>."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    concat,
    lit,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import DateType, LongType, StringType

from coldledger.declarations import Feed, FieldType
from coldledger.functions.parsing import ParsedColumn, parse_column


def file_path(location: Column) -> Column:
    """Return the path starting at the last ``raw`` folder, or the full path if there is none."""
    relative_path = concat(lit("raw/"), substring_index(location, "/raw/", -1))
    return when(location.contains("/raw/"), relative_path).otherwise(location)


def partition_date(path_expr: str) -> ParsedColumn:
    """Parse the date from a file's parent folder name, given its path as a SQL expression."""
    folder = f"substring_index(substring_index({path_expr}, '/', -2), '/', 1)"
    return parse_column(
        FieldType.DATE, f"substring_index({folder}, '=', -1)", StringType()
    )


def has_provenance_columns(feed: Feed) -> Column:
    """Check whether a file's ``columns`` include provenance, as in a consolidated feed table."""
    types = (StringType(), LongType(), DateType())
    required_columns = (
        struct(lit(name).alias("name"), lit(data_type.json()).alias("data_type"))
        for name, data_type in zip(feed.provenance, types, strict=True)
    )
    return array_size(array_except(array(*required_columns), "columns")).eqNullSafe(0)
