"""Report of business keys with conflicting payloads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from coldledger.declarations import Feed, FieldType
from coldledger.functions.sqltext import literal
from coldledger.functions.timekeeping import micros_to_utc_ntz
from coldledger.operators.frames import union_all
from coldledger.operators.staging import find_key_conflicts


def key_conflict_report(accepted_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return one row per keyed feed and key excluded by staging, with a sample source file."""
    return union_all(
        find_key_conflicts(df, feed).selectExpr(
            f"{literal(feed.short_name)} AS source_table",
            f"{_format_key_sql(feed)} AS business_key",
            "raw_rows",
            "distinct_payloads",
            "sample_source_file",
        )
        for feed, df in accepted_by_feed.items()
    )


def _format_key_sql(feed: Feed) -> str:
    """Build SQL for the pipe-delimited key, with timestamps like ``2025-08-01 19:00:00.5+00``."""
    field_types = {field.name: field.kind for field in feed.fields}

    def format_field(name: str) -> str:
        if field_types[name] is not FieldType.INSTANT:
            return f"CAST({name} AS STRING)"
        return f"concat(CAST({micros_to_utc_ntz(f'unix_micros({name})')} AS STRING), '+00')"

    return f"concat_ws('|', {', '.join(map(format_field, feed.key))})"
