"""Helpers for combining DataFrames and formatting them for output."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import DecimalType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def select_for_report(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns (all by default) for a report, casting decimals to double."""
    types = {column.name: column.dataType for column in df.schema}
    return df.selectExpr(
        *(
            (
                f"CAST({name} AS DOUBLE) AS {name}"
                if isinstance(types[name], DecimalType)
                else name
            )
            for name in columns or types
        )
    )


def collect_json_records(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as JSON-ready dicts: ISO dates, UTC timestamps, explicit nulls."""
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return [
        json.loads(row[0]) for row in df.select(to_json(struct("*"), options)).collect()
    ]
