"""Revalidate quarantined rows after applying approved corrections to their raw values."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, translate
from pyspark.sql.types import StringType, StructField, StructType

from coldledger.declarations import Feed
from coldledger.functions.payloads import payload_from_json
from coldledger.operators.frames import union_all
from coldledger.operators.validation import validate_rows

Correction = Callable[[Column], Column]


def ascii_upper_case(code: Column) -> Column:
    """Upper-case ASCII letters only, so Unicode look-alikes cannot become valid codes."""
    return translate(code, string.ascii_lowercase, string.ascii_uppercase)


def replay_quarantine(
    quarantine_df: DataFrame, feed: Feed, corrections: Mapping[str, Correction]
) -> DataFrame:
    """Correct the raw columns of a feed's quarantined rows and rerun ``validate_rows``.

    Requires only a single run's quarantine table, which is not modified. Rows keep their original
    provenance, and ``errors_before`` holds the original rejection reasons.
    """
    rejected_df = quarantine_df.filter(col("feed") == feed.name)
    # There is one payload schema per file layout of the feed.
    stored_schemas = [
        row[0] for row in rejected_df.select("payload_schema").distinct().collect()
    ]
    fallback_schema = StructType([StructField(feed.fields[0].name, StringType())])

    def revalidate(schema_json: str) -> DataFrame:
        payload_schema = StructType.fromJson(json.loads(schema_json))
        raw_df = rejected_df.filter(col("payload_schema") == schema_json).select(
            *payload_from_json(col("payload"), payload_schema),
            "file_path",
            "file_row",
            col("partition_date").alias(feed.partition_column),
        )
        columns_to_correct = corrections.keys() & payload_schema.names
        corrected_df = raw_df.withColumns(
            {name: corrections[name](col(name)) for name in columns_to_correct}
        )
        return validate_rows(corrected_df, feed)

    validated_df = union_all(
        map(revalidate, stored_schemas or [fallback_schema.json()])
    )
    original_errors_df = rejected_df.selectExpr(
        "file_path", "file_row", "reasons AS errors_before"
    )
    replayed_df = validated_df.join(original_errors_df, ["file_path", "file_row"])
    return replayed_df.select(*validated_df.columns, "errors_before")
