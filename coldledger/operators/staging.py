"""Staging: deduplicate payloads and exclude keys with conflicting payloads.

Both steps use aggregations rather than windows. Spark combines duplicates map-side, so even a
payload or key that makes up a third of the feed shuffles only one row per input task.
Each column is aggregated separately, which lets the optimizer prune unused columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from coldledger.declarations import Feed
from coldledger.operators.key_filters import filter_by_keys, split_duplicate_candidates
from coldledger.operators.validation import get_accepted_rows, get_key_expressions


def stage(accepted: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per non-conflicting key, or per payload if the feed has no key."""
    if not feed.key:
        return distinct_payloads(accepted, feed)
    return summarise_keys(accepted, feed).filter("NOT in_conflict").drop("in_conflict")


def stage_landed(landed_df: DataFrame, feed: Feed) -> DataFrame:
    """Validate and ``stage`` materialised rows, shuffling only those with possibly duplicate keys.

    This requires extra scans, which pay off for jobs that keep all columns.
    """
    candidates_df, unique_df = split_duplicate_candidates(
        landed_df, get_key_expressions(landed_df, feed)
    )
    return stage(get_accepted_rows(candidates_df, feed), feed).unionByName(
        get_accepted_rows(unique_df, feed)
    )


def distinct_payloads(accepted: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate by payload, keeping the provenance of the first row by (file_path, file_row)."""
    return _deduplicate_rows(accepted, feed, get_payload_identity_columns(feed))


def summarise_keys(accepted: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per key. If ``in_conflict``, its payloads differ and its fields are invalid."""
    has_conflict = F.min("payload_digest") != F.max("payload_digest")
    return _deduplicate_rows(
        accepted, feed, feed.key, has_conflict.alias("in_conflict")
    )


def deduplicate_stored(accepted: DataFrame, feed: Feed) -> DataFrame:
    """Apply ``summarise_keys`` to materialised rows, or ``distinct_payloads`` for a keyless feed.

    Rows whose key is known to be unique pass through without a sort or shuffle.
    """
    candidates_df, unique_df = split_duplicate_candidates(
        accepted, feed.key or get_payload_identity_columns(feed)
    )
    if not feed.key:
        return distinct_payloads(candidates_df, feed).unionByName(unique_df)
    return summarise_keys(candidates_df, feed).unionByName(
        unique_df.withColumn("in_conflict", lit(False))
    )


def get_payload_identity_columns(feed: Feed) -> list[str]:
    """Return the columns that uniquely identify a payload among accepted rows."""
    return [*(feed.key or feed.locator), "payload_digest"]


def get_conflicting_rows(
    accepted: DataFrame, summary: DataFrame, feed: Feed
) -> DataFrame:
    """Return accepted rows whose key is in conflict in a materialised ``summarise_keys`` result.

    Downstream steps need only these and the staged rows, which avoids another pass by key.
    """
    conflict_keys_df = summary.filter("in_conflict").select(*feed.key)
    return filter_by_keys(accepted, conflict_keys_df, conflict_keys_df.count())


def find_key_conflicts(accepted: DataFrame, feed: Feed) -> DataFrame:
    """Return keys excluded from staging, with row and payload counts and the minimum file path."""
    return (
        accepted.groupBy(*get_payload_identity_columns(feed))
        .agg(count("*").alias("copies"), F.min("file_path").alias("file_path"))
        .groupBy(*feed.key)
        .agg(
            F.sum("copies").alias("raw_rows"),
            count("*").alias("distinct_payloads"),
            F.min("file_path").alias("sample_source_file"),
        )
        .filter("distinct_payloads > 1")
    )


def _deduplicate_rows(
    df: DataFrame, feed: Feed, group_cols: Sequence[str], *extras: Column
) -> DataFrame:
    """Deduplicate by ``group_cols``, keeping the first row's ingestion metadata.

    Duplicates differ only in that metadata, so any of them can supply the other columns.
    """
    metadata_cols = [
        name for name in (*feed.provenance, "schema_version") if name in df.columns
    ]
    value_cols = [
        name for name in df.columns if name not in (*group_cols, *metadata_cols)
    ]
    first_metadata_sql = f"min(struct({', '.join(metadata_cols)}))"
    return df.groupBy(*group_cols).agg(
        *(expr(f"max({name}) AS {name}") for name in value_cols),
        *(expr(f"{first_metadata_sql}.{name} AS {name}") for name in metadata_cols),
        *extras,
    )
