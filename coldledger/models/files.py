"""Schema validation, file audits and partition completeness checks for landed data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when, zeroifnull

from coldledger.declarations import Feed
from coldledger.feeds import FEEDS
from coldledger.functions.sqltext import all_of, code_list, literal, literals
from coldledger.operators.frames import union_all
from coldledger.operators.validation import schema_version

_IS_READABLE = "footer_rows IS NOT NULL AND column_names IS NOT NULL"


def build_feed_case_sql(
    feeds: Sequence[Feed], build_expr: Callable[[Feed], str]
) -> str:
    """Build a SQL CASE on the ``feed`` column, with one ``build_expr`` branch per feed."""
    branches = " ".join(
        f"WHEN {literal(feed.name)} THEN {build_expr(feed)}" for feed in feeds
    )
    return f"CASE feed {branches} END"


def known_columns(feeds: Sequence[Feed]) -> str:
    """Build SQL for the array of column names recognised by each row's feed."""
    return build_feed_case_sql(
        feeds, lambda feed: f"array({literals(sorted(feed.known_columns))})"
    )


def check_schemas(listing: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Validate each file's columns against the expected schema for its feed and date.

    Adds ``is_readable``, ``schema_version``, the sorted lists ``missing_columns`` and
    ``extra_columns``, and ``schema_ok``. Extra columns and missing optional columns are allowed.
    """
    version_sql = build_feed_case_sql(
        feeds, lambda feed: schema_version(feed, "partition_date")
    )
    extra_columns_sql = (
        f"sort_array(array_except(column_names, {known_columns(feeds)}))"
    )
    return listing.selectExpr(
        "*",
        f"{_IS_READABLE} AS is_readable",
        f"IF({_IS_READABLE}, {version_sql}, 'unknown') AS schema_version",
        f"{build_feed_case_sql(feeds, _missing_columns_sql)} AS missing_columns",
        f"IF({_IS_READABLE}, concat_ws(',', {extra_columns_sql}), '') AS extra_columns",
    ).withColumn("schema_ok", expr("is_readable AND missing_columns = ''"))


def count_rows_per_file(
    validated_df: DataFrame, feed: Feed, weight: Column | int = 1
) -> DataFrame:
    """Count the rows read and accepted per file. Each input row counts as ``weight`` rows."""
    valid_weight = when(col("accepted"), weight).otherwise(0)
    return (
        validated_df.groupBy("file_path")
        .agg(
            F.sum(lit(weight)).alias("read_rows"),
            F.sum(valid_weight).alias("valid_rows"),
        )
        .withColumn("feed", lit(feed.name))
    )


def audit_files(
    listing: DataFrame, row_counts: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Mark each listed file as OK or rejected, using its feed's ``count_rows_per_file`` output.

    A rejected file keeps its byte count but contributes no rows.
    """
    read_error = (
        "read_error" if "read_error" in listing.columns else "CAST(NULL AS STRING)"
    )
    reject_reason = (
        when(~col("is_readable"), "UNREADABLE")
        .when(~col("schema_ok"), "MISSING_COLUMNS")
        .when(col("read_rows") != col("footer_rows"), "ROW_COUNT_MISMATCH")
        .when(expr(read_error).isNotNull(), "UNREADABLE")
    )
    return (
        check_schemas(listing, feeds)
        .join(row_counts, ["feed", "file_path"], "left")
        .fillna(0, ["read_rows", "valid_rows"])
        .withColumn("reject_reason", reject_reason)
        .selectExpr(
            "file_path",
            "feed",
            "partition_date",
            "IF(reject_reason IS NULL, 'OK', 'REJECTED_FILE') AS status",
            "reject_reason",
            "IF(reject_reason IS NULL, read_rows, 0) AS observed_rows",
            "IF(reject_reason IS NULL, valid_rows, 0) AS accepted_rows",
            "IF(reject_reason IS NULL, read_rows - valid_rows, 0) AS rejected_rows",
            "byte_count",
            "schema_version",
            "extra_columns",
            "missing_columns",
            "footer_rows",
            f"{read_error} AS read_error",
        )
    )


def feed_completeness(
    audit: DataFrame, manifest: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Reconcile every partition that is in the manifest, has landed, or is due by the calendar.

    The three sources are unioned and aggregated once to avoid a join.
    """
    partition_column = build_feed_case_sql(
        FEEDS, lambda feed: literal(feed.partition_column)
    )
    landed = audit.selectExpr(
        "feed",
        f"concat({partition_column}, '=', partition_date) AS partition_name",
        "status",
        "observed_rows",
        "accepted_rows",
        "rejected_rows",
        "byte_count AS landed_bytes",
    )
    declared = manifest.select(
        "feed", "partition_name", "file_count", "row_count", "byte_count"
    )
    daily_partitions_sql = ", ".join(
        f"({literal(feed.name)}, concat('{feed.partition_column}=', calendar_date))"
        for feed in FEEDS
        if feed.daily
    )
    scheduled = calendar.selectExpr(
        f"inline(array({daily_partitions_sql})) AS (feed, partition_name)"
    )

    def matches_manifest(measure: str) -> Column:
        return col(f"expected_{measure}") == col(f"observed_{measure}")

    counts_match = (
        matches_manifest("files") & matches_manifest("rows") & matches_manifest("bytes")
    )
    status = (
        when(col("observed_files") == 0, "MISSING_PARTITION")
        .when(col("unreadable_files") > 0, "UNREADABLE_FILE")
        .when(col("expected_files").isNull(), "NO_MANIFEST")
        .when(~counts_match, "MANIFEST_MISMATCH")
        .when(col("rejected_rows") > 0, "ROW_REJECTIONS")
        .otherwise("COMPLETE")
    )
    return (
        union_all([landed, declared, scheduled])
        .groupBy("feed", "partition_name")
        .agg(
            F.sum("file_count").alias("expected_files"),
            F.sum("row_count").alias("expected_rows"),
            F.sum("byte_count").alias("expected_bytes"),
            count("status").alias("observed_files"),
            *(
                zeroifnull(F.sum(count_col)).alias(count_col)
                for count_col in ("observed_rows", "accepted_rows", "rejected_rows")
            ),
            F.sum("landed_bytes").alias("observed_bytes"),
            count_if(col("status") != "OK").alias("unreadable_files"),
        )
        .withColumn("completeness_status", status)
    )


def with_partition_status(
    df: DataFrame, completeness: DataFrame, feed: Feed, date_col: str
) -> DataFrame:
    """Add the ``completeness_status`` of the feed's partition for ``date_col``, or null if none."""
    statuses = completeness.filter(col("feed") == feed.name)
    return (
        df.withColumn(
            "partition_name", expr(f"concat('{feed.partition_column}=', {date_col})")
        )
        .join(
            statuses.select("partition_name", "completeness_status"),
            "partition_name",
            "left",
        )
        .drop("partition_name")
    )


def _missing_columns_sql(feed: Feed) -> str:
    def is_missing(column: str) -> str:
        return f"array_position(column_names, {literal(column)}) = 0"

    missing_conditions = {
        field.name: all_of(map(is_missing, field.columns))
        for field in feed.fields
        if field.required or field.sources
    }
    for version in feed.versions:
        version_matches = (
            f"{schema_version(feed, 'partition_date')} = {literal(version.name)}"
        )
        version_applies = f"partition_date IS NOT NULL AND {version_matches}"
        missing_conditions |= {
            column: f"{version_applies} AND {is_missing(column)}"
            for column in version.needs
        }
    return code_list(missing_conditions)
