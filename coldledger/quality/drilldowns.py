"""Short, sorted lists of a run's data quality issues, for triage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from coldledger.operators.frames import union_all

DRILLDOWN_LIMIT = 200


def build_drilldowns(
    quarantine_df: DataFrame,
    conflicts_df: DataFrame,
    file_audit_df: DataFrame,
    limit: int = DRILLDOWN_LIMIT,
) -> DataFrame:
    """List quarantined rows, key conflicts and file issues, up to ``limit`` of each.

    A file is listed if it failed or has unknown columns.
    """
    rejected_df = quarantine_df.selectExpr(
        "feed AS source", "file_path", "file_row", "reasons AS detail"
    )
    conflicting_keys_df = conflicts_df.selectExpr(
        "source_table AS source",
        "sample_source_file AS file_path",
        "business_key AS detail",
    )
    file_issues_df = file_audit_df.filter(
        "status <> 'OK' OR extra_columns <> ''"
    ).selectExpr(
        "feed AS source", "file_path", "concat(status, '|', extra_columns) AS detail"
    )

    def get_top_entries(list_name: str, df: DataFrame, *sort_columns: str) -> DataFrame:
        top_df = (
            df.orderBy(*sort_columns)
            .limit(limit)
            .withColumn("list_name", lit(list_name))
        )
        row_number = F.row_number().over(
            Window.partitionBy("list_name").orderBy(*sort_columns)
        )
        return top_df.withColumn("entry_no", row_number.cast("bigint"))

    drilldown_dfs = [
        get_top_entries("quarantine", rejected_df, "source", "file_path", "file_row"),
        get_top_entries("conflicts", conflicting_keys_df, "source", "detail"),
        get_top_entries("files", file_issues_df, "source", "file_path"),
    ]
    return union_all(drilldown_dfs).select(
        "list_name", "entry_no", "source", "file_path", "file_row", "detail"
    )
