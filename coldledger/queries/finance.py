"""Reports that reconcile sales with Finance's published figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldledger.metrics.parameters import Parameters
from coldledger.metrics.service import answer
from coldledger.operators.frames import select_for_report
from coldledger.queries.common import (
    get_accepted_lines,
    build_finance_bridge,
    resolve_output_folder,
    publish_model,
)
from coldledger.sources.tables import FeedTables
from coldledger.storage.folders import Folder


def finance_reconciliation(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the weekly bridge from published to corrected sales after checking that it balances."""
    tables = FeedTables(spark, tables_dir)
    weekly_bridge = build_finance_bridge(tables, get_accepted_lines(tables))
    return select_for_report(
        publish_model(tables, output_dir, "finance_reconciliation", weekly_bridge)
    )


def export_finance_bridge(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    channel: str = "MT",
) -> DataFrame:
    """Export one channel's bridge as finance.csv and finance.json; return the CSV's rows."""
    tables = FeedTables(spark, tables_dir)
    models = {
        "finance_reconciliation": build_finance_bridge(
            tables, get_accepted_lines(tables)
        )
    }
    folder = Folder(spark, resolve_output_folder(spark, output_dir, "export"))
    return answer(models, "finance", Parameters(channel=channel)).export(folder)
