"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from coldledger.errors import InvariantViolation
from coldledger.feeds import FEEDS, POS, TELEMETRY
from coldledger.incremental import keys as merging
from coldledger.incremental.sales import merge_lines
from coldledger.operators import key_filters, staging
from coldledger.operators.interval_join import VersionIndex
from coldledger.operators.sequences import with_lag_lead
from coldledger.plans.build import build, write_model
from coldledger.queries import (
    anomalies,
    assurance,
    cold_chain,
    common,
    finance,
    sales,
    scans,
)
from coldledger.queries.sql import load_statement
from coldledger.sources.tables import FeedTables
from coldledger.storage.batches import BatchStore
from coldledger.storage.folders import materialise
from coldledger.storage.warehouse import Warehouse
from tests.comparison import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    collect_tuples,
)
from tests.rows import make_feed_table, landed, line


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_validation_avoids_shuffle_and_staging_preaggregates_for_one(
    spark, awkward_tables, feed
):
    tables = FeedTables(spark, awkward_tables)
    assert set(get_plan_operators(tables.checked(feed))) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
    }
    operators = get_plan_operators(tables.staged(feed))
    assert operators.count("Exchange") == operators.count("Scan") == 1
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_report_prunes_unused_hashes_and_columns(spark, awkward_tables):
    plan = get_physical_plan(anomalies.sales_anomalies(spark, awkward_tables))
    assert "sha2" not in plan
    assert "max(tax_amount)" not in plan


def test_small_outlet_history_is_broadcast_without_extra_shuffle(spark, awkward_tables):
    operators = get_plan_operators(
        common.get_lines_with_outlet(FeedTables(spark, awkward_tables))
    )
    assert operators.count("Exchange") == 1
    assert {op for op in operators if "Join" in op} == {"BroadcastHashJoin"}


def test_gateway_gaps_avoid_cross_join_with_calendar(spark, awkward_tables):
    operators = get_plan_operators(cold_chain.gateway_gaps(spark, awkward_tables))
    assert not {"BroadcastNestedLoopJoin", "CartesianProduct"} & set(operators)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_validation_avoids_shuffle_at_every_scale_factor(spark, sample_tables, scale):
    tables = FeedTables(spark, Path(sample_tables).with_name(scale))
    assert "Exchange" not in get_plan_operators(tables.accepted(POS))


@pytest.mark.parametrize("millis_apart", [10_000, 20])
def test_lag_lead_distributes_hot_key_across_partitions(spark, millis_apart):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    time_expr = f"timestamp_millis(id * {millis_apart}) AS time"
    points_df = session.range(40_000).selectExpr("'hot' AS key", time_expr)

    result_df = with_lag_lead(points_df, "key", "time", following=["time"])

    partition_counts = (
        result_df.groupBy(spark_partition_id()).agg(F.count("next_time")).collect()
    )
    assert sum(count for _, count in partition_counts) == 39_999
    assert max(count for _, count in partition_counts) < 10_000


def test_fact_table_is_partitioned_by_month_and_sorted_by_date(
    spark, awkward_tables, tmp_path
):
    scans.wms_scan_fact(spark, awkward_tables, str(tmp_path))
    files = list(
        tmp_path.glob("reports/wms_scan_fact/run_id=1/stored_month=*/*.parquet")
    )
    assert files
    for path in files:
        dates = pq.ParquetFile(path).read()["business_date"].to_pylist()
        assert dates == sorted(dates)
        assert path.parent.name == f"stored_month={dates[0]:%Y-%m}-01"


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def count_column_scans(column: str, plans: list[str]) -> int:
    """Count the scans that read a column, such as one unique to a landed feed."""
    return len(re.findall(rf"ReadSchema: .*\b{column}:", "\n".join(plans)))


def test_build_shares_one_full_shuffle_across_staging_conflicts_and_finance(
    spark, awkward_tables, tmp_path, written
):
    models = ["finance_reconciliation", "key_conflict_report"]
    build(FeedTables(spark, awkward_tables), Warehouse(spark, tmp_path), models=models)
    key_shuffles = re.findall(
        r"hashpartitioning\(txn_id, txn_line_no, \d", "\n".join(written)
    )
    full_scan_plans = [
        plan for plan in written if "raw_pos" in plan and "disputed_pos" not in plan
    ]
    assert len(key_shuffles) == 2
    assert sum(plan.count("hashpartitioning(txn_id") for plan in full_scan_plans) == 1


def test_finance_report_validates_once_and_shuffles_by_key_once(
    spark, awkward_tables, written
):
    finance.finance_reconciliation(spark, awkward_tables)
    assert count_column_scans("receipt_note", written) == 1
    assert (
        len(
            re.findall(r"hashpartitioning\(txn_id, txn_line_no, \d", "\n".join(written))
        )
        == 1
    )


@pytest.mark.parametrize(
    ("report", "raw_column"),
    [
        (cold_chain.gateway_outage_spans, "temp_f"),
        (anomalies.anomalies_with_feed_status, "quantity_units"),
    ],
)
def test_reports_with_feed_status_validate_once(
    spark, awkward_tables, written, report, raw_column
):
    report_plan = get_physical_plan(report(spark, awkward_tables))
    assert count_column_scans(raw_column, [*written, report_plan]) == 1


def test_sales_trace_pushes_down_transaction_and_outlet_filters(
    spark, awkward_tables, written
):
    sales.kpi_sales_trace(spark, awkward_tables, "TX1")
    lines_plan, history_plan = written[:2]
    assert "StringStartsWith(txn_id,TX1)" in lines_plan
    assert history_plan.index("Join type: LeftSemi") < history_plan.index(
        "hashpartitioning(outlet_code"
    )


def test_sales_trace_skips_lowest_txn_id_if_all_its_lines_conflict(
    spark, awkward_tables, tmp_path
):
    tables = FeedTables(spark, awkward_tables)
    for name in ("outlet_master", "uom_conversion"):
        tables.table(name).write.parquet(f"{tmp_path}/{name}.parquet")
    landed_df = tables.landed(POS)
    conflicting_df = landed_df.withColumns({"txn_id": lit("!"), "txn_line_no": lit(1)})
    landed_df.union(conflicting_df).write.parquet(f"{tmp_path}/{POS.name}.parquet")
    staged_keys = collect_tuples(tables.staged(POS), *POS.key)

    for tables_dir in (awkward_tables, str(tmp_path)):
        traced_keys = collect_tuples(sales.kpi_sales_trace(spark, tables_dir), *POS.key)
        assert traced_keys == [
            key for key in staged_keys if key[0] == min(staged_keys)[0]
        ]


def test_sales_fact_is_written_with_bloom_filter_on_txn_id(
    spark, awkward_tables, tmp_path
):
    sales.sales_fact(spark, awkward_tables, str(tmp_path))
    bloom_filter_columns = duckdb.execute(
        "SELECT DISTINCT path_in_schema FROM parquet_metadata(?) WHERE bloom_filter_offset > 0",
        [f"{tmp_path}/reports/sales_fact/*/*/*.parquet"],
    )
    assert bloom_filter_columns.fetchall() == [("txn_id",)]


def test_duplicate_candidates_include_all_duplicates_and_few_false_positives(spark):
    df = spark.range(200_000).union(spark.range(0, 200_000, 20))
    candidates_df, unique_df = key_filters.split_duplicate_candidates(df, ["id"])
    assert candidates_df.filter("id % 20 = 0").count() == 20_000
    assert 189_000 < unique_df.count() == 210_000 - candidates_df.count()


@pytest.mark.parametrize("feed", [POS, TELEMETRY], ids=lambda feed: feed.name)
def test_deduplicating_only_candidates_matches_full_deduplication(
    spark, awkward_tables, feed
):
    accepted_df = materialise(
        FeedTables(spark, awkward_tables).accepted(feed), "accepted"
    )
    deduplicate_all = staging.summarise_keys if feed.key else staging.distinct_payloads
    assert_same_rows(
        staging.deduplicate_stored(accepted_df, feed),
        deduplicate_all(accepted_df, feed),
    )


def test_large_history_uses_shuffled_hash_join(spark):
    keys_df = spark.range(key_filters.MAX_BROADCAST_ROWS + 1)
    validity_exprs = (
        "timestamp_seconds(0) AS valid_from",
        "timestamp_seconds(2) AS valid_to",
    )
    index = VersionIndex(keys_df.selectExpr("id", *validity_exprs, "id AS found"), "id")

    joined_df = index.join(
        keys_df.selectExpr("id", "timestamp_seconds(id % 3) AS time"), "time"
    )

    assert {op for op in get_plan_operators(joined_df) if "Join" in op} == {
        "ShuffledHashJoin"
    }
    assert (
        joined_df.filter("found <=> IF(id % 3 < 2, id, NULL)").count()
        == keys_df.count()
    )


def test_sales_fact_is_sorted_by_txn_id_within_each_day(spark, tmp_path):
    lines_df = spark.range(0, 100, 1, 1).selectExpr(
        "CAST(id % 7 AS STRING) AS txn_id", "DATE '2025-09-01' AS business_date"
    )
    with Warehouse(spark, tmp_path).start_ingest("somewhere") as run:
        write_model(run, "sales_fact", lines_df)
    (path,) = tmp_path.glob("sales_fact/*/*/*.parquet")
    txn_ids = pq.ParquetFile(path).read()["txn_id"].to_pylist()
    assert txn_ids == sorted(txn_ids)


def test_stage_landed_detects_duplicates_by_parsed_key(spark):
    rows = [
        line("padded"),
        line(" padded"),
        line("twice"),
        line("twice"),
        line("once"),
        line(None),
    ]
    rows += [line("rival is rejected"), line("rival is rejected", channel="KIOSK")]
    staged_df = staging.stage_landed(landed(spark, POS, rows), POS)
    expected = [("once", 5), ("rival is rejected", 7), ("twice", 3)]
    assert collect_tuples(staged_df, "txn_id", "file_row") == expected


def test_sales_fact_shuffles_only_duplicate_candidates(spark, awkward_tables, written):
    sales.sales_fact(spark, awkward_tables)
    assert written[-1].index("_filter_words") < written[-1].index(
        "hashpartitioning(txn_id"
    )


def test_metric_preview_fact_shuffles_only_duplicate_candidates(
    spark, awkward_tables, written
):
    assurance.metric_preview_and_timeout(
        spark, awkward_tables, requests=[{"metric": "sales"}]
    )
    (fact_plan,) = (plan for plan in written if "sha2" in plan)
    assert fact_plan.index("_filter_words") < fact_plan.index("hashpartitioning(txn_id")


def test_merge_compares_only_duplicate_keys_with_target_table(
    spark, tmp_path, monkeypatch
):
    store = BatchStore(spark, tmp_path)
    grouped_keys = []
    store.apply("one", merge_lines, landed(spark, POS, [line("old"), line("quiet")]))

    def summarise_keys_spy(df, feed):
        grouped_keys.extend(collect_tuples(df, "txn_id"))
        return staging.summarise_keys(df, feed)

    monkeypatch.setattr(merging, "summarise_keys", summarise_keys_spy)
    second_batch = [line("old"), line("new"), line("twice"), line("twice")]
    store.apply("two", merge_lines, landed(spark, POS, second_batch))
    assert grouped_keys == [("old",), ("twice",), ("twice",)]


def test_invariant_checks_and_fact_share_one_outlet_history_scan(
    spark, awkward_tables, written
):
    checks_df = assurance.build_invariant_checks(spark, awkward_tables)

    assert count_column_scans("outlet_name", written) == 1
    assert_same_rows(
        checks_df, run_sql(load_statement("build_invariant_checks"), awkward_tables)
    )


def test_reference_join_fan_out_violates_only_key_uniqueness(
    spark, awkward_tables, tmp_path
):
    tables_dir = shutil.copytree(awkward_tables, tmp_path / "tables")
    uom_table = pq.read_table(tables_dir / "uom_conversion.parquet")
    pq.write_table(uom_table.take([0, 0]), tables_dir / "uom_conversion.parquet")
    # Synthetic rows: only the first two keys pass staging, so only they can fan out in the join.
    rows = [
        line("once"),
        line("twice"),
        line("twice"),
        line("rival"),
        line("rival", qty=9),
    ]
    rows = [
        row | {"sku_code": uom_table["sku_code"][0].as_py()}
        for row in (*rows, line(None))
    ]
    pq.write_table(make_feed_table(POS, rows), tables_dir / f"{POS.name}.parquet")

    with pytest.raises(InvariantViolation, match=r": sales_key_not_unique \(2\)$"):
        assurance.build_invariant_checks(spark, str(tables_dir))
