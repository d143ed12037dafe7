"""Test diagnostic reports on small synthetic inputs against hand-computed results."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coldledger.feeds import ORDERS, POS, PRODUCTS, TELEMETRY, WMS
from coldledger.quality.change_logs import audit_change_logs
from coldledger.quality.references import compute_control_totals
from coldledger.queries import ingestion, sales, staging
from coldledger.references import CASE_FACTORS
from tests.comparison import assert_same_rows, collect_tuples
from tests.rows import change, line, reading, scan, write_feed_tables

FIRST, SECOND = date(2025, 9, 1), date(2025, 9, 2)


def on(day: int) -> str:
    return f"2025-09-{day:02d}T00:00:00Z"


def test_change_log_audit(spark, tmp_path):
    logs = {
        "regular": [("I", 1), ("U", 2), ("D", 3), ("I", 4)],
        "tied": [("I", 1), ("U", 1), ("U", 1)],
        "stale": [("I", 5), ("D", 3), ("U", 4)],
        "headless": [("U", 1)],
    }
    rows = [
        change(operation, on(day), cdc_seq, order_number=order_number)
        for order_number, log in logs.items()
        for cdc_seq, (operation, day) in enumerate(log)
    ]
    audit_df = staging.change_log_audit(
        spark, write_feed_tables(tmp_path, {ORDERS: rows})
    )
    assert collect_tuples(audit_df.drop("feed")) == [
        ("headless", 1, 0, 0, 0, 0, True),
        ("stale", 3, 0, 2, 1, 1, False),
        ("tied", 3, 2, 0, 0, 0, False),
    ]


def test_audit_is_independent_of_block_size_with_repeated_cdc_seq(
    spark, awkward_tables
):
    changes_df = staging.stage_erp_changes(spark, awkward_tables).unionByName(
        spark.range(50).selectExpr(
            "'log' AS feed",
            "'stuck' AS entity",
            "7L AS cdc_seq",
            "timestamp_seconds(id) AS cdc_ts",
            "IF(id % 5 = 0, 'D', 'U') AS cdc_op",
        ),
        allowMissingColumns=True,
    )
    small_block_audit_df = audit_change_logs(changes_df, block_rows=3)
    assert_same_rows(small_block_audit_df, audit_change_logs(changes_df))
    assert ("log", "stuck", 50, 0, 0, 0, 10, True) in collect_tuples(
        small_block_audit_df
    )


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory) -> str:
    """Write three days of POS lines (one invalid, duplicates, two conflicts) and two readings."""
    lines = [line("clean"), line("resent"), line(None), line("price"), line("two")]
    lines += [line(txn_id, ingest_date=SECOND) for txn_id in ("resent", "price", "new")]
    lines += [
        line("price", unit_price=9.0, ingest_date=SECOND),
        line("two", unit_price=9.0, receipt_note="x", ingest_date=SECOND),
        line("new", ingest_date=date(2025, 9, 3)),
    ]
    rows_by_feed = {POS: lines, TELEMETRY: [reading(), reading()]}
    return write_feed_tables(tmp_path_factory.mktemp("deliveries"), rows_by_feed)


def test_feed_row_funnel(spark, deliveries):
    assert collect_tuples(staging.feed_row_funnel(spark, deliveries)) == [
        (POS.name, FIRST, 5, 1, 0, 2, 2),
        (POS.name, SECOND, 5, 0, 2, 2, 1),
        (POS.name, date(2025, 9, 3), 1, 0, 1, 0, 0),
        (TELEMETRY.name, FIRST, 2, 0, 1, 0, 1),
    ]


def test_conflict_field_differences(spark, deliveries):
    assert collect_tuples(staging.conflict_field_differences(spark, deliveries)) == [
        (POS.name, "receipt_note", 1, 0),
        (POS.name, "unit_price", 2, 1),
    ]


def test_resent_files(spark, deliveries):
    first_path, second_path, third_path = (
        f"raw/{POS.name}/ingest_date=2025-09-0{day}/a.parquet" for day in "123"
    )
    assert collect_tuples(ingestion.resent_files(spark, deliveries).drop("feed")) == [
        (second_path, 5, 2, first_path, False),
        (third_path, 1, 1, second_path, True),
    ]


def test_basket_span_profile(spark, tmp_path):
    baskets = [("one", 1, "GT"), ("one", 1, "GT"), ("other", 1, "MT"), (None, 1, "GT")]
    baskets += [
        ("wide", 1, "GT"),
        ("wide", 1, "MT"),
        ("wide", 2, "MT"),
        ("wide", 2, "MT"),
    ]
    rows = [
        line(str(i), basket_id=basket_id, event_ts=on(day), channel=channel)
        for i, (basket_id, day, channel) in enumerate(baskets)
    ]
    profile_df = sales.basket_span_profile(
        spark, write_feed_tables(tmp_path, {POS: rows})
    )
    assert collect_tuples(profile_df) == [(1, 1, 2, 3, 0), (2, 2, 1, 4, 2)]


def test_negative_line_report(spark, tmp_path):
    rows = [
        line("sale", qty=4, unit_price=10.0),
        line("return", qty=-1, unit_price=10.0),
        line("twice negative", qty=-2, unit_price=-3.0),
        line("negative discount", qty=1, unit_price=1.0, discount_amount=-5.0),
        line("elsewhere", outlet_code="OUT-2"),
    ]
    report_df = sales.negative_line_report(
        spark, write_feed_tables(tmp_path, {POS: rows})
    )
    assert collect_tuples(report_df) == [("OUT-1", FIRST, 4, 37, 1, -10, 2, 7, 25)]


def test_case_pack_gaps(spark, tmp_path):
    skus = ["agreed", "disputed", "missing"]
    products = [change("I", on(1), 1, sku_code=sku, case_pack=12.0) for sku in skus]
    rows = [line(sku, sku_code=sku, uom="CS") for sku in [*skus, "unknown"]]
    rows += [
        line("more", sku_code="disputed", uom="CS", qty=1),
        line(sku_code="missing", uom="EA"),
    ]
    factors = {"sku_code": skus[:2], "eaches_per_case": [12.0, 10.0]}
    units = {"base_uom": ["EA"] * 2, "case_uom": ["CS"] * 2}
    pq.write_table(pa.table(factors | units), tmp_path / "uom_conversion.parquet")
    gaps_df = sales.case_pack_gaps(
        spark, write_feed_tables(tmp_path, {POS: rows, PRODUCTS: products})
    )
    assert collect_tuples(gaps_df) == [
        ("disputed", 2, 4, 10, 12, 8),
        ("missing", 1, 3, None, 12, 36),
        ("unknown", 1, 3, None, None, None),
    ]


def test_control_totals(spark):
    factors_df = spark.sql(
        "VALUES ('A', 6.5, 'EA', NULL), ('BÉ', 6.5, 'EA', 'CS'), ('CCC', 12, NULL, NULL)"
        " AS factors(sku_code, eaches_per_case, base_uom, case_uom)"
    )
    assert collect_tuples(
        compute_control_totals({CASE_FACTORS: factors_df}).drop("table_name")
    ) == [
        ("base_uom", 3, 1, 1, 4),
        ("case_uom", 3, 2, 1, 2),
        ("eaches_per_case", 3, 0, 2, 25),
        ("sku_code", 3, 0, 3, 6),
    ]
