"""Test ``BatchStore`` and the incremental jobs that maintain its tables."""

from __future__ import annotations

import json
import random
import shutil
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from coldledger import cli
from coldledger.errors import ConcurrentRunError
from coldledger.feeds import ORDERS, OUTLETS, POS, TELEMETRY
from coldledger.incremental import orders, outlets, sales
from coldledger.incremental.keys import QUARANTINE
from coldledger.models.sales import index_outlets
from coldledger.operators.key_filters import MAX_BROADCAST_ROWS
from coldledger.operators.validation import validate_rows
from coldledger.queries.sql import load_statement
from coldledger.storage.batches import BatchStore, Table
from coldledger.storage.folders import Folder
from coldledger.streaming import telemetry
from tests.comparison import get_physical_plan, collect_tuples
from tests.rows import change, landed, line, reading

STOCK = Table("stock", key=("item",))


@pytest.fixture
def store(spark, tmp_path) -> BatchStore:
    return BatchStore(spark, tmp_path, compact_every=2)


@pytest.fixture(scope="module")
def no_outlets(spark):
    history_schema = """outlet_code STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, is_deleted BOOLEAN,
        channel STRING, warehouse_code STRING"""
    return index_outlets(spark.createDataFrame([], history_schema))


def upsert_stock(batch, rows) -> None:
    batch.delete(STOCK, rows)
    batch.append(STOCK, rows.filter("amount > 0"))


def stock(spark, **amounts: int):
    return spark.createDataFrame(list(amounts.items()), "item STRING, amount INT")


def test_batches_upsert_by_key_across_compaction(spark, store):
    expected: dict[str, int] = {}
    for i, amounts in enumerate(
        [{"a": 1, "b": 1}, {"a": 2}, {"b": 0}, {"b": 4}, {"a": 5}]
    ):
        assert store.apply(f"day/{i}", upsert_stock, stock(spark, **amounts))
        expected |= amounts
        assert dict(collect_tuples(store.read(STOCK))) == {
            item: n for item, n in expected.items() if n
        }
    assert collect_tuples(store.snapshot(after="day/1").read(STOCK)) == [
        ("a", 2),
        ("b", 1),
    ]
    assert not any("part=00000001" in path for path in store.read(STOCK).inputFiles())


def test_few_deletes_do_not_trigger_compaction(spark, store):
    for i, amounts in enumerate([dict.fromkeys("abcdefghijkl", 1), {"a": 2}, {"a": 3}]):
        store.apply(str(i), upsert_stock, stock(spark, **amounts))
    assert any("part=00000001" in path for path in store.read(STOCK).inputFiles())


def test_parts_are_merged_with_or_without_deletes(spark, tmp_path):
    store = BatchStore(spark, tmp_path, compact_every=99, merge_parts=2)
    journal = Table("journal")
    rng, expected = random.Random(1), {}

    def upsert_and_append_journal(batch, rows) -> None:
        upsert_stock(batch, rows)
        batch.append(journal, rows)

    for i in range(7):
        amounts = {item: rng.randrange(3) for item in rng.sample("abcdef", 3)}
        store.apply(str(i), upsert_and_append_journal, stock(spark, **amounts))
        expected |= amounts
        assert dict(collect_tuples(store.read(STOCK))) == {
            item: n for item, n in expected.items() if n
        }
    assert store.read(journal).count() == 21
    assert get_scanned_batch_positions(store.read(journal)) == {4, 6, 7}


def get_scanned_batch_positions(rows) -> set[int]:
    """Return the log positions of the batches whose data files the DataFrame scans."""
    data_files = (path for path in rows.inputFiles() if "/rows/part=" in path)
    return {int(path.partition("part=")[2][:8]) for path in data_files}


def test_lookup_with_one_late_key_avoids_full_scan(spark, tmp_path):
    store = BatchStore(spark, tmp_path)
    for day in range(1, 10):
        store.apply(
            str(day),
            upsert_stock,
            stock(spark, **{f"{day}{item}": day for item in "abc"}),
        )

    result_df = store.snapshot().look_up(
        STOCK, stock(spark, **{"2b": 0, "9a": 0}).select("item")
    )

    assert collect_tuples(result_df) == [("2b", 2), ("9a", 9)]
    assert get_scanned_batch_positions(result_df) == {2, 9}
    assert "LessThanOrEqual(item,2b)" in get_physical_plan(result_df)


def test_batches_are_atomic_and_idempotent(spark, store):
    def crash_before_commit(batch, rows) -> None:
        upsert_stock(batch, rows)
        raise SystemExit

    store.apply("first", upsert_stock, stock(spark, a=1))
    with pytest.raises(SystemExit):
        store.apply("second", crash_before_commit, stock(spark, a=2))
    assert collect_tuples(store.read(STOCK)) == [("a", 1)]

    assert store.apply("second", upsert_stock, stock(spark, a=2))
    assert not store.apply("first", upsert_stock, stock(spark, a=1))
    assert collect_tuples(store.read(STOCK)) == [("a", 2)]


def test_commit_fails_after_concurrent_write(spark, store):
    with pytest.raises(ConcurrentRunError):
        store.apply(
            "slow",
            lambda _, rows: store.apply("fast", upsert_stock, rows),
            stock(spark, a=1),
        )
    assert store.applied() == ["fast"]


def test_conflict_permanently_retracts_line(spark, store):
    batches = {
        "one": [line("kept"), line("disputed"), line(None)],
        "two": [line("kept", file_path="an earlier file"), line("disputed", qty=9)],
        "three": [line("disputed"), line("disputed", qty=10)],
    }
    for batch_id, rows in batches.items():
        store.apply(batch_id, sales.merge_lines, landed(spark, POS, rows))

    assert collect_tuples(
        sales.get_line_states(store.read(sales.LINES)).drop("business_date", "channel")
    ) == [
        ("disputed", 1, "RETRACTED", "one", "two", None),
        ("kept", 1, "LIVE", "one", None, 37.5),
    ]
    assert ("kept", "an earlier file") in collect_tuples(
        store.read(sales.LINES), "txn_id", "file_path"
    )
    assert collect_tuples(store.read(QUARANTINE), "batch", "reasons") == [
        ("one", "MISSING:txn_id")
    ]


def test_totals_become_null_then_are_deleted_as_lines_are_retracted(
    spark, store, no_outlets
):
    def apply_and_get_totals(batch_id: str, *rows: dict) -> list[tuple]:
        job = partial(sales.update_running_totals, outlets=no_outlets)
        store.apply(batch_id, job, landed(spark, POS, rows))
        return collect_tuples(
            store.read(sales.RUNNING_TOTALS), "sales_lines", "gross_sales_inr"
        )

    assert apply_and_get_totals(
        "one", line("priced"), line("unpriced", unit_price=None)
    ) == [(2, 37.5)]
    assert apply_and_get_totals("two", line("priced", channel="MT")) == [(1, None)]
    assert apply_and_get_totals("three", line("unpriced"), line("priced", qty=1)) == []


def test_refresh_rewrites_only_changed_date_partitions(spark, store, no_outlets):
    def make_line(day: int, txn_id: str, **overrides) -> dict:
        return line(txn_id, event_ts=f"2025-09-0{day}T06:00:00Z", **overrides)

    factors_df = spark.createDataFrame(
        [], "sku_code STRING, eaches_per_case DECIMAL(18,6)"
    )
    refresh = partial(sales.refresh_mart, outlets=no_outlets, case_factors=factors_df)
    store.apply(
        "one",
        refresh,
        landed(spark, POS, [make_line(1, "a"), make_line(2, "b"), make_line(3, "c")]),
    )
    second_batch = [
        make_line(1, "a"),
        make_line(2, "d"),
        make_line(5, "c"),
        make_line(4, "e"),
    ]
    store.apply("two", refresh, landed(spark, POS, second_batch))

    previous_df = store.snapshot(after="one").read(sales.DAILY_MART)
    changes_df = sales.find_restatements(previous_df, store.read(sales.DAILY_MART))
    assert collect_tuples(changes_df, "business_date", "change_type") == [
        (date(2025, 9, 1), "UNCHANGED"),
        (date(2025, 9, 2), "RESTATED"),
        (date(2025, 9, 3), "REMOVED"),
        (date(2025, 9, 4), "ADDED"),
    ]
    rewritten_partitions = Path(store.root.path).glob(
        "sales_daily/rows/part=00000002*/business_date=*"
    )
    assert sorted(partition.name[-2:] for partition in rewritten_partitions) == [
        "02",
        "04",
    ]


def test_history_merge_handles_late_tied_and_conflicting_changes(spark, store):
    def apply_and_get_history(
        batch_id: str, *changes: tuple[int, int, str]
    ) -> list[tuple]:
        rows = [
            change(
                "U",
                f"2025-09-0{day}T00:00:00Z",
                cdc_seq,
                outlet_code="OUT-1",
                channel=channel,
            )
            for day, cdc_seq, channel in changes
        ]
        store.apply(batch_id, outlets.merge_history, landed(spark, OUTLETS, rows))
        columns = ("valid_from", "valid_to", "channel", "previous_channel")
        return [
            row[1:] for row in collect_tuples(store.read(outlets.HISTORY), *columns)
        ]

    sep_3 = datetime(2025, 9, 3)
    sep_5 = datetime(2025, 9, 5)
    assert apply_and_get_history("tie", (1, 1, "GT"), (5, 2, "MT"), (5, 3, "ECOM")) == [
        (sep_5, "GT", None),
        (None, "ECOM", "GT"),
    ]
    assert apply_and_get_history(
        "late change, disputed winner", (3, 4, "HORECA"), (5, 3, "GT")
    ) == [
        (sep_3, "GT", None),
        (sep_5, "HORECA", "GT"),
        (None, "MT", "HORECA"),
    ]


def test_conflicting_delete_restores_order(spark, store):
    order = {"order_number": "ORD1", "order_value_gross": 10.0}
    batches = [
        change("I", "2025-09-02T00:00:00Z", 1, **order),
        change("D", "2025-09-01T00:00:00Z", 2, **order),
        change("D", "2025-09-01T00:00:00Z", 2, order_number="ORD1"),
    ]
    for i, row in enumerate(batches):
        store.apply(str(i), orders.merge_and_report, landed(spark, ORDERS, [row]))
    assert collect_tuples(store.read(orders.BATCH_REPORT)) == [
        ("0", 1, 0, 0, 1, 10),
        ("1", 0, 0, 1, 0, None),
        ("2", 1, 0, 0, 1, 10),
    ]


def test_cli_merges_batch(store, awkward_tables, capsys):
    input_path = f"{awkward_tables}/{OUTLETS.name}.parquet"
    command = [
        "merge",
        "outlet-history",
        "--output",
        store.root.path,
        "--rows",
        input_path,
    ]
    for applied in (True, False):
        assert cli.main([*command, "--batch", "all"]) == 0
        assert json.loads(capsys.readouterr().out) == {"applied": applied}
    assert not store.read(outlets.HISTORY).isEmpty()


def make_stock_df(spark, amount: int, step: int = 1):
    ids_df = spark.range(0, 4 * MAX_BROADCAST_ROWS, step)
    return ids_df.selectExpr("CAST(id AS STRING) AS item", f"{amount} AS amount")


def test_bulk_deletes_remove_only_matching_rows(spark, tmp_path):
    store = BatchStore(spark, tmp_path)
    store.apply("all", upsert_stock, make_stock_df(spark, 1))
    store.apply("halves", upsert_stock, make_stock_df(spark, 2, step=2))
    store.apply("quarters", upsert_stock, make_stock_df(spark, 0, step=4))

    result_df = store.read(STOCK).selectExpr("CAST(item AS INT) % 4 AS rest", "amount")
    expected = [
        (1, 1, MAX_BROADCAST_ROWS),
        (2, 2, MAX_BROADCAST_ROWS),
        (3, 1, MAX_BROADCAST_ROWS),
    ]
    assert collect_tuples(result_df.groupBy("rest", "amount").count()) == expected


def test_sha256_hashes_are_stored_with_low_overhead(spark, store):
    hashes_df = spark.range(50_000).selectExpr(
        "sha2(CAST(id AS STRING), 256) AS payload_hash"
    )
    store.apply(
        "all", lambda batch, rows: batch.append(Table("hashes"), rows), hashes_df
    )
    assert store.root.size() < 40 * 50_000


def test_large_key_sets_are_not_broadcast_despite_small_files(spark, tmp_path):
    store = BatchStore(spark, tmp_path / "store")
    store.apply("all", upsert_stock, make_stock_df(spark, 1))
    store.apply("halves", upsert_stock, make_stock_df(spark, 2, step=2))
    keys_df = (store.root / "sought").write_table(
        make_stock_df(spark, 0, step=2).select("item")
    )

    result_df = store.snapshot().look_up(STOCK, keys_df)

    assert collect_tuples(result_df.groupBy("amount").count()) == [
        (2, 2 * MAX_BROADCAST_ROWS)
    ]
    assert "ShuffledHashJoin LeftSemi" in get_physical_plan(result_df)
    assert "ShuffledHashJoin LeftAnti" in get_physical_plan(result_df)


def test_hourly_aggregates_validate_pruned_columns(spark):
    raw_df = landed(spark, TELEMETRY, [reading(gps_lat=10.0), reading(gps_lat=91.0)])
    stored_df = telemetry._update_hourly_aggregates.store_checked(
        validate_rows(raw_df, TELEMETRY)
    )
    assert "gps_lat" not in stored_df.columns
    assert collect_tuples(stored_df, "errors") == [("",), ("OUT_OF_RANGE:gps_lat",)]


def test_running_totals_validate_pruned_columns(spark):
    raw_df = landed(spark, POS, [line(uom="EA"), line(uom="KG")])
    stored_df = sales.update_running_totals.store_checked(validate_rows(raw_df, POS))
    assert "uom" not in stored_df.columns
    assert collect_tuples(stored_df, "errors") == [("",), ("UNKNOWN_VALUE:uom",)]
    assert json.loads(stored_df.filter("NOT accepted").first().payload)["uom"] == "KG"


def test_split_parts_support_read_delete_and_merge(spark, tmp_path):
    store = BatchStore(spark, tmp_path, merge_parts=4)
    input_df = spark.sql(
        "SELECT * FROM VALUES ('a', true), ('b', false), ('c', true) t(item, sound)"
    )

    def append_split(batch, df):
        assert collect_tuples(
            batch.append_split(STOCK, df, "sound", ["item"])
        ) == collect_tuples(df)

    def upsert(batch, df):
        batch.delete(STOCK, df)
        batch.append(STOCK, df.select("item"))

    store.apply("none sound", append_split, input_df.filter("NOT sound"))
    assert collect_tuples(store.read(STOCK)) == []
    store.apply("split", append_split, input_df)
    store.apply("whole", upsert, input_df.filter("item = 'a'"))
    assert collect_tuples(store.read(STOCK)) == [("a",), ("c",)]
    assert collect_tuples(store.snapshot().look_up(STOCK, input_df.select("item"))) == [
        ("a",),
        ("c",),
    ]
    store.apply("merged", append_split, input_df.filter("item > 'a'"))
    assert collect_tuples(store.read(STOCK)) == [("a",), ("c",), ("c",)]
    assert collect_tuples(store.snapshot(after="split").read(STOCK)) == [("a",), ("c",)]


def test_batch_does_not_read_back_its_own_writes(spark, store, monkeypatch):
    store.apply("one", upsert_stock, stock(spark, a=1, b=1))

    def failing_read_table(folder, schema):
        df = spark.read.schema(schema).parquet(folder.path)
        return df.filter("assert_true(rand() < 0, 'read back') IS NULL")

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "read_table", failing_read_table)
        store.apply("two", upsert_stock, stock(spark, b=2, c=2))

    result_df = store.snapshot().look_up(STOCK, stock(spark, c=0).select("item"))
    assert get_scanned_batch_positions(result_df) == {2}
    assert collect_tuples(store.read(STOCK)) == [("a", 1), ("b", 2), ("c", 2)]


@pytest.mark.parametrize(
    ("items", "span"),
    [
        ([], [None, None]),
        ([None], [None, None]),
        (["b", None, "", "é", "b"], ["", "é"]),
    ],
)
def test_log_records_key_range_and_delete_count_for_edge_case_keys(
    spark, store, items, span
):
    store.apply("one", upsert_stock, stock(spark, a=1))
    input_df = spark.createDataFrame(
        [(item, 1) for item in items], "item STRING, amount INT"
    )
    store.apply("two", upsert_stock, input_df)

    entry = json.loads(store.root.read_text("log/00000002.two.json"))[STOCK.name]
    assert entry["ranges"][entry["rows"][-1]] == {"item": span}
    assert list(entry["deleted_keys"].values()) == [len(set(items))]


def test_rejected_and_accepted_rows_are_stored_in_separate_files(spark):
    raw_df = landed(spark, POS, [line(), line(None), line(), line(None)]).coalesce(1)
    stored_df = sales.update_running_totals.store_checked(validate_rows(raw_df, POS))
    files_df = stored_df.selectExpr("input_file_name() AS path", "accepted").distinct()
    assert len(set(collect_tuples(files_df, "path"))) == files_df.count() == 2
    assert collect_tuples(stored_df, "file_row", "accepted") == [
        (1, True),
        (2, False),
        (3, True),
        (4, False),
    ]
    assert (
        collect_tuples(
            sales.update_running_totals.store_checked(
                validate_rows(raw_df.limit(0), POS)
            )
        )
        == []
    )
