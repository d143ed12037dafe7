"""Tests that streaming output matches the batch models regardless of arrival order or crashes."""

from __future__ import annotations

import json
import random
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from coldledger import cli
from coldledger.feeds import ORDERS, OUTLETS, POS, TELEMETRY, WMS
from coldledger.functions.timekeeping import utc_hour
from coldledger.incremental.cycles import CYCLES
from coldledger.incremental.keys import QUARANTINE
from coldledger.incremental.orders import LIVE_ORDERS
from coldledger.incremental.outlets import HISTORY
from coldledger.incremental.sales import RUNNING_TOTALS
from coldledger.models import cold_chain, masters, orders, sales, scans
from coldledger.operators.validation import get_accepted_rows, get_rejected_rows
from coldledger.queries import common
from coldledger.sources.tables import FeedTables
from coldledger.storage.batches import BatchStore
from coldledger.storage.folders import Folder
from coldledger.streaming import operations, telemetry, till_lines
from coldledger.streaming.arrivals import FILE_AUDIT, read_arrivals
from tests.comparison import assert_same_rows, collect_tuples
from tests.data_folder import write_raw_file, write_sample_data_folder, write_text
from tests.rows import make_feed_table, landed, line, reading


class CrashingStore(BatchStore):
    """A store that fails after committing the second micro-batch, before Spark checkpoints it."""

    def apply(self, name, job, df):
        applied = super().apply(name, job, df)
        if len(self.applied()) == 2:
            raise ConnectionError("lost after the commit")
        return applied


@pytest.fixture
def tables(spark, awkward_tables) -> FeedTables:
    return FeedTables(spark, awkward_tables)


@pytest.fixture
def stream(spark, awkward_tables, tmp_path):
    """Return a runner that streams a shuffled feed in three batches, with a crash and restart."""

    def run_stream(feed, start_query) -> BatchStore:
        table = pq.read_table(f"{awkward_tables}/{feed.name}.parquet")
        row_order = random.Random(1).sample(range(table.num_rows), table.num_rows)
        (tmp_path / "inbox").mkdir()
        for i in range(3):
            pq.write_table(
                table.take(row_order[i::3]), tmp_path / "inbox" / f"{i}.parquet"
            )
        arrivals = read_arrivals(
            spark, str(tmp_path / "inbox"), feed, files_per_batch=1
        )
        with pytest.raises(StreamingQueryException, match="lost after the commit"):
            start_query(
                arrivals, CrashingStore(spark, tmp_path / "store")
            ).awaitTermination()
        store = BatchStore(spark, tmp_path / "store")
        start_query(arrivals, store).awaitTermination()
        assert len(store.applied()) == 3
        return store

    return run_stream


def assert_matches_model(stored_df, model_df) -> None:
    assert_same_rows(stored_df, model_df.select(*stored_df.columns))


def test_each_line_is_written_exactly_once(stream, tables):
    store = stream(POS, till_lines.ingest)
    assert_matches_model(store.read(till_lines.RAW_LINES), tables.accepted(POS))
    assert_matches_model(
        store.read(QUARANTINE).drop("batch"), get_rejected_rows(tables.landed(POS), POS)
    )
    total_df = till_lines.summarise_ingest(store).selectExpr(
        "sum(accepted_rows + quarantined_rows)"
    )
    assert total_df.first()[0] == tables.landed(POS).count()


def test_daily_sales(stream, tables):
    history_df = common.get_outlet_versions(tables)
    store = stream(POS, partial(till_lines.daily_sales, outlet_history=history_df))
    measures = sales.get_measure_columns(
        "sales_lines", "revenue_eligible_lines", "gross_sales_inr", "net_sales_inr"
    )
    expected_df = (
        common.get_lines_with_outlet(tables).groupBy(*sales.DAILY_GRAIN).agg(*measures)
    )
    assert_matches_model(
        store.read(RUNNING_TOTALS).drop("net_eligible_lines"), expected_df
    )


def test_hourly_excursions(stream, tables):
    expected_df = (
        common.readings(tables)
        .groupBy("warehouse_code", utc_hour("corrected_ts").alias("hour_start"))
        .agg(*cold_chain.counts(), F.max("temperature_c").alias("max_temperature_c"))
    )
    assert_matches_model(
        stream(TELEMETRY, telemetry.hourly_excursions).read(telemetry.HOURLY),
        expected_df,
    )


def test_live_orders(stream, tables):
    stored_df = stream(ORDERS, operations.live_orders).read(LIVE_ORDERS)
    assert_matches_model(stored_df, orders.live_orders(tables.staged(ORDERS)))


def test_outlet_history(stream, tables):
    stored_df = stream(OUTLETS, operations.outlet_history).read(HISTORY)
    assert_matches_model(stored_df, masters.outlet_history(tables.staged(OUTLETS)))


def test_warehouse_cycles(stream, tables):
    expected_df = scans.warehouse_cycles(tables.staged(WMS)).filter(
        "stage_scans + dispatch_scans > 0"
    )
    assert_matches_model(
        stream(WMS, operations.warehouse_cycles).read(CYCLES), expected_df
    )


def test_late_reading_merges_two_sessions(spark, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "store")
    inbox.mkdir()

    def process_batch(batch_number: int, *times: str) -> list[tuple]:
        rows = [reading(reading_ts=f"2025-09-0{time}Z") for time in times]
        pq.write_table(
            make_feed_table(TELEMETRY, rows), inbox / f"{batch_number}.parquet"
        )
        cli.main(
            ["stream", "gateway-sessions", "--inbox", str(inbox), "--output", output]
        )
        assert json.loads(capsys.readouterr().out) == {"applied_batches": batch_number}
        return collect_tuples(
            BatchStore(spark, output).read(telemetry.SESSIONS), "first_seen", "readings"
        )

    sep_1 = datetime(2025, 9, 1)
    sep_3 = datetime(2025, 9, 3, 0, 0, 1)
    assert process_batch(1, "1T00:00:00", "2T00:00:00", "3T00:00:01") == [
        (sep_1, 2),
        (sep_3, 1),
    ]
    assert process_batch(2, "1T00:00:00", "1 00:00:00", "2T12:00:00") == [(sep_1, 5)]


def test_stream_derives_provenance_from_landing_path(spark, tmp_path):
    path = "pos_transactions/ingest_date=2025-09-02/a b.parquet"
    write_raw_file(tmp_path, path, [line(None), line()])
    store = BatchStore(spark, tmp_path / "store")

    arrivals = read_arrivals(spark, str(tmp_path / "raw" / POS.name), POS)
    till_lines.ingest(arrivals, store).awaitTermination()

    provenance = collect_tuples(store.read(till_lines.RAW_LINES), *POS.provenance)
    assert provenance == [(f"raw/{path}", 2, date(2025, 9, 2))]


def test_stream_maps_erp_column_names(spark, tmp_path):
    inbox = write_sample_data_folder(tmp_path) / "raw" / ORDERS.group / ORDERS.name
    store = BatchStore(spark, tmp_path / "store")
    operations.live_orders(
        read_arrivals(spark, str(inbox), ORDERS), store
    ).awaitTermination()
    assert collect_tuples(store.read(LIVE_ORDERS), "order_number") == [("ORD1",)]


def test_stream_handles_schema_drift_and_corrupt_files_like_batch_build(
    spark, tables, tmp_path
):
    partition = "pos_transactions/ingest_date=2025-09-02"
    write_raw_file(
        tmp_path, f"{partition}/usual.parquet", [line("disputed"), line("kept")]
    )
    coupon_rows = [
        line("disputed", coupon="A"),
        line(None, coupon="B"),
        line("kept", coupon=None),
    ]
    write_raw_file(tmp_path, f"{partition}/wider.parquet", coupon_rows)
    write_raw_file(tmp_path, f"{partition}/drifted.parquet", [line("drifted", qty="3")])
    write_raw_file(tmp_path, f"{partition}/narrow.parquet", [{"txn_id": "narrow"}])
    # Deliberately truncated Parquet file.
    write_text(tmp_path, f"raw/{partition}/cut.parquet", "PAR1")
    store = BatchStore(spark, tmp_path / "store")
    arrivals = read_arrivals(spark, str(tmp_path / "raw" / POS.name), POS)
    start_query = partial(
        till_lines.daily_sales, outlet_history=common.get_outlet_versions(tables)
    )

    start_query(arrivals, store).awaitTermination()
    write_text(tmp_path, f"raw/{partition}/only_cut.parquet", "PAR1")
    start_query(arrivals, store).awaitTermination()

    assert collect_tuples(
        store.read(RUNNING_TOTALS), "sales_lines", "gross_sales_inr"
    ) == [(2, 75)]
    ((payload,),) = collect_tuples(store.read(QUARANTINE), "payload")
    assert json.loads(payload)["coupon"] == "B"
    audit = collect_tuples(
        store.read(FILE_AUDIT), "file_path", "reject_reason", "extra_columns"
    )
    assert {path.split("/")[-1]: rest for path, *rest in audit} == {
        "usual.parquet": [None, ""],
        "wider.parquet": [None, "coupon"],
        "drifted.parquet": [None, ""],
        "narrow.parquet": ["MISSING_COLUMNS", ""],
        "cut.parquet": ["UNREADABLE", ""],
        "only_cut.parquet": ["UNREADABLE", ""],
    }


def test_ingest_writes_lines_without_intermediate_copy(spark, tmp_path, monkeypatch):
    write_raw_file(
        tmp_path,
        "pos_transactions/ingest_date=2025-09-02/a.parquet",
        [line(None), line()],
    )
    store = BatchStore(spark, tmp_path / "store")
    written_columns = []
    write_table = Folder.write_table

    def write_table_spy(folder, df, *partition_by):
        written_columns.extend(df.columns)
        return write_table(folder, df, *partition_by)

    monkeypatch.setattr(Folder, "write_table", write_table_spy)
    till_lines.ingest(
        read_arrivals(spark, str(tmp_path / "raw"), POS), store
    ).awaitTermination()

    assert written_columns.count("payload_hash") == 1
    expected_df = get_accepted_rows(landed(spark, POS, [line()]), POS)
    assert store.read(till_lines.RAW_LINES).dtypes == expected_df.dtypes
    assert collect_tuples(
        till_lines.summarise_ingest(store), "accepted_rows", "quarantined_rows"
    ) == [(1, 1)]


def test_daily_sales_reuses_provided_outlet_index_after_restart(
    stream, tables, monkeypatch
):
    outlet_index = sales.index_outlets(common.get_outlet_versions(tables))
    monkeypatch.setattr(sales, "index_outlets", lambda _: pytest.fail("Indexed again"))

    store = stream(POS, partial(till_lines.daily_sales, outlet_history=outlet_index))

    lines_df = sales.with_outlet(common.sales_lines(tables), outlet_index)
    expected_df = lines_df.groupBy(*sales.DAILY_GRAIN).agg(
        *sales.get_measure_columns("sales_lines")
    )
    assert collect_tuples(
        store.read(RUNNING_TOTALS), *expected_df.columns
    ) == collect_tuples(expected_df)
