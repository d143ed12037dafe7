"""Tests that runs replace tables atomically and cannot execute concurrently."""

from __future__ import annotations

import time

import pytest

from coldledger.errors import (
    ConcurrentRunError,
    MetricsUnavailableError,
    TableNotFoundError,
)
from coldledger.plans.build import publish
from coldledger.queries.files import feed_completeness
from coldledger.storage.folders import create_scratch_folder, temporary_folder
from coldledger.storage.warehouse import FILE_AUDIT, QUARANTINE, Run, Warehouse
from tests.comparison import assert_same_rows, collect_tuples


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path, lease_seconds=2)


def load(run: Run, label: str) -> None:
    df = run.spark.sql("SELECT :label AS label", {"label": label})
    run.write("source", df)
    run.write(QUARANTINE, df)


def wait_for_expiry(warehouse: Warehouse) -> None:
    while warehouse.ledger.is_alive(warehouse.ledger.latest()):
        time.sleep(0.1)


def test_failed_and_killed_runs_preserve_data_but_make_metrics_unavailable(warehouse):
    def get_state() -> tuple:
        try:
            metrics_available = bool(warehouse.published())
        except MetricsUnavailableError:
            metrics_available = False
        run_ids = [
            run_id
            for (run_id,) in collect_tuples(warehouse.history(QUARANTINE), "run_id")
        ]
        committed_label = warehouse.loaded("source").first().label
        return (
            warehouse.ledger.latest().status,
            committed_label,
            run_ids,
            metrics_available,
        )

    with warehouse.start_run("here") as run:
        load(run, "good")
        run.commit_load()
        publish(run)
    assert get_state() == ("SUCCESS", "good", [1], True)

    with pytest.raises(OSError), warehouse.start_run("here") as run:
        load(run, "failed")
        raise OSError("disk full")
    assert get_state() == ("FAILED", "good", [1], False)
    assert warehouse.ledger.latest().details["error"] == "OSError: disk full"

    with pytest.raises(SystemExit), warehouse.start_run("here") as run:
        load(run, "killed")
        raise SystemExit
    assert get_state() == ("RUNNING", "good", [1], False)

    wait_for_expiry(warehouse)
    with warehouse.start_ingest("here") as run:
        load(run, "ingested")
    assert get_state() == ("INGESTED", "ingested", [1, 4], False)


def test_active_run_blocks_concurrent_runs_beyond_initial_lease(warehouse):
    with warehouse.start_ingest("first"):
        time.sleep(3)
        with pytest.raises(ConcurrentRunError), warehouse.start_run("second"):
            pytest.fail("The second run started")
    assert [run.source for run in warehouse.ledger.runs()] == ["first"]


def test_superseded_run_cannot_commit(warehouse):
    with warehouse.start_run("stalled") as stalled_run:
        load(stalled_run, "stalled")
    wait_for_expiry(warehouse)
    with warehouse.start_ingest("newer"), pytest.raises(ConcurrentRunError):
        stalled_run.commit_load()
    with pytest.raises(TableNotFoundError):
        warehouse.loaded("source")


def test_report_retains_audit_history_but_counts_only_latest_run(
    spark, awkward_tables, warehouse
):
    first_report_df = feed_completeness(spark, awkward_tables, warehouse.root.path)
    assert_same_rows(
        feed_completeness(spark, awkward_tables, warehouse.root.path), first_report_df
    )
    audits_df = warehouse.reports().history(FILE_AUDIT)
    assert collect_tuples(audits_df.select("run_id").distinct()) == [(1,), (2,)]


def test_scratch_folder_persists_in_checkpoint_dir_and_temporary_folder_is_deleted(
    spark,
):
    scratch_folder = create_scratch_folder(spark, "test")
    with temporary_folder(spark, "test") as temp_folder:
        temp_folder.write_text("note", "soon gone")
    assert scratch_folder.path.startswith(spark.conf.get("spark.checkpoint.dir", "/"))
    assert scratch_folder.has("")
    assert not temp_folder.has("")
