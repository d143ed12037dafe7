"""End-to-end tests of a warehouse build, its metrics and the CLI on a small dataset."""

from __future__ import annotations

import json
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from coldledger import cli
from coldledger.plans.build import build, build_from_folder
from coldledger.queries import cold_chain
from coldledger.storage import folders
from coldledger.storage.warehouse import Warehouse
from tests.data_folder import write_sample_data_folder


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    """Build a warehouse twice: first through the Python API, then through the CLI."""
    root = tmp_path_factory.mktemp("build")
    data_dir = str(write_sample_data_folder(root / "data"))
    output_dir = str(root / "out")
    build_from_folder(spark, data_dir, output_dir)
    assert cli.main(["build", "--data", data_dir, "--output", output_dir]) == 0
    return Warehouse(spark, output_dir)


def test_published_tables_can_be_queried_in_sql(spark, warehouse):
    warehouse.published().create_views()
    assert spark.sql("SELECT sum(sales_lines) FROM sales_daily").first()[0] == 3


def test_cli_commands_print_json(warehouse, capsys):
    def run_cli(*args: str):
        assert cli.main([*args, "--output", warehouse.root.path]) == 0
        return json.loads(capsys.readouterr().out)

    (trace_row,) = run_cli("metric", "trace", "--lookup-key", "TX-OLD")["rows"]
    assert (trace_row["file_row"], trace_row["schema_version"]) == (2, "pos-v1")
    assert run_cli("filters")["last_day"] == "2025-12-31"
    assert [run["status"] for run in run_cli("runs")] == ["SUCCESS", "SUCCESS"]
    assert [row["list_name"] for row in run_cli("problems")] == [
        "conflicts",
        "files",
        "quarantine",
    ]
    report = run_cli("verify")
    assert report["evidence"]["sales"]["gross_sales_inr"] == 87.5
    assert report["first_gateway_gaps"][0]["missing_date"] == "2025-10-02"
    assert len(report["metric_checks"]) == 12

    assert cli.main(["metric", "service", "--output", warehouse.root.path]) == 1
    assert "when an order was delivered" in capsys.readouterr().err


def test_cli_runs_report(spark, awkward_tables, tmp_path, capsys):
    path_args = ["--tables", awkward_tables, "--output", str(tmp_path / "result")]
    assert cli.main(["report", "files.no_such_report", *path_args]) == 1
    assert cli.main(["report", "files.schema_drift_timeline", *path_args]) == 0
    summary = json.loads(capsys.readouterr().out)
    assert summary["rows"] == pq.read_table(tmp_path / "result").num_rows


def test_cli_report_persists_its_tables(spark, awkward_tables, tmp_path, capsys):
    path_args = ["--tables", awkward_tables, "--output", str(tmp_path / "result")]
    assert cli.main(["report", "cold_chain.cold_chain_daily", *path_args]) == 0
    summary = json.loads(capsys.readouterr().out)
    assert summary["store"] == str(tmp_path / "result-store")
    stored_df = Warehouse(spark, summary["store"]).reports().model("cold_chain_daily")
    assert stored_df.count() == summary["rows"]
