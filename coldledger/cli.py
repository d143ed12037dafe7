"""The command line: build a warehouse, ask and verify it, run reports, merge and stream."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module

from coldledger import feeds
from coldledger.errors import ColdLedgerError, InputError
from coldledger.functions.arithmetic import sum_columns
from coldledger.incremental.cycles import merge_cycles
from coldledger.incremental.orders import merge_and_report
from coldledger.incremental.outlets import merge_history
from coldledger.incremental.sales import merge_lines
from coldledger.metrics import catalogue
from coldledger.metrics.parameters import DEFAULT_END, DEFAULT_START, MAX_ROWS
from coldledger.metrics.service import DEFAULT_TIME_LIMIT, MetricService
from coldledger.operators.frames import collect_json_records
from coldledger.plans.build import build
from coldledger.plans.graph import MODELS
from coldledger.plans.update import update_folder
from coldledger.quality.drilldowns import build_drilldowns
from coldledger.quality.evidence import verification_report
from coldledger.quality.lineage import verify_lineage
from coldledger.session import build_session
from coldledger.sources.landing import LandingFolder
from coldledger.sources.tables import FeedTables
from coldledger.storage import archive
from coldledger.storage.batches import BatchStore
from coldledger.storage.folders import Folder
from coldledger.storage.warehouse import FILE_AUDIT, QUARANTINE, Warehouse
from coldledger.streaming import operations, telemetry, till_lines
from coldledger.streaming.arrivals import read_arrivals

_STREAMS = {
    "pos-ingest": (feeds.POS, till_lines.ingest),
    "daily-sales": (feeds.POS, till_lines.daily_sales),
    "hourly-excursions": (feeds.TELEMETRY, telemetry.hourly_excursions),
    "gateway-sessions": (feeds.TELEMETRY, telemetry.gateway_sessions),
    "live-orders": (feeds.ORDERS, operations.live_orders),
    "outlet-history": (feeds.OUTLETS, operations.outlet_history),
    "warehouse-cycles": (feeds.WMS, operations.warehouse_cycles),
}
_MERGES = {
    "sales-lines": merge_lines,
    "live-orders": merge_and_report,
    "outlet-history": merge_history,
    "warehouse-cycles": merge_cycles,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its result. Return exit status 1 on a ``ColdLedgerError``."""
    options = _build_parser().parse_args(argv)
    try:
        result = options.command(options)
    except ColdLedgerError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    print(
        result
        if isinstance(result, str)
        else json.dumps(result, indent=2, ensure_ascii=False)
    )
    return 0


def _build(options: argparse.Namespace) -> dict:
    """Load a data folder, and publish the models if they meet the invariants."""
    warehouse = _open_warehouse(options)
    source_cls = FeedTables if options.from_tables else LandingFolder
    source = source_cls(warehouse.spark, options.data)
    return build(source, warehouse, options.ingest_only, options.models).summary()


def _update(options: argparse.Namespace) -> dict:
    """Publish what a build would, reading only the files that are new or have changed."""
    return update_folder(build_session(), options.data, options.output).summary()


def _metric(options: argparse.Namespace) -> str | dict:
    """Answer one metric of the catalogue as JSON, or show its definition and query."""
    warehouse = _open_warehouse(options)
    parameter_names = ("start", "end", "channel", "warehouse", "lookup_key", "as_of")
    parameters = {name: getattr(options, name) for name in parameter_names}
    service = MetricService(warehouse, options.time_limit)
    if options.preview:
        return service.preview(options.metric, options.limit, **parameters)
    result = service.request(options.metric, options.limit, **parameters)
    if options.export:
        result.export(Folder(warehouse.spark, options.export))
    return result.as_json()


def _list_filters(options: argparse.Namespace) -> dict:
    """Show the dates and warehouses that metrics can be filtered by."""
    return MetricService(_open_warehouse(options)).filter_choices()


def _verify(options: argparse.Namespace) -> dict:
    """Report the latest build's data-quality evidence, and try every metric."""
    return verification_report(_open_warehouse(options))


def _list_problems(options: argparse.Namespace) -> list[dict]:
    """List the latest build's first quarantined rows, key conflicts and troubled files."""
    tables = _open_warehouse(options).published()
    drilldowns = build_drilldowns(
        tables[QUARANTINE], tables["key_conflict_report"], tables[FILE_AUDIT]
    )
    return collect_json_records(drilldowns.orderBy("list_name", "entry_no"))


def _list_runs(options: argparse.Namespace) -> list[dict]:
    """Show the run ledger, newest run first."""
    return [run.summary() for run in _open_warehouse(options).ledger.runs()]


def _check_lineage(options: argparse.Namespace) -> list[dict]:
    """Check the loaded rows against a data folder, and count the lost and altered ones by feed."""
    counts = verify_lineage(_open_warehouse(options), options.data)
    return collect_json_records(
        counts.groupBy("feed").agg(*sum_columns(*counts.columns[2:])).orderBy("feed")
    )


def _archive(options: argparse.Namespace) -> dict:
    """Move the quarantine and file audit of all but the newest runs to the archive."""
    return {
        "archived_runs": archive.archive_runs(_open_warehouse(options), options.keep)
    }


def _restore(options: argparse.Namespace) -> dict:
    """Write an archived run's quarantine or file audit as Parquet."""
    restored_df = archive.restore(
        _open_warehouse(options), options.evidence, options.run
    )
    return {
        "rows": Folder(restored_df.sparkSession, options.to)
        .write_table(restored_df)
        .count()
    }


def _report(options: argparse.Namespace) -> dict:
    """Run one of the ready-made reports over feed tables, and write its result as Parquet."""
    module, _, name = options.report.partition(".")
    try:
        report = getattr(import_module(f"coldledger.queries.{module}"), name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise InputError(f"There is no report {options.report}") from error
    spark = build_session()
    output, kwargs = Folder(spark, options.output), {}
    if "output_dir" in inspect.signature(report).parameters:
        kwargs["output_dir"] = options.store or f"{output.path}-store"
    result_df = output.write_table(report(spark, options.tables, **kwargs))
    return {
        "rows": result_df.count(),
        "columns": result_df.columns,
        "store": kwargs.get("output_dir"),
    }


def _merge(options: argparse.Namespace) -> dict:
    """Fold one named batch of landed rows into stored tables, unless it was applied before."""
    spark = build_session()
    store = BatchStore(spark, options.output)
    batch_df = spark.read.parquet(options.rows)
    return {"applied": store.apply(options.batch, _MERGES[options.table], batch_df)}


def _stream(options: argparse.Namespace) -> dict:
    """Keep stored tables current from the Parquet files that arrive in a folder."""
    spark = build_session()
    feed, start_query = _STREAMS[options.stream]
    if start_query is till_lines.daily_sales:
        if not options.outlets_from:
            raise InputError("daily-sales needs --outlets-from")
        history = Warehouse(spark, options.outlets_from).published()["outlet_history"]
        start_query = partial(start_query, outlet_history=history)
    store = BatchStore(spark, options.output)
    stream_df = read_arrivals(spark, options.inbox, feed, options.files_per_batch)
    start_query(stream_df, store, options.interval).awaitTermination()
    return {"applied_batches": len(store.applied())}


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coldledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable[[argparse.Namespace], object]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--output", required=True, help="the folder of the stored tables"
        )
        return subparser

    subparser = add_command("build", _build)
    subparser.add_argument(
        "--data", required=True, help="holds raw/, reference/ and _manifest/"
    )
    subparser.add_argument(
        "--from-tables", action="store_true", help="it holds a table per feed"
    )
    subparser.add_argument(
        "--ingest-only", action="store_true", help="load and audit, then stop"
    )
    subparser.add_argument(
        "--models", nargs="+", choices=MODELS, default=MODELS, metavar="NAME"
    )

    subparser = add_command("update", _update)
    subparser.add_argument(
        "--data", required=True, help="holds raw/, reference/ and _manifest/"
    )

    subparser = add_command("metric", _metric)
    subparser.add_argument(
        "metric", help=", ".join(metric.name for metric in catalogue.METRICS)
    )
    subparser.add_argument("--start", default=DEFAULT_START)
    subparser.add_argument("--end", default=DEFAULT_END)
    subparser.add_argument("--channel", default="")
    subparser.add_argument("--warehouse", default="", help="a warehouse code")
    subparser.add_argument("--lookup-key", default="", help="the transaction to trace")
    subparser.add_argument("--as-of", help="by default the day after --end")
    subparser.add_argument("--limit", type=int, default=MAX_ROWS)
    subparser.add_argument(
        "--time-limit", type=float, default=DEFAULT_TIME_LIMIT, metavar="SECONDS"
    )
    subparser.add_argument(
        "--preview", action="store_true", help="show the query, and do not run it"
    )
    subparser.add_argument(
        "--export", metavar="FOLDER", help="also write the answer as CSV and JSON"
    )

    add_command("filters", _list_filters)
    add_command("verify", _verify)
    add_command("problems", _list_problems)
    add_command("runs", _list_runs)

    subparser = add_command("lineage", _check_lineage)
    subparser.add_argument(
        "--data", required=True, help="the data folder, or a restored copy of it"
    )

    subparser = add_command("archive", _archive)
    subparser.add_argument(
        "--keep", type=int, required=True, help="how many runs stay live"
    )

    subparser = add_command("restore", _restore)
    subparser.add_argument("evidence", choices=archive.EVIDENCE_TABLES)
    subparser.add_argument("--run", type=int, required=True)
    subparser.add_argument("--to", required=True, metavar="FOLDER")

    subparser = add_command("report", _report)
    subparser.add_argument(
        "report", help="module and name, such as sales.late_arrival_profile"
    )
    subparser.add_argument(
        "--tables", required=True, help="the folder of the feed tables"
    )
    subparser.add_argument(
        "--store", help="for the tables that it keeps; by default <output>-store"
    )

    subparser = add_command("merge", _merge)
    subparser.add_argument("table", choices=_MERGES)
    subparser.add_argument(
        "--rows", required=True, help="Parquet with payload and provenance"
    )
    subparser.add_argument(
        "--batch", required=True, help="a name that no other batch has"
    )

    subparser = add_command("stream", _stream)
    subparser.add_argument("stream", choices=_STREAMS)
    subparser.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    subparser.add_argument(
        "--interval", help="such as '5 minutes'; by default catch up and stop"
    )
    subparser.add_argument("--files-per-batch", type=int, default=1000)
    subparser.add_argument(
        "--outlets-from", metavar="FOLDER", help="a build's output (daily-sales)"
    )

    catalogue_parser = subparsers.add_parser(
        "catalogue", help="Print the metric catalogue as Markdown."
    )
    catalogue_parser.set_defaults(command=lambda options: catalogue.as_markdown())
    return parser
