"""Verification reports for the models and the metric service."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from coldledger.declarations import Feed
from coldledger.errors import MetricTimeoutError
from coldledger.feeds import FEEDS, KEYED_FEEDS, ORDERS, POS, TELEMETRY, WMS
from coldledger.metrics.catalogue import SUPPORTED_METRICS
from coldledger.metrics.service import MetricService
from coldledger.models import cold_chain, conflicts, files, orders, sales, scans
from coldledger.operators.frames import select_for_report, union_all
from coldledger.operators.staging import stage, stage_landed
from coldledger.operators.validation import filter_accepted
from coldledger.plans.build import build, publish, write_model
from coldledger.plans.graph import MODELS
from coldledger.quality import evidence
from coldledger.quality.drilldowns import build_drilldowns
from coldledger.quality.invariants import check_invariants, require_checks_passed
from coldledger.quality.references import find_missing_references
from coldledger.queries import common
from coldledger.references import CALENDAR, CASE_FACTORS, MANIFEST, WAREHOUSES
from coldledger.session import parallel_map_to_dict
from coldledger.sources.tables import FeedTables
from coldledger.storage.folders import Folder, materialise
from coldledger.storage.warehouse import FILE_AUDIT, Warehouse

# Post-build service requests covering filters, the row limit and every type of rejection.
ACCEPTANCE_REQUESTS = (
    {"metric": "sales"},
    {"metric": "finance", "channel": "MT"},
    {"metric": "completeness", "limit": 100},
    {"metric": "gateway", "start": "2025-10-01", "end": "2025-10-31"},
    {"metric": "anomalies", "channel": "GT", "start": "2025-10-01"},
    {"metric": "outlets", "warehouse": "DC-01"},
    {"metric": "trace", "lookup_key": "x' OR 'a'='a"},
    {"metric": "trips"},
    {"metric": "service"},
    {"metric": "margin"},
    {"metric": "sales", "start": "2025-12-01", "end": "2025-11-01"},
    {"metric": "sales", "channel": "mt"},
    {"metric": "sales", "limit": 5001},
)

_SECONDS_PER_HOUR = 3_600
# Requests that exercise the time limit: a preview, one that times out, and two after the timeout.
TIMED_REQUESTS = (
    {"metric": "sales"},
    {"metric": "sales", "time_limit": 0.001},
    {"metric": "sales", "time_limit": _SECONDS_PER_HOUR},
    {
        "metric": "sales",
        "time_limit": _SECONDS_PER_HOUR,
        "channel": "MT",
        "warehouse": "DC-01",
    },
)

_EVIDENCE_FIELDS = {
    POS: (*sales.REVENUE_FIELDS, "sku_code", "uom"),
    TELEMETRY: (*cold_chain.MEASUREMENT_FIELDS, "gateway_id"),
    WMS: ("order_number", "warehouse_code", "event_type", "event_ts"),
    ORDERS: ("cdc_op", *orders.VALUE_COLUMNS),
}


def build_invariant_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the six invariant checks. As in a build, raise an error naming any that fail."""
    tables = FeedTables(spark, tables_dir)
    lines_df = common.get_accepted_lines(tables, "outlet_code", "sku_code", "uom")
    key_summary_df = common.materialise_key_summary(lines_df)
    history_df = materialise(common.get_outlet_versions(tables), "outlet-history")
    staged_df = key_summary_df.filter("NOT in_conflict")
    sales_fact_df = materialise(
        common.build_full_sales_fact(tables, staged_df, history_df), "sales-fact"
    )
    models = {
        "sales_fact": sales_fact_df,
        "sales_daily": sales.sales_daily(sales_fact_df),
        "outlet_history": history_df,
        "warehouse_cycles": scans.warehouse_cycles(tables.staged(WMS)),
        "finance_reconciliation": common.build_finance_bridge(
            tables, lines_df, key_summary_df
        ),
        "cold_chain_daily": cold_chain.cold_chain_daily(common.readings(tables)),
    }
    checks_df = materialise(check_invariants(models), "invariants")
    require_checks_passed(checks_df)
    return checks_df


def verify_evidence_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report data quality evidence: files, coverage, completeness, corrections and totals.

    The report is also written to evidence.json, together with the first gateway gaps.
    """
    tables = FeedTables(spark, tables_dir)
    validated_by_feed = parallel_map_to_dict(
        spark,
        lambda feed: common.materialise_validated_rows(
            tables, feed, *_EVIDENCE_FIELDS.get(feed, ())
        ),
        FEEDS,
    )
    staged_by_feed = {
        feed: stage(filter_accepted(validated_by_feed[feed]), feed)
        for feed in _EVIDENCE_FIELDS
    }
    audit_df = materialise(_build_file_audit(tables, validated_by_feed), "file-audit")
    calendar_df = tables.reference(CALENDAR)
    factors_df = tables.reference(CASE_FACTORS)
    completeness_df = files.feed_completeness(
        audit_df, tables.reference(MANIFEST), calendar_df
    )
    readings_df = cold_chain.telemetry_fact(
        filter_accepted(validated_by_feed[TELEMETRY])
    )
    gaps_df = cold_chain.gateway_gaps(readings_df, calendar_df, completeness_df)
    models = {
        FILE_AUDIT: audit_df,
        "feed_completeness": completeness_df,
        "gateway_gaps": materialise(gaps_df, "gateway-gaps"),
        "sales_fact": sales.with_units(
            sales.with_revenue(staged_by_feed[POS]), factors_df
        ),
        "telemetry_fact": cold_chain.telemetry_fact(staged_by_feed[TELEMETRY]),
        "warehouse_cycles": scans.warehouse_cycles(staged_by_feed[WMS]),
        "current_orders": orders.current_orders(
            staged_by_feed[ORDERS].drop(*ORDERS.provenance)
        ),
    }
    evidence_df = materialise(evidence.evidence(models), "evidence")
    document = evidence.evidence_document(evidence_df, models["gateway_gaps"])
    folder = Folder(spark, common.resolve_output_folder(spark, output_dir, "report"))
    folder.write_text("evidence.json", json.dumps(document, indent=2))
    return evidence_df


def verify_metric_checks(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the models, then query every supported metric over the full calendar range."""
    checks = evidence.metric_checks(
        _build_warehouse(spark, tables_dir, output_dir).published()
    )
    return spark.createDataFrame(
        checks, "metric STRING, returned_rows BIGINT, truncated BOOLEAN"
    )


def metric_request_runner(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    requests: Sequence[Mapping] = ACCEPTANCE_REQUESTS,
) -> DataFrame:
    """Build the models, send requests to the metric service and return one outcome per request.

    Each response is written as JSON to ``reports/answers``, along with the filter options.
    """
    warehouse = _build_warehouse(spark, tables_dir, output_dir)
    outcomes = MetricService(warehouse, _SECONDS_PER_HOUR).serve(
        requests, warehouse.root / "answers"
    )
    schema = (
        "request_no BIGINT, outcome STRING, returned_rows BIGINT, truncated BOOLEAN"
    )
    return spark.createDataFrame(outcomes, schema)


def metric_preview_and_timeout(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    requests: Sequence[Mapping] = TIMED_REQUESTS,
) -> DataFrame:
    """Publish the sales models and return each request's outcome, totals and query text.

    Requests run sequentially. A request without a time limit is only previewed.
    """
    tables = FeedTables(spark, tables_dir)
    warehouse = common.get_report_warehouse(spark, output_dir)
    with warehouse.start_run(tables.location) as run:
        lines_df = stage_landed(tables.landed(POS), POS)
        write_model(run, "sales_fact", common.build_full_sales_fact(tables, lines_df))
        write_model(run, "sales_daily", sales.sales_daily(run.tables["sales_fact"]))
        publish(run)
    service = MetricService(warehouse)

    def run_request(time_limit: float | None = None, **request) -> dict:
        result = {
            "outcome": "PREVIEW",
            "query_text": service.preview(**request)["query"],
        }
        if time_limit is None:
            return result
        try:
            rows = service.request(time_limit=time_limit, **request).rows
        except MetricTimeoutError as error:
            return result | {"outcome": error.outcome}
        for name in ("sales_lines", "gross_sales_inr"):
            values = [row[name] for row in rows if row.get(name) is not None]
            result[name] = sum(values) if values else None
        return result | {"outcome": "OK", "returned_rows": len(rows)}

    return spark.createDataFrame(
        [
            run_request(**request) | {"request_no": number}
            for number, request in enumerate(requests, 1)
        ],
        "request_no BIGINT, outcome STRING, returned_rows BIGINT, sales_lines BIGINT,"
        " gross_sales_inr DOUBLE, query_text STRING",
    )


def quality_drilldowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List quarantined rows, key conflicts and file issues, up to 200 of each."""
    tables = FeedTables(spark, tables_dir)
    validated_by_feed = parallel_map_to_dict(
        spark,
        lambda feed: common.materialise_validated_rows(tables, feed, "errors"),
        FEEDS,
    )
    rejected_dfs = (
        validated_by_feed[feed]
        .filter("NOT accepted")
        .selectExpr(
            f"'{feed.name}' AS feed", "file_path", "file_row", "errors AS reasons"
        )
        for feed in FEEDS
    )
    return build_drilldowns(
        union_all(rejected_dfs),
        conflicts.key_conflict_report(
            {feed: filter_accepted(validated_by_feed[feed]) for feed in KEYED_FEEDS}
        ),
        _build_file_audit(tables, validated_by_feed),
    )


def missing_reference_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report fact table codes with no outlet, product, case-factor or warehouse reference."""
    tables = FeedTables(spark, tables_dir)
    scan_fact_df = scans.wms_scan_fact(tables.staged(WMS), tables.reference(WAREHOUSES))
    sales_fact_df = common.build_full_sales_fact(tables, tables.staged(POS))
    return select_for_report(find_missing_references(sales_fact_df, scan_fact_df))


def _build_file_audit(
    tables: FeedTables, validated_by_feed: Mapping[Feed, DataFrame]
) -> DataFrame:
    counts_df = union_all(
        files.count_rows_per_file(validated_by_feed[feed], feed) for feed in FEEDS
    )
    return files.audit_files(tables.listing(*FEEDS), counts_df, FEEDS)


def _build_warehouse(
    spark: SparkSession, tables_dir: str, output_dir: str | None
) -> Warehouse:
    """Build every model used by the metric catalogue and return the warehouse."""
    warehouse = common.get_report_warehouse(spark, output_dir)
    required_models = {
        name for metric in SUPPORTED_METRICS for name in metric.inputs if name in MODELS
    }
    build(FeedTables(spark, tables_dir), warehouse, models=required_models)
    return warehouse
