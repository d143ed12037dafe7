"""Model dependency graph: each published model's transformation, inputs and storage layout."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from coldledger import feeds
from coldledger.declarations import Feed
from coldledger.models import (
    cold_chain,
    conflicts,
    files,
    finance,
    masters,
    orders,
    sales,
    scans,
)
from coldledger.operators.staging import deduplicate_stored, get_conflicting_rows
from coldledger.references import (
    CALENDAR,
    CASE_FACTORS,
    FINANCE_REPORT,
    MANIFEST,
    WAREHOUSES,
)
from coldledger.storage.warehouse import FILE_AUDIT


@dataclass(frozen=True)
class Model:
    """A build step whose ``compute`` function is called with the tables named in ``inputs``.

    For large tables, ``day`` is the date column used for partitioning and sorting, and
    ``looked_up_by`` is the Bloom filter column. If ``summary`` is set, ``compute`` also returns
    conflicting keys. These are excluded from the model, but other steps can read the full result
    under the ``summary`` name. If ``rereads`` is set, the first input is scanned more than once
    and should be materialised.
    """

    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    day: str | None = None
    looked_up_by: str | None = None
    summary: str | None = None
    rereads: bool = False


def _key_summary_table_name(feed: Feed) -> str:
    return f"{feed.short_name}_keys"


def conflict_table_name(feed: Feed) -> str:
    """Return the intermediate table name for a feed's accepted rows with conflicting keys."""
    return f"disputed_{feed.short_name}"


def _make_staging_model(feed: Feed) -> Model:
    deduplicate = partial(deduplicate_stored, feed=feed)
    summary = _key_summary_table_name(feed) if feed.key else None
    return Model(deduplicate, (feed.raw_table,), summary=summary, rereads=True)


def _build_conflict_report(*disputed: DataFrame) -> DataFrame:
    return conflicts.key_conflict_report(
        dict(zip(feeds.KEYED_FEEDS, disputed, strict=True))
    )


MODELS = {
    "stage_pos_lines": _make_staging_model(feeds.POS),
    "stage_telemetry_readings": _make_staging_model(feeds.TELEMETRY),
    "stage_wms_scans": _make_staging_model(feeds.WMS),
    "stage_outlet_changes": _make_staging_model(feeds.OUTLETS),
    "stage_product_changes": _make_staging_model(feeds.PRODUCTS),
    "stage_order_changes": _make_staging_model(feeds.ORDERS),
    "outlet_history": Model(masters.outlet_history, ("stage_outlet_changes",)),
    "active_outlets": Model(masters.active_outlets, ("stage_outlet_changes",)),
    "current_products": Model(masters.current_products, ("stage_product_changes",)),
    "current_orders": Model(orders.current_orders, ("stage_order_changes",)),
    "sales_fact": Model(
        sales.sales_fact,
        ("stage_pos_lines", "outlet_history", "current_products", CASE_FACTORS.name),
        day="business_date",
        looked_up_by="txn_id",
    ),
    "telemetry_fact": Model(
        cold_chain.telemetry_fact, ("stage_telemetry_readings",), day="reading_date"
    ),
    "wms_scan_fact": Model(
        scans.wms_scan_fact, ("stage_wms_scans", WAREHOUSES.name), day="business_date"
    ),
    "sales_daily": Model(sales.sales_daily, ("sales_fact",)),
    "sales_anomalies": Model(sales.sales_anomalies, ("sales_daily",)),
    "cold_chain_daily": Model(cold_chain.cold_chain_daily, ("telemetry_fact",)),
    "warehouse_cycles": Model(
        scans.warehouse_cycles, ("stage_wms_scans",), day="business_date"
    ),
    "feed_completeness": Model(
        files.feed_completeness, (FILE_AUDIT, MANIFEST.name, CALENDAR.name)
    ),
    "gateway_gaps": Model(
        cold_chain.gateway_gaps, ("telemetry_fact", CALENDAR.name, "feed_completeness")
    ),
    "finance_reconciliation": Model(
        finance.finance_reconciliation,
        (
            feeds.POS.raw_table,
            "stage_pos_lines",
            conflict_table_name(feeds.POS),
            FINANCE_REPORT.name,
            CALENDAR.name,
        ),
    ),
    "key_conflict_report": Model(
        _build_conflict_report, tuple(map(conflict_table_name, feeds.KEYED_FEEDS))
    ),
}

# All build steps: the published models plus intermediate tables scoped to a single run.
STEPS = MODELS | {
    conflict_table_name(feed): Model(
        partial(get_conflicting_rows, feed=feed),
        (feed.raw_table, _key_summary_table_name(feed)),
    )
    for feed in feeds.KEYED_FEEDS
}


def get_upstream_steps(name: str) -> set[str]:
    """Return the steps that the named step directly depends on."""
    inputs = STEPS[name].inputs
    return {
        step_name
        for step_name, step in STEPS.items()
        if step_name in inputs or step.summary in inputs
    }


def resolve_dependencies(model_names: Iterable[str]) -> set[str]:
    """Return the named models and all their upstream steps and source tables."""
    required = set(model_names)
    if unknown := required - MODELS.keys():
        raise ValueError(f"Unknown models: {', '.join(sorted(unknown))}")
    pending = list(required)
    while pending:
        name = pending.pop()
        pending += get_upstream_steps(name)
        required |= {name, *STEPS[name].inputs}
    return required
