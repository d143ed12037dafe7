"""Build pipeline: ingest a source, then compute, validate and atomically publish the models."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import Future
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from coldledger.feeds import FEEDS
from coldledger.plans.graph import (
    MODELS,
    STEPS,
    get_upstream_steps,
    resolve_dependencies,
)
from coldledger.plans.ingest import load_feeds, load_references
from coldledger.quality.invariants import enforce_invariants
from coldledger.references import MANIFEST, REFERENCES
from coldledger.session import parallel_map
from coldledger.sources.base import Source
from coldledger.sources.landing import LandingFolder
from coldledger.storage.folders import materialise
from coldledger.storage.ledger import RunRecord, Status
from coldledger.storage.warehouse import FILE_AUDIT, STORED_MONTH, Run, Warehouse


def build_from_folder(
    spark: SparkSession, data_dir: str, output_dir: str, ingest_only: bool = False
) -> RunRecord:
    """Run a full build from a folder containing raw feeds, reference files and the manifest."""
    return build(
        LandingFolder(spark, data_dir), Warehouse(spark, output_dir), ingest_only
    )


def build(
    source: Source,
    warehouse: Warehouse,
    ingest_only: bool = False,
    models: Collection[str] = tuple(MODELS),
) -> RunRecord:
    """Run one build and return its ledger record; any failure is recorded and re-raised.

    Source data is committed before the models are computed; ``ingest_only`` ends the run after
    that commit. Pass ``models`` to build only those models and their upstream dependencies.
    """
    required = resolve_dependencies(models)
    feeds = [
        feed for feed in FEEDS if feed.raw_table in required or FILE_AUDIT in required
    ]
    references = [
        table for table in REFERENCES if table.name in required or source.has(table)
    ]

    with warehouse.start_run(source.location) as run:
        load_references(run, source, references)
        load_feeds(run, source, feeds)
        # Load the manifest last so it covers every delivery whose files this run may have read.
        load_references(run, source, [MANIFEST])
        run.commit_load()
        if ingest_only:
            run.finish(Status.INGESTED)
        else:
            write_models(run, required)
            publish(run)
    return next(
        record for record in warehouse.ledger.runs() if record.run_id == run.run_id
    )


def write_models(run: Run, step_names: Collection[str]) -> None:
    """Compute and write each named step as soon as its input tables are written."""
    intermediates: dict[str, DataFrame] = {}

    def run_step(name: str) -> None:
        step = STEPS[name]
        df = step.compute(
            *(
                intermediates[table] if table in intermediates else run.tables[table]
                for table in step.inputs
            )
        )
        if step.summary:
            intermediates[step.summary] = run.write_split(
                name, df, "in_conflict", False
            )
        elif name in MODELS:
            write_model(run, name, df)
        else:
            intermediates[name] = materialise(df, name)

    run_in_dependency_order(run.spark, run_step, STEPS.keys() & step_names)


def run_in_dependency_order(
    spark: SparkSession, run_step: Callable[[str], None], step_names: set[str]
) -> None:
    """Run steps concurrently, each waiting for its upstream steps within ``step_names``."""
    dependencies = {
        name: get_upstream_steps(name) & step_names for name in sorted(step_names)
    }
    futures: dict[str, Future] = {name: Future() for name in step_names}

    def run_when_ready(name: str) -> None:
        try:
            for upstream in dependencies[name]:
                futures[upstream].result()
            run_step(name)
        except BaseException as error:
            futures[name].set_exception(error)
            raise
        futures[name].set_result(None)

    parallel_map(spark, run_when_ready, TopologicalSorter(dependencies).static_order())


def write_model(run: Run, name: str, df: DataFrame) -> None:
    """Write a model. Large models are partitioned by month and sorted by day within each file.

    Date-range queries can then prune partitions and skip Parquet pages. Partitioning by day
    would need another full shuffle to avoid small files. Within a day, rows are clustered by
    the lookup column, if any, which also improves compression.
    """
    model, options = MODELS[name], {}
    if model.looked_up_by:
        options[f"parquet.bloom.filter.enabled#{model.looked_up_by}"] = "true"
        options["parquet.bloom.filter.adaptive.enabled"] = "true"
    if model.day:
        df = df.withColumn(STORED_MONTH, trunc(model.day, "month"))
        sort_columns = (STORED_MONTH, model.day, model.looked_up_by)
        df = df.sortWithinPartitions(*filter(None, sort_columns))
    run.write(name, df, [STORED_MONTH] if model.day else [], options)


def publish(run: Run, **details) -> None:
    """Finish the run with status SUCCESS if its models pass the invariant checks."""
    run.finish(Status.SUCCESS, invariants=enforce_invariants(run.tables), **details)
