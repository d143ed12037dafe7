"""Retention for the quarantine and file audit tables, which every build rewrites in full.

The archive stores each distinct entry once, with the IDs of the runs that recorded it. Each run is
archived in one batch, whose commit also removes it from ``Warehouse.history``, so an interrupted or
repeated retention job never loses or duplicates rows. This module deletes no files: an archived
run's evidence folders are no longer read and can be expired separately.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    first,
    flatten,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
)

from coldledger.errors import InputError, InvariantViolation, TableNotFoundError
from coldledger.incremental.totals import merge_deltas
from coldledger.session import parallel_map
from coldledger.storage.batches import Batch, Snapshot, Table
from coldledger.storage.ledger import RunRecord
from coldledger.storage.warehouse import FILE_AUDIT, QUARANTINE, StoredTables, Warehouse

EVIDENCE_TABLES = {
    name: Table(name, key=("file_path", "entry_hash"))
    for name in (QUARANTINE, FILE_AUDIT)
}


def archive_runs(warehouse: Warehouse, keep: int) -> list[int]:
    """Archive all but the latest ``keep`` runs with evidence tables; return the archived IDs."""
    if keep < 1:
        raise InputError(
            "The evidence of the newest run must stay, since readers see it"
        )
    evidence_runs = [
        run
        for run in warehouse.ledger.runs()
        if EVIDENCE_TABLES.keys() & run.loaded.keys()
    ]
    latest_run_ids = {
        name: run.run_id
        for run in evidence_runs[::-1]
        for name in EVIDENCE_TABLES
        if name in run.loaded
    }
    runs_to_archive = [
        run
        for run in reversed(evidence_runs[keep:])
        if run.run_id not in latest_run_ids.values()
    ]
    empty_df = warehouse.spark.range(0)
    return [
        run.run_id
        for run in runs_to_archive
        if warehouse.archive.apply(
            str(run.run_id), partial(_archive_run, warehouse, run), empty_df
        )
    ]


def restore(warehouse: Warehouse, name: str, run_id: int) -> DataFrame:
    """Return an archived run's quarantine or file audit table exactly as originally written."""
    if str(run_id) not in warehouse.archive.applied():
        raise TableNotFoundError(f"Run {run_id} is not in the archive")
    return _read_archived_entries(warehouse.archive.snapshot(), name, run_id)


def _archive_run(
    warehouse: Warehouse, run: RunRecord, batch: Batch, _: DataFrame
) -> None:
    def archive_table(name: str) -> None:
        source_df = StoredTables(warehouse.root, run.loaded)[name]
        entry_hash = sha2(to_json(struct("*")), 256)
        run_ids = array(lit(run.run_id).cast("bigint"))
        aggregates = [
            first(col).alias(col) for col in source_df.columns if col != "file_path"
        ]
        aggregates.append(sort_array(flatten(collect_list("runs"))).alias("runs"))
        entries_df = source_df.withColumns({"entry_hash": entry_hash, "runs": run_ids})
        merge_deltas(batch, EVIDENCE_TABLES[name], entries_df, aggregates)

        restored_df = _read_archived_entries(batch, name, run.run_id).withColumn(
            "side", lit(-1)
        )
        grouped = (
            source_df.withColumn("side", lit(1))
            .unionByName(restored_df)
            .groupBy(source_df.columns)
        )
        if (
            not grouped.agg(F.sum("side").alias("surplus"))
            .filter("surplus <> 0")
            .isEmpty()
        ):
            raise InvariantViolation(
                f"The archive does not restore {name} of run {run.run_id}"
            )

    parallel_map(batch.spark, archive_table, EVIDENCE_TABLES.keys() & run.loaded.keys())


def _read_archived_entries(archive: Snapshot, name: str, run_id: int) -> DataFrame:
    matching_runs = explode(F.filter("runs", lambda run: run == run_id))
    return (
        archive.read(EVIDENCE_TABLES[name])
        .withColumn("runs", matching_runs)
        .drop("entry_hash", "runs")
    )
