"""The build output folder: Parquet tables that are published through the run ledger.

A run writes to ``<table>/run_id=<n>`` and never modifies another run's files. Readers resolve
tables through the ledger, so a run replaces them by appending one small record. A run that fails or
is killed before that leaves them unchanged. The quarantine and the file audit retain the rows of
all loaded runs until those runs are archived.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from coldledger.errors import MetricsUnavailableError, TableNotFoundError
from coldledger.operators.frames import union_all
from coldledger.storage.batches import BatchStore, Table
from coldledger.storage.folders import Folder, scratch_scope, get_table_writer
from coldledger.storage.ledger import DEFAULT_LEASE_SECONDS, Ledger, Status, now

QUARANTINE = "quarantine"
FILE_AUDIT = "file_audit"

# Partition column for large models: each row's date, truncated to the first day of the month.
STORED_MONTH = "stored_month"

# Folder for the tables that incremental builds update instead of rewriting.
_CURRENT = "current"


class StoredTables(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames, opened lazily from their ledger metadata."""

    def __init__(self, root: Folder, descriptions: Mapping[str, dict]) -> None:
        self._root = root
        self._descriptions = descriptions
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._descriptions:
            raise TableNotFoundError(f"The run has no table {name}")
        if name not in self._opened:
            self._opened[name] = self._open(name, self._descriptions[name])
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._descriptions

    def __iter__(self) -> Iterator[str]:
        return iter(self._descriptions)

    def __len__(self) -> int:
        return len(self._descriptions)

    def create_views(self) -> None:
        """Register every table as a temporary view for ``spark.sql``."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)

    def stored_bytes(self) -> int:
        """Return the total size of the tables on disk."""
        return sum(
            (self._root / table["path"]).size() for table in self._descriptions.values()
        )

    def _open(self, name: str, table: dict) -> DataFrame:
        if "batch" not in table:
            return (self._root / table["path"]).read_table(
                StructType.fromJson(table["schema"])
            )
        store = BatchStore(self._root.spark, (self._root / _CURRENT).path)
        return store.snapshot(after=table["batch"]).read(
            Table(name, tuple(table["key"]))
        )


class Run:
    """A run in progress. It can read its ``tables`` immediately; others see them after commit."""

    def __init__(self, root: Folder, ledger: Ledger, run_id: int) -> None:
        self.run_id = run_id
        self.spark = root.spark
        self._root = root
        self._ledger = ledger
        self._written: dict[str, dict] = {}
        self._loaded: set[str] = set()
        self._started = time.monotonic()
        self.finished = False
        self.tables = StoredTables(root, self._written)

    def folder(self, name: str) -> Folder:
        """Return this run's folder within the table ``name``."""
        return self._root / f"{name}/run_id={self.run_id}"

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Write this run's version of a table."""
        writer = (
            get_table_writer(df).partitionBy(*partition_by).options(**(options or {}))
        )
        writer.parquet(self.folder(name).path)
        self.register(name, self.folder(name), df.schema)

    def write_split(
        self,
        name: str,
        df: DataFrame,
        flag_col: str,
        keep_value: bool,
        subfolder: str = "",
    ) -> DataFrame:
        """Write ``df`` partitioned by ``flag_col`` and register the ``keep_value`` partition.

        That partition becomes the table without a rewrite. Returns both partitions as stored.
        """
        folder = self.folder(name) / subfolder
        partition = f"{flag_col}={str(keep_value).lower()}"
        stored_df = folder.write_table(df, partition_by=[flag_col])
        partition_df = stored_df.filter(col(flag_col) == keep_value).drop(flag_col)
        if not folder.has(partition):
            (folder / partition).write_table(partition_df)
        self.register(name, folder / partition, partition_df.schema)
        return stored_df

    def register(self, name: str, folder: Folder, schema: StructType) -> None:
        """Register a folder written by this run as one of its tables."""
        path = folder.path.removeprefix(self._root.path + "/")
        self._written[name] = {"path": path, "schema": schema.jsonValue()}

    def register_current(self, table: Table, batch: str) -> None:
        """Register the snapshot of a ``Warehouse.current`` table after ``batch`` with this run."""
        path = f"{_CURRENT}/{table.name}"
        self._written[table.name] = {"path": path, "batch": batch, "key": table.key}

    def narrow(self, name: str, schema: StructType) -> None:
        """Expose only the columns in ``schema`` for a table written by this run."""
        self._written[name]["schema"] = schema.jsonValue()

    def commit_load(self) -> None:
        """Atomically replace the source data with all tables written so far."""
        self._ledger.ensure_current(self.run_id)
        self._ledger.record(self.run_id, "loaded", loaded=self._written)
        self._loaded = set(self._written)

    def finish(self, status: Status, **details) -> None:
        """Record the outcome. SUCCESS atomically publishes the tables written since the load."""
        models = {}
        if status is Status.SUCCESS:
            self._ledger.ensure_current(self.run_id)
            models = {
                name: self._written[name]
                for name in self._written.keys() - self._loaded
            }
        details["elapsed_seconds"] = round(time.monotonic() - self._started, 2)
        outcome = {
            "status": status,
            "finished_at": now(),
            "details": details,
            "models": models,
        }
        self._ledger.record(self.run_id, "finished", **outcome)
        self.finished = True


class Warehouse:
    """Starts runs in an output folder and reads their committed tables."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lease_seconds: float = DEFAULT_LEASE_SECONDS,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self.ledger = Ledger(self.root / "ledger", lease_seconds)
        self.current = BatchStore(spark, (self.root / _CURRENT).path)
        self.archive = BatchStore(spark, (self.root / "archive").path)

    def reports(self) -> Warehouse:
        """Return a separate warehouse for standalone reports, so they never block the metrics."""
        return Warehouse(self.spark, (self.root / "reports").path)

    @contextmanager
    def start_run(self, source: str) -> Iterator[Run]:
        """Start a run. An exception in the block is recorded as FAILED and re-raised.

        Data materialised in the block is released on exit.
        """
        with self.ledger.start(source) as run_id, scratch_scope():
            run = Run(self.root, self.ledger, run_id)
            try:
                yield run
            except Exception as error:
                if not run.finished:
                    run.finish(Status.FAILED, error=f"{type(error).__name__}: {error}")
                raise

    @contextmanager
    def start_ingest(self, source: str) -> Iterator[Run]:
        """Start a run that commits its tables atomically on exit and finishes as INGESTED."""
        with self.start_run(source) as run:
            yield run
            run.commit_load()
            run.finish(Status.INGESTED)

    def published(self) -> StoredTables:
        """Return the models and source data of the latest run, which must have status SUCCESS."""
        latest = self.ledger.latest()
        if latest is None or latest.status != Status.SUCCESS:
            state = (
                f"run {latest.run_id} is {latest.status}"
                if latest
                else "there is no run"
            )
            raise MetricsUnavailableError(
                f"Metrics need a successful latest run, but {state}"
            )
        return StoredTables(self.root, latest.loaded | latest.models)

    def model(self, name: str) -> DataFrame:
        """Return the latest published version of a model, regardless of later run outcomes."""
        for run in self.ledger.runs():
            if name in run.models:
                return StoredTables(self.root, run.models)[name]
        raise TableNotFoundError(f"No run has published {name}")

    def loaded(self, name: str) -> DataFrame:
        """Return the latest loaded version of a raw, reference or audit table."""
        for run in self.ledger.runs():
            if name in run.loaded:
                return StoredTables(self.root, run.loaded)[name]
        raise TableNotFoundError(f"No run has loaded {name}")

    def history(self, name: str) -> DataFrame:
        """Union the quarantine or file audit across all unarchived loaded runs, adding run_id."""
        archived_run_ids = set(map(int, self.archive.applied()))
        runs = [run for run in self.ledger.runs() if name in run.loaded]
        if not runs:
            raise TableNotFoundError(f"No run has loaded {name}")
        return union_all(
            StoredTables(self.root, run.loaded)[name].selectExpr(
                f"{run.run_id}L AS run_id", "*"
            )
            for run in runs
            if run.run_id not in archived_run_ids
        )
