"""Merge-on-read tables for incremental jobs, updated one named batch at a time.

A batch writes only its changes: new rows, and tombstones for keys whose earlier rows are deleted.
Adding its record to the commit log makes it visible atomically across all its tables. An
interrupted batch is never read, and a batch whose name is already in the log is skipped. Only one
job may write to a folder at a time.
"""

from __future__ import annotations

import copy
import json
import math
import operator
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from coldledger.errors import ConcurrentRunError, TableNotFoundError
from coldledger.operators.frames import union_all
from coldledger.operators.key_filters import (
    MAX_BROADCAST_ROWS,
    with_join_hint,
    filter_by_keys,
    split_by_keys,
)
from coldledger.storage.folders import Folder, scratch_scope

_COMPACTION_LIVE_RATIO = 0.8


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. Rows are deleted by ``key``, which need not be unique.

    Each part records min/max statistics for the first key column and the ``sought_by`` columns.
    A lookup on one of these columns skips parts whose range contains none of the lookup keys.
    """

    name: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sought_by: tuple[str, ...] = ()

    @property
    def ranged(self) -> tuple[str, ...]:
        """The columns with min/max statistics."""
        return (*self.key[:1], *self.sought_by)


class Snapshot:
    """A view of the tables as of a given batch."""

    def __init__(self, root: Folder, manifest: dict[str, dict]) -> None:
        self.spark = root.spark
        self._root = root
        self._contents = manifest

    def has(self, table: Table) -> bool:
        """Return whether any batch has written to the table."""
        return table.name in self._contents

    def read(self, table: Table) -> DataFrame:
        """Read the table, excluding deleted rows."""
        return self._live(table, self._entry(table)["rows"])

    def look_up(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the table's rows that match a row of ``keys`` on all columns of ``keys``.

        Materialise ``keys`` first, since it is read repeatedly. A small key set avoids shuffling
        the table; otherwise only candidate rows are shuffled. Each part is scanned only between the
        min and max lookup keys within its range, so a late-arriving key adds a scan of its own part
        rather than of every part written since.
        """
        parts, predicate, count = self._reach(table, keys)
        return self._live(
            table, parts, lambda df: filter_by_keys(df.filter(predicate), keys, count)
        )

    def keys_near(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the stored keys that ``look_up`` would scan, including deleted ones."""
        parts, predicate, _ = self._reach(table, keys)
        return (
            self._read_parts(table, "rows", parts)
            .filter(predicate)
            .select(*keys.columns)
        )

    def _reach(self, table: Table, keys: DataFrame) -> tuple[list[str], Column, int]:
        """Prune parts by key range; return those to scan, a range predicate and the key count."""
        key_col = keys.columns[0]
        data_type = keys.schema[0].dataType
        entry = self._entry(table)

        def in_range(lower: str | None, upper: str | None) -> Column:
            return col(key_col).between(
                _parse_range_bound(lower, data_type),
                _parse_range_bound(upper, data_type),
            )

        def get_key_range(part: str) -> Column:
            bounds = entry.get("ranges", {}).get(part, {}).get(key_col)
            return _min_max_range(
                when(in_range(*bounds), col(key_col)) if bounds else col(key_col),
                data_type,
            )

        count, *key_ranges = keys.agg(
            F.count("*"), *map(get_key_range, entry["rows"])
        ).first()
        by_part = zip(entry["rows"], key_ranges, strict=True)
        matched = {part: bounds for part, bounds in by_part if bounds[0] is not None}
        predicate = reduce(
            operator.or_, (in_range(*bounds) for bounds in matched.values()), lit(False)
        )
        return list(matched) or entry["rows"][-1:], predicate, count

    def _entry(self, table: Table) -> dict:
        if not self.has(table):
            raise TableNotFoundError(f"No batch has written {table.name}")
        return self._contents[table.name]

    def _live(
        self,
        table: Table,
        parts: Sequence[str],
        row_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        entry = self._entry(table)
        rows = self._read_parts(table, "rows", parts)
        rows = row_filter(rows) if row_filter else rows
        if delete_parts := [part for part in entry["deleted"] if part > parts[0]]:
            tombstones_df = self._read_parts(table, "deleted", delete_parts)
            count = sum(
                entry.get("deleted_keys", {}).get(part, math.inf)
                for part in delete_parts
            )
            same_key = " AND ".join(f"kept.{name} = gone.{name}" for name in table.key)
            superseded = expr(f"{same_key} AND kept.part < gone.part")

            def apply_deletes(df: DataFrame) -> DataFrame:
                hinted_df = with_join_hint(tombstones_df, count).alias("gone")
                return df.alias("kept").join(hinted_df, superseded, "left_anti")

            if row_filter or count <= MAX_BROADCAST_ROWS:
                rows = apply_deletes(rows)
            else:
                candidates_df, unmatched_df = split_by_keys(
                    rows, tombstones_df.drop("part")
                )
                rows = apply_deletes(candidates_df).unionByName(unmatched_df)
        return rows.selectExpr(*StructType.fromJson(entry["schema"]).names)

    def _read_parts(self, table: Table, kind: str, parts: Sequence[str]) -> DataFrame:
        """Read the given parts, taking only the true partition of those partitioned by a flag."""
        flags = self._entry(table).get("split_by", {}) if kind == "rows" else {}

        def read_for_flag(flag: str) -> DataFrame:
            matching_parts = [part for part in parts if flags.get(part, "") == flag]
            if not flag:
                return self._read_folders(table, kind, matching_parts)
            true_partitions = [f"{part}/{flag}=true" for part in matching_parts]
            return self._read_folders(table, kind, true_partitions).drop(flag)

        return union_all(
            map(read_for_flag, sorted({flags.get(part, "") for part in parts}) or [""])
        )

    def _read_folders(self, table: Table, kind: str, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._entry(table)["schema"])
        fields = (
            schema.fields if kind == "rows" else [schema[name] for name in table.key]
        )
        base = self._root / f"{table.name}/{kind}"
        return (
            self.spark.read.schema(
                StructType([*fields, StructField("part", StringType())])
            )
            .option("basePath", base.path)
            .parquet(*(f"{base.path}/part={part}" for part in parts))
        )


class Batch(Snapshot):
    """An in-progress batch. It reads its own writes, which others see only after the commit."""

    def __init__(self, before: Snapshot, name: str, version: int) -> None:
        super().__init__(before._root, copy.deepcopy(before._contents))
        self.name = name
        self.before = before
        self._part = f"{version:08d}-{uuid.uuid4().hex[:12]}"
        self._changed: set[Table] = set()

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return a DataFrame over the written files."""
        self._begin(table, rows.schema)
        return self._add_rows(table, self._part, rows)

    def append_split(
        self, table: Table, rows: DataFrame, flag: str, columns: Sequence[str]
    ) -> DataFrame:
        """Write rows partitioned by a boolean ``flag`` column and return all written rows.

        The true partition is added to the table without a rewrite, exposing only ``columns``.
        """
        schema = StructType([rows.schema[name] for name in columns])
        entry = self._begin(table, schema)
        folder = self._folder(table, "rows", self._part)
        metrics = _column_ranges(table, rows, only=col(flag))
        written_df, ranges = _write_with_metrics(
            folder, rows, metrics, (flag, *table.partition_by)
        )
        if not folder.has(f"{flag}=true"):
            flagged_df = written_df.filter(flag).drop(flag)
            (folder / f"{flag}=true").write_table(flagged_df, table.partition_by)
        entry.setdefault("split_by", {})[self._part] = flag
        self._add_part(table, self._part, ranges)
        return written_df

    def delete(self, table: Table, rows: DataFrame) -> DataFrame:
        """Delete rows from earlier batches that match the keys of ``rows``; return those keys.

        Follow this with ``append`` to upsert.
        """
        keys = rows.select(*table.key).distinct()
        if not self.before.has(table):
            return self._folder(table, "deleted", self._part).write_table(keys)
        self._changed.add(table)
        return self._add_deletions(table, self._part, keys)

    def compact(self, compact_every: int, merge_parts: int) -> None:
        """Rewrite tables with many deleted rows; otherwise merge the latest ``merge_parts`` parts.

        A full rewrite is considered once every ``compact_every`` batches with deletes. Only parts
        with the same merge count are merged, so both the part count and write amplification grow
        logarithmically with the number of batches.
        """
        for table in self._changed:
            data_parts, delete_parts = (
                self._contents[table.name][kind] for kind in ("rows", "deleted")
            )
            is_due = (
                delete_parts[-1:] == [self._part]
                and len(delete_parts) % compact_every == 0
            )
            if is_due and self._live_share(table) <= _COMPACTION_LIVE_RATIO:
                self._merge(table, data_parts[:])
            while (
                len(data_parts) >= merge_parts
                and len(set(map(_get_merge_count, data_parts[-merge_parts:]))) == 1
            ):
                self._merge(table, data_parts[-merge_parts:])

    def record(self) -> str:
        """Return the commit record: a JSON manifest of all active parts after this batch."""
        return json.dumps(self._contents)

    def _begin(self, table: Table, schema: StructType) -> dict:
        self._changed.add(table)
        empty_entry = {"schema": schema.jsonValue(), "rows": [], "deleted": []}
        return self._contents.setdefault(table.name, empty_entry)

    def _live_share(self, table: Table) -> float:
        total_rows = self._read_parts(
            table, "rows", self._contents[table.name]["rows"]
        ).count()
        return self.read(table).count() / max(total_rows, 1)

    def _merge(self, table: Table, latest_parts: list[str]) -> None:
        """Merge the latest data parts into one, and do the same for their tombstones."""
        entry = self._contents[table.name]
        merged_part = f"{self._part}-{max(map(_get_merge_count, latest_parts)) + 1:04d}"
        live_df = self._live(table, latest_parts)
        delete_parts = [part for part in entry["deleted"] if part >= latest_parts[0]]
        entry["deleted"] = [part for part in entry["deleted"] if part < latest_parts[0]]
        del entry["rows"][-len(latest_parts) :]
        entry["ranges"] = {
            part: entry.get("ranges", {}).get(part, {}) for part in entry["rows"]
        }
        for part in latest_parts:
            entry.get("split_by", {}).pop(part, None)
        if delete_parts and entry["rows"]:
            keys = (
                self._read_parts(table, "deleted", delete_parts).drop("part").distinct()
            )
            self._add_deletions(table, merged_part, keys)
        sort_cols = (*table.partition_by, *table.ranged)
        self._add_rows(
            table,
            merged_part,
            live_df.orderBy(*sort_cols) if sort_cols else live_df.hint("rebalance"),
        )

    def _add_deletions(self, table: Table, part: str, keys: DataFrame) -> DataFrame:
        entry = self._contents[table.name]
        folder = self._folder(table, "deleted", part)
        written_df, metrics = _write_with_metrics(
            folder, keys, [F.count("*").alias("keys")]
        )
        counts = entry.get("deleted_keys", {}) | {part: metrics["keys"]}
        entry["deleted"].append(part)
        entry["deleted_keys"] = {
            name: counts[name] for name in entry["deleted"] if name in counts
        }
        return written_df

    def _add_rows(self, table: Table, part: str, rows: DataFrame) -> DataFrame:
        folder = self._folder(table, "rows", part)
        written_df, ranges = _write_with_metrics(
            folder, rows, _column_ranges(table, rows), table.partition_by
        )
        self._add_part(table, part, ranges)
        return written_df

    def _add_part(self, table: Table, part: str, ranges: dict[str, list]) -> None:
        entry = self._contents[table.name]
        if table.ranged:
            entry.setdefault("ranges", {})[part] = ranges
        entry["rows"].append(part)

    def _folder(self, table: Table, kind: str, part: str) -> Folder:
        return self._root / f"{table.name}/{kind}/part={part}"


# An incremental job applies new rows to the tables of a batch.
Job = Callable[[Batch, DataFrame], None]


class BatchStore:
    """A folder of tables and their commit log. See ``Batch.compact`` for compaction settings."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compact_every: int = 8,
        merge_parts: int = 16,
    ) -> None:
        if merge_parts < 2:
            raise ValueError("At least two parts must be merged at a time")
        self.spark = spark
        self.root = Folder(spark, path)
        self._log = self.root / "log"
        self._compaction = (compact_every, merge_parts)
        self._known: dict[str, str] = {}

    def applied(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return list(self._records())

    def snapshot(self, after: str | None = None) -> Snapshot:
        """Return the snapshot as of the batch named ``after``, defaulting to the latest."""
        records = self._records()
        record = (
            records[after] if after is not None else max(records.values(), default=None)
        )
        return Snapshot(
            self.root, json.loads(self._log.read_text(record)) if record else {}
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(table)

    def apply(self, name: str, job: Job, rows: DataFrame) -> bool:
        """Run ``job`` on ``rows`` and commit as batch ``name``; return False if already committed.

        Any scratch data the job materialises is cleaned up when the batch ends.
        """
        applied = self.applied()
        if name in applied:
            return False
        version = len(applied) + 1
        batch = Batch(self.snapshot(), name, version)
        with scratch_scope():
            job(batch, rows)
        batch.compact(*self._compaction)
        if self.applied() != applied:
            raise ConcurrentRunError(
                f"Another job wrote to {self.root.path} during batch {name}"
            )
        self._log.publish_text(
            f"{version:08d}.{quote(name, safe='')}.json", batch.record()
        )
        return True

    def _records(self) -> dict[str, str]:
        """Map batch names to log file names. Records are immutable, so only new ones are listed."""
        while new_records := self._log.names(
            f"{len(self._known) + 1:08d}.*" if self._known else "*"
        ):
            for record in new_records:
                self._known[unquote(record.partition(".")[2].removesuffix(".json"))] = (
                    record
                )
        return self._known


def _write_with_metrics(
    folder: Folder,
    rows: DataFrame,
    metrics: Sequence[Column],
    partition_by: Sequence[str] = (),
) -> tuple[DataFrame, dict]:
    """Write ``rows`` and return the written DataFrame with metrics observed in the same pass."""
    if not metrics:
        return folder.write_table(rows, partition_by), {}
    observation = Observation()
    written_df = folder.write_table(rows.observe(observation, *metrics), partition_by)
    return written_df, observation.get


def _column_ranges(
    table: Table, rows: DataFrame, only: Column | bool = True
) -> list[Column]:
    """Build a named ``_min_max_range`` per ``table.ranged`` column, over rows matching ``only``."""
    return [
        _min_max_range(when(lit(only), col(name)), rows.schema[name].dataType).alias(
            name
        )
        for name in dict.fromkeys(table.ranged)
    ]


def _min_max_range(values: Column, data_type: DataType) -> Column:
    """Return [min, max] as strings. Timestamps use epoch micros to be time zone independent."""
    values = unix_micros(values) if data_type == TimestampType() else values
    return array(F.min(values), F.max(values)).cast("array<string>")


def _parse_range_bound(bound: str | None, data_type: DataType) -> Column:
    if data_type == TimestampType():
        return timestamp_micros(lit(bound).cast("bigint"))
    return lit(bound).cast(data_type)


def _get_merge_count(part: str) -> int:
    """Parse the merge count from a part name of the form <version>-<attempt>[-<merges>]."""
    suffix = "".join(part.split("-")[2:])
    return int(suffix) if suffix.isdigit() else 0
