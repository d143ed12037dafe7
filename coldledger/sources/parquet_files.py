"""List, validate and decode landed Parquet files on the executors.

Spark's built-in reader gets its file list from the driver, ignores empty files, reports neither
footer metadata nor skipped files, and can run out of memory on a corrupt page. Instead, tasks
decode landed files with Arrow's columnar reader, one row group at a time, and the file listing
stays in a DataFrame. All files use the same code path, regardless of their size or number.
"""

from __future__ import annotations

import re
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.types import DataType, DecimalType, LongType, TimeType, TimestampType
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CORRUPT_FILE_ERRORS = (OSError, ValueError, TypeError, pa.ArrowException)
_RETRY_SECONDS = (0.1, 1.0, 5.0)
_BATCH_ROWS = 8192
_BUFFER_BYTES = 4 << 20


class StorageError(RuntimeError):
    """Storage retries were exhausted. Fails the task, since the file itself may be valid."""


class ParquetFiles:
    """Reader for the Parquet files under a root folder, addressed by relative path."""

    def __init__(self, root_uri: str) -> None:
        self._root_uri = root_uri

    def in_folder(self, folder: str) -> list[dict]:
        """List the name, size and mtime of a folder's non-hidden Parquet files (non-recursive)."""
        file_system, root = self._location
        selector = fs.FileSelector(f"{root}/{folder}", allow_not_found=True)
        return [
            {
                "name": f"{folder}/{entry.base_name}",
                "byte_count": entry.size,
                "modified_nanos": entry.mtime_ns or 0,
            }
            for entry in _call_with_retries(file_system.get_file_info, selector)
            if entry.is_file and re.fullmatch(r"[^._].*\.parquet", entry.base_name)
        ]

    def row_groups(self, name: str) -> list[dict]:
        """Return each row group's index and row offset, with the file's footer_rows and columns.

        Each column has a name and a Spark type as JSON, which is null for null-typed columns.
        A file with no row groups, or with a read_error, produces a single entry.
        """
        try:
            with self._open(name) as file:
                footer = {
                    "footer_rows": file.metadata.num_rows,
                    "columns": _describe_columns(file),
                }
                groups = map(file.metadata.row_group, range(file.num_row_groups))
                offsets = np.cumsum([0, *(group.num_rows for group in groups)]).tolist()
        except _CORRUPT_FILE_ERRORS as error:
            return [_format_read_error(error)]
        if offsets.pop() != footer["footer_rows"]:
            return [
                footer
                | {"read_error": "the row groups do not add up to the footer's rows"}
            ]
        entries = [
            {"row_group": i, "rows_before": offset} for i, offset in enumerate(offsets)
        ]
        return [footer | entry for entry in entries or [{}]]

    def try_out(self, name: str, row_group: int | None) -> list[dict]:
        """Validate a row group by decoding it. Return one entry, with a read_error on failure."""
        if row_group is None:
            return [{}]
        try:
            with self._open(name) as file:
                row_count = sum(
                    batch.num_rows for batch in _decode_row_group(file, row_group)
                )
                if row_count != file.metadata.row_group(row_group).num_rows:
                    raise ValueError(
                        f"row group {row_group} breaks off after {row_count} rows"
                    )
        except _CORRUPT_FILE_ERRORS as error:
            return [_format_read_error(error)]
        return [{}]

    def read(
        self, split: Mapping, payload: pa.StructType, renames: Mapping[str, str]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a row group as batches of payload, file_path, file_row and partition_date.

        Columns missing from the file are null. If the file was corrupted after validation, reading
        stops early and the audit detects the missing rows.
        """
        start_row = split["rows_before"] + 1
        with suppress(*_CORRUPT_FILE_ERRORS), self._open(split["name"]) as file:
            for batch in _decode_row_group(file, split["row_group"]):
                count = batch.num_rows
                by_name = {
                    renames.get(name, name): batch[name] for name in batch.schema.names
                }
                arrays = [
                    by_name.get(field.name, pa.nulls(count, field.type))
                    for field in payload
                ]
                columns = {
                    "payload": pa.StructArray.from_arrays(arrays, fields=list(payload)),
                    "file_path": pa.repeat(split["file_path"], count),
                    "file_row": np.arange(start_row, start_row + count),
                    "partition_date": pa.repeat(
                        pa.scalar(split["partition_date"], "date32"), count
                    ),
                }
                yield pa.record_batch(columns)
                start_row += count

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", self._root_uri))

    @contextmanager
    def _open(self, name: str) -> Iterator[pq.ParquetFile]:
        file_system, root = self._location
        with closing(
            _call_with_retries(file_system.open_input_file, f"{root}/{name}")
        ) as source:
            yield pq.ParquetFile(
                _RetryingReader(source),
                buffer_size=_BUFFER_BYTES,
                coerce_int96_timestamp_unit="us",
                page_checksum_verification=True,
            )


class _RetryingReader:
    """File wrapper that retries failed reads.

    Arrow raises the same errors for corrupt data and storage failures. This layer separates them.
    """

    closed = False

    def __init__(self, source: pa.NativeFile) -> None:
        self._stored = source
        self._size = _call_with_retries(source.size)
        self._position = 0

    def tell(self) -> int:
        return self._position

    def seek(self, offset: int, whence: int = 0) -> int:
        self._position = offset + (0, self._position, self._size)[whence]
        return self._position

    def read(self, count: int) -> bytes:
        if count < 0 or not 0 <= self._position <= self._size:
            raise ValueError("an offset points outside the file")
        count = min(count, self._size - self._position)
        content = _call_with_retries(self._stored.read_at, count, self._position)
        self._position += len(content)
        return content


def _call_with_retries(operation: Callable, *args):
    """Run a storage operation, retrying I/O errors other than not-found and permission errors."""
    for delay in (*_RETRY_SECONDS, None):
        try:
            return operation(*args)
        except (FileNotFoundError, PermissionError):
            raise
        except OSError as error:
            if delay is None:
                raise StorageError(str(error)) from error
            time.sleep(delay)


def _format_read_error(error: Exception) -> dict:
    return {
        "read_error": f"{type(error).__name__}: {error}".encode(
            errors="replace"
        ).decode()
    }


def _describe_columns(file: pq.ParquetFile) -> list[dict]:
    names = file.schema_arrow.names
    types = _get_spark_types(file)
    if len({name.lower() for name in names}) < len(names):
        raise ValueError("column names repeat or differ only in case")
    json_types = {name: data_type.json() for name, data_type in types.items()}
    return [{"name": name, "data_type": json_types.get(name)} for name in names]


def _get_spark_types(file: pq.ParquetFile) -> dict[str, DataType]:
    """Map column names to Spark types, omitting null-typed columns."""
    stored_as_int96 = {
        leaf.path for leaf in file.schema if leaf.physical_type == "INT96"
    }
    return {
        field.name: (
            TimestampType() if field.name in stored_as_int96 else _to_spark_type(field)
        )
        for field in file.schema_arrow
        if not pa.types.is_null(field.type)
    }


def _to_spark_type(field: pa.Field) -> DataType:
    arrow_type = (
        field.type.value_type if pa.types.is_dictionary(field.type) else field.type
    )
    if pa.types.is_uint64(arrow_type):
        return DecimalType(20, 0)
    if pa.types.is_integer(arrow_type) or pa.types.is_time(arrow_type):
        return LongType()
    data_type = from_arrow_type(arrow_type, prefer_timestamp_ntz=True)
    if TimeType().simpleString() in data_type.simpleString():
        raise TypeError(f"Spark can't read the time of day nested in {field.name}")
    return data_type


def _decode_row_group(file: pq.ParquetFile, row_group: int) -> Iterator[pa.RecordBatch]:
    types = {
        name: to_arrow_type(data_type)
        for name, data_type in _get_spark_types(file).items()
    }
    for batch in file.iter_batches(_BATCH_ROWS, [row_group], use_threads=False):
        batch.validate(full=True)
        yield pa.record_batch(
            {name: _cast_array(batch[name], types[name]) for name in types}
        )


def _cast_array(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast an array to its Spark-compatible type, truncating nanoseconds to microseconds."""
    if values.type == target_type:
        return values
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    if pa.types.is_time32(values.type):
        values = values.view(pa.int32())
    if pa.types.is_timestamp(values.type) and values.type.unit == "ns":
        values = pc.floor_temporal(values.view(pa.timestamp("ns")), unit="microsecond")
    return values.cast(options=pc.CastOptions(target_type, allow_time_truncate=True))


def make_arrow_flat_map(
    func: Callable[..., list[dict]], input_columns: list[str], output_schema: pa.Schema
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that merges each row with each dict that ``func`` returns."""

    def flat_map(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row | result
                for row in batch.to_pylist()
                for result in func(*(row[name] for name in input_columns))
            ]
            yield pa.RecordBatch.from_pylist(rows, output_schema)

    return flat_map
