"""Test landing directory ingestion with synthetic files, some deliberately corrupted."""

from __future__ import annotations

import random
from datetime import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from coldledger.feeds import POS, WMS
from coldledger.sources import parquet_files
from coldledger.storage.warehouse import FILE_AUDIT
from tests.data_folder import write_raw_file, write_text
from tests.rows import line, scan

PARTITION_PATH = "pos_transactions/ingest_date=2025-09-01"


def make_table_with_types(row: dict, **type_overrides: pa.DataType) -> pa.Table:
    table = pa.Table.from_pylist([row])
    return table.cast(
        pa.schema({field.name: field.type for field in table.schema} | type_overrides)
    )


def corrupt_second_row_group(path) -> None:
    column_chunk = pq.read_metadata(path).row_group(1).column(0)
    with path.open("r+b") as file:
        file.seek(column_chunk.dictionary_page_offset or column_chunk.data_page_offset)
        file.write(bytes(column_chunk.total_compressed_size))


class FlakyFileSystem:
    """Fake file system that is also its own file handle. The first ``failures`` reads time out."""

    def __init__(self, failures: int) -> None:
        self.failures = failures

    def open_input_file(self, path: str) -> FlakyFileSystem:
        self.file = pa.OSFile(path)
        self.size, self.close = self.file.size, self.file.close
        return self

    def read_at(self, nbytes: int, offset: int) -> bytes:
        self.failures -= 1
        if self.failures >= 0:
            raise OSError("timed out")
        return self.file.read_at(nbytes, offset)


def test_storage_error_is_retried_and_not_treated_as_corruption(tmp_path, monkeypatch):
    monkeypatch.setattr(parquet_files, "_RETRY_SECONDS", (0, 0))
    write_raw_file(tmp_path, "a.parquet", [line()])
    files = parquet_files.ParquetFiles(tmp_path.as_uri())

    files._location = (FlakyFileSystem(2), str(tmp_path))
    assert files.try_out("raw/a.parquet", 0) == [{}]
    files._location = (FlakyFileSystem(3), str(tmp_path))
    with pytest.raises(parquet_files.StorageError, match="timed out"):
        files.try_out("raw/a.parquet", 0)
