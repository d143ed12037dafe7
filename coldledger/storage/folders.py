"""Read and write Parquet tables and small metadata files on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from coldledger.functions.sqltext import quote
from coldledger.session import is_local

# The scratch folders that the innermost ``scratch_scope`` will remove.
_SCRATCH_SCOPE: ContextVar[list[Folder] | None] = ContextVar(
    "scratch_scope", default=None
)
_PLANNING_ONLY: ContextVar[bool] = ContextVar("planning_only", default=False)

# The hex-encoded hash takes up two thirds of a stored row. Zstandard halves it; Snappy can't.
_HASH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary#payload_hash": "false",
}
# Landed rows are mostly short strings. Dictionary encoding takes a tenth of the time to validate
# and write them, and saves little more space than Zstandard alone.
_VALIDATED_WRITE_OPTIONS = _HASH_WRITE_OPTIONS | {"parquet.enable.dictionary": "false"}


class Folder:
    """A folder on any file system that Spark supports: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def write_table(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``rows`` as Parquet and read them back. Fails if the folder already exists."""
        get_table_writer(rows).partitionBy(*partition_by).parquet(self.path)
        return self.read_table(rows.schema)

    def read_table(self, schema: StructType) -> DataFrame:
        """Read the table with an explicit schema, since an empty table may have no files."""
        df = self.spark.read.schema(schema).parquet(self.path)
        return df.selectExpr(*map(quote, schema.names))

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._entry()).toUri().toString()

    @property
    def absolute_path(self) -> str:
        """``uri`` without percent-encoding, as it appears in Spark's file listings."""
        return self._file_system.makeQualified(self._entry()).toString()

    def has(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder with the given name."""
        return self._file_system.exists(self._entry(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted, non-hidden names matching a glob; empty if the folder is missing."""
        statuses = self._file_system.globStatus(self._entry(pattern)) or []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._file_system.getContentSummary(self._entry()).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        stream = self._file_system.create(self._entry(name), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_name = f"_{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        if self.has(name) or not self._file_system.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def claim(self, name: str) -> bool:
        """Create an empty marker file; return False if it already exists."""
        try:
            self._file_system.create(self._entry(name), False).close()
        except Py4JJavaError:
            if self.has(name):
                return False
            raise
        return True

    def modified_at(self, name: str) -> float:
        """Return a file's modification time in seconds since the Unix epoch."""
        return (
            self._file_system.getFileStatus(self._entry(name)).getModificationTime()
            / 1000
        )

    @cached_property
    def _file_system(self):
        return self._entry().getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def _path_class(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path

    def _entry(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")


def get_table_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer with compression options suited to the DataFrame's columns."""
    if "payload_hash" not in rows.columns:
        return rows.write
    return rows.write.options(
        **(
            _VALIDATED_WRITE_OPTIONS
            if "accepted" in rows.columns
            else _HASH_WRITE_OPTIONS
        )
    )


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create an empty scratch folder that all executors can access.

    It is created under ``spark.checkpoint.dir``, which must be set unless the session is local. It
    is removed when the enclosing ``scratch_scope`` exits or, without one, on application exit.
    """
    folder = _create_shared_folder(spark, label)
    if (scope := _SCRATCH_SCOPE.get()) is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove all scratch folders created in the block, including by its parallel jobs.

    DataFrames created inside the block must not be used after it exits.
    """
    folders: list[Folder] = []
    token = _SCRATCH_SCOPE.set(folders)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        for folder in folders:
            _remove_scratch_folder(folder)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[Folder]:
    """Yield a single scratch folder and remove it on exit."""
    folder = _create_shared_folder(spark, label)
    try:
        yield folder
    finally:
        _remove_scratch_folder(folder)


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch folder to avoid recomputation in plans that reuse them.

    The copy survives executor loss and gives Spark accurate size statistics for join planning.
    """
    if _PLANNING_ONLY.get():
        return rows
    return (create_scratch_folder(rows.sparkSession, label) / "rows").write_table(rows)


@contextmanager
def planning_only() -> Iterator[None]:
    """Make ``materialise`` a no-op inside the block, so the full query plan can be inspected."""
    token = _PLANNING_ONLY.set(True)
    try:
        yield
    finally:
        _PLANNING_ONLY.reset(token)


def _create_shared_folder(spark: SparkSession, label: str) -> Folder:
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    folder = Folder(spark, base_dir) / f"coldledger-{label}-{uuid.uuid4().hex}"
    folder._file_system.mkdirs(folder._entry())
    folder._file_system.deleteOnExit(folder._entry())
    return folder


def _remove_scratch_folder(folder: Folder) -> None:
    folder._file_system.delete(folder._entry(), True)
    folder._file_system.cancelDeleteOnExit(folder._entry())
