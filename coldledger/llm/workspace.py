"""Intermediate tables for operators, written to shared storage to survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame

from coldledger.storage.folders import Folder, materialise, temporary_folder

_INPUT_BYTES_PER_TASK = 8 << 20


class Workspace:
    """Storage for intermediate DataFrames that caps the file count based on the input size.

    Hashes and counts are far smaller than the texts that the session's shuffles are sized for.
    With one file per shuffle partition, small-file overhead would dominate the write.
    """

    def __init__(self, source: DataFrame, folder: Folder) -> None:
        size_bytes = int(
            str(source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        )
        cores = source.sparkSession.sparkContext.defaultParallelism
        self.tasks = min(max(size_bytes // _INPUT_BYTES_PER_TASK, 2 * cores), 2**31 - 1)
        self._folder = folder
        self._numbers = count()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` for reuse until the workspace is closed."""
        return (self._folder / str(next(self._numbers))).write_table(
            df.coalesce(self.tasks)
        )

    def per_key(self, aggregate: DataFrame) -> DataFrame:
        """Materialise an aggregate that will be joined back to its source rows.

        Joining it directly would prevent adaptive query execution from splitting skewed partitions.
        It grows with the corpus, so it is hinted for a shuffle hash join rather than a broadcast.
        """
        return self.store(aggregate).hint("shuffle_hash")

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` with ``materialise`` so that it outlives the workspace."""
        return materialise(df.coalesce(self.tasks), label)


@contextmanager
def temporary_workspace(source: DataFrame, label: str) -> Iterator[Workspace]:
    """Yield a workspace sized for ``source`` and delete it on exit."""
    with temporary_folder(source.sparkSession, label) as folder:
        yield Workspace(source, folder)
