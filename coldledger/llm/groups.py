"""Apply a function to a large number of small, bounded-size groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_GROUPS_PER_BATCH = 64


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    max_tasks: int,
) -> DataFrame:
    """Apply ``func`` to each group like ``groupBy(keys).applyInArrow``, for non-null integer keys.

    ``applyInArrow`` opens an Arrow stream per group, and that overhead dominates for tiny groups.
    This function reads sorted groups from regular batches instead, in at most ``max_tasks`` tasks.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in _split_batch_by_key(batch, keys)
        )
        results = (
            func(pa.Table.from_batches(batch_slice for _, batch_slice in group))
            for _, group in groupby(chunks, key=lambda chunk: chunk[0])
        )
        for tables in batched(filter(len, results), _GROUPS_PER_BATCH):
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    partitioned = df.repartition(*keys).sortWithinPartitions(*keys).coalesce(max_tasks)
    return partitioned.mapInArrow(process_partition, schema)


def _split_batch_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    key_values = np.stack([batch[key].to_numpy() for key in keys], axis=1)
    boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
    for start, stop in pairwise(
        [0, *boundaries.tolist(), len(key_values)] if len(key_values) else []
    ):
        yield key_values[start].tolist(), batch[start:stop]
