"""Bin packing of document pieces into training sequences, without splitting them further.

A sequence holds at most two pieces longer than a third of its capacity, so these large pieces are
paired first. The rest are packed using best-fit decreasing.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from coldledger.llm.columns import pack_row, unpack_row
from coldledger.storage.folders import materialise

_SHARD_ROWS = 250_000


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_sequences: int = 4096
) -> DataFrame:
    """Assign each piece a sequence_id and a contiguous offset, based on its length column.

    Pieces are randomly partitioned into shards of about ``shard_sequences`` sequences, so shards
    have the same length distribution even under skew. Each shard is packed independently, which
    wastes about half a sequence per shard compared with packing globally.

    Every row is assigned, including duplicates. A null or negative length counts as 0, and a length
    above ``capacity`` raises ValueError. Ties on length are broken by a hash of the input position,
    so reruns over the same splits are deterministic. Empty input gives empty output. Other columns
    pass through, and the new columns replace any of the same name.
    """
    length = greatest(col("length").cast("long"), lit(0))
    row_hash = xxhash64(length, monotonically_increasing_id())
    staged = materialise(pack_row(pieces, length=length, draw=row_hash), "pieces")
    n_rows, n_tokens, max_len = staged.agg(
        count("*"), F.sum("length"), F.max("length")
    ).first()
    if (max_len or 0) > capacity:
        raise ValueError(
            f"A piece of {max_len} tokens exceeds the capacity of {capacity}"
        )
    n_shards = math.ceil(
        max((n_tokens or 0) / (capacity * shard_sequences), n_rows / _SHARD_ROWS, 1)
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("draw", "ascending")])
        sequence_ids, offsets = place(shard["length"].to_pylist(), capacity)
        sequence_ids += shard["shard"][0].as_py() << 32
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([staged.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    sharded = staged.withColumn("shard", pmod("draw", lit(n_shards)))
    packed = sharded.groupBy("shard").applyInArrow(pack_shard, schema)
    return unpack_row(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's token_ids and list its piece lengths for the attention mask."""
    pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    grouped = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def place(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset of each piece. ``lengths`` must be sorted descending."""
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    seq_lengths: list[int] = []

    def assign_piece(piece: int, sequence_id: int) -> None:
        if sequence_id == len(seq_lengths):
            seq_lengths.append(0)
        sequence_ids[piece], offsets[piece] = sequence_id, seq_lengths[sequence_id]
        seq_lengths[sequence_id] += lengths[piece]

    n_large = sum(3 * length > capacity for length in lengths)
    unmatched = list(reversed(range(n_large)))
    while unmatched:
        assign_piece(unmatched.pop(), len(seq_lengths))
        if n_fit := bisect_right(
            unmatched, capacity - seq_lengths[-1], key=lengths.__getitem__
        ):
            assign_piece(unmatched.pop(n_fit - 1), len(seq_lengths) - 1)

    gaps = sorted(
        (capacity - used, sequence_id) for sequence_id, used in enumerate(seq_lengths)
    )
    for piece in range(n_large, len(lengths)):
        best_fit = bisect_left(gaps, (lengths[piece], 0))
        sequence_id = (
            gaps.pop(best_fit)[1] if best_fit < len(gaps) else len(seq_lengths)
        )
        assign_piece(piece, sequence_id)
        insort(gaps, (capacity - seq_lengths[sequence_id], sequence_id))
    return sequence_ids, offsets
