"""Task-local helpers for word shingle hashes, MinHash signatures and exact intersection sizes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from coldledger.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    hash_strings,
    slice_by_size,
    ranges,
    record,
    hash_integers,
    slices,
)

SIGNATURE_LENGTH = 128
SKETCH = "digest binary, shingles long, signature binary"

_CACHED_SHINGLES = 1 << 15
_MATRIX_CELLS = 1 << 22


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit hashes of ``width``-word shingles, and the count per text.

    A text with fewer than ``width`` words forms a single shingle; a text with no words has none.
    """
    words = TokenizedTexts.of(texts)
    padded = np.zeros(len(words.ids) + (len(texts) + 1) * width, np.uint64)
    starts = words.bounds[:-1] + np.arange(len(texts)) * width
    padded[ranges(starts, words.counts)] = hash_strings(words.vocabulary)[words.ids]
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset, factor in enumerate(_odd_factors(width)):
        rolling_hashes += padded[offset : offset - width] * factor
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return hash_integers(rolling_hashes[ranges(starts, counts)]), counts


def shingle_sets(texts: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Return the distinct ``shingle_hashes`` per text. Every text must have at least one word."""
    sets: list[np.ndarray] = []
    for batch in slices(texts.combine_chunks()) if len(texts) else ():
        hashes, counts = shingle_hashes(batch, width)
        sets += map(_distinct, np.split(hashes, np.cumsum(counts)[:-1]))
    return sets


def sketch(width: int, texts: pa.Array) -> pa.Array:
    """Compute each text's 128-bit shingle digest, shingle count and MinHash signature."""
    hashes, counts = shingle_hashes(texts, width)
    signatures = np.zeros((len(texts), SIGNATURE_LENGTH), np.uint32)
    non_empty = np.flatnonzero(counts)
    offsets = counts_to_offsets(counts[non_empty])
    factors = _odd_factors(SIGNATURE_LENGTH)
    for batch in slice_by_size(counts[non_empty], _CACHED_SHINGLES):
        batch_hashes = hashes[offsets[batch.start] : offsets[batch.stop]]
        starts = offsets[batch] - offsets[batch.start]
        min_hashes = [
            np.minimum.reduceat(batch_hashes * factor, starts) for factor in factors
        ]
        signatures[non_empty[batch]] = np.stack(min_hashes, axis=1).astype(np.uint32)
    digests = [
        xxhash.xxh3_128_digest(hashes[slice(*span)])
        for span in pairwise(counts_to_offsets(counts))
    ]
    return record(
        digest=pa.array(digests, pa.binary()),
        shingles=counts,
        signature=pa.array([row.tobytes() for row in signatures], pa.binary()),
    )


def signature_matrix(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode binary signatures into a matrix with one row per signature."""
    buffer = b"".join(signatures.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, np.uint32).reshape(-1, SIGNATURE_LENGTH)


def agreements(signatures: np.ndarray) -> np.ndarray:
    """Count the matching positions for each pair of signatures."""
    n_signatures = len(signatures)
    match_counts = np.zeros((n_signatures, n_signatures), np.uint8)
    by_position = np.ascontiguousarray(signatures.T)
    block_size = max(_MATRIX_CELLS // n_signatures**2, 1)
    for start in range(0, SIGNATURE_LENGTH, block_size):
        block = by_position[start : start + block_size]
        match_counts += (
            (block[:, :, None] == block[:, None, :])
            .view(np.uint8)
            .sum(axis=0, dtype=np.uint8)
        )
    return match_counts


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return pairwise intersection sizes for arrays of distinct values.

    Values found in only one set are dropped before multiplying 0/1 indicator matrices, so only
    off-diagonal entries are valid.
    """
    set_ids = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    codes, _ = pd.factorize(np.concatenate(sets))
    shared = np.bincount(codes) > 1
    set_ids = set_ids[shared[codes]]
    columns = counts_to_offsets(shared)[codes[shared[codes]]]
    sizes = np.zeros((len(sets), len(sets)), np.int32)
    block_size = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, shared.sum(), block_size):
        in_block = (columns >= start) & (columns < start + block_size)
        indicators = np.zeros(
            (len(sets), min(block_size, shared.sum() - start)), np.float32
        )
        indicators[set_ids[in_block], columns[in_block] - start] = 1
        sizes += (indicators @ indicators.T).astype(np.int32)
    return sizes


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]


def _odd_factors(count: int) -> np.ndarray:
    return hash_integers(np.arange(count), count) | np.uint64(1)
