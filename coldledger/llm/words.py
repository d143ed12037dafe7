"""Dictionary encoding of texts as word ids, so tasks only do Python work per distinct word.

Words are delimited by ASCII whitespace. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

# A slice's intermediate arrays use roughly 20 times its size in memory.
_SLICE_BYTES = 3 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts as flattened word ids. Text ``i`` is ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts into words."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        ids = encoded.indices.to_numpy()[is_word].astype(np.int64)
        return cls(
            encoded.dictionary,
            ids,
            counts_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def firsts(self) -> np.ndarray:
        """The offset of the first word of each text that has words."""
        return self.bounds[:-1][self.counts > 0]

    def neighbours(self, step: int) -> np.ndarray:
        """Return each word's previous (-1) or next (1) word id, or a sentinel at text boundaries."""
        ids = np.roll(self.ids, -step)
        ids[self.firsts - (step > 0)] = len(self.vocabulary)
        return ids

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word integer ``values`` by text."""
        return np.diff(counts_to_offsets(values)[self.bounds])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    positions = np.repeat(starts - offsets[:-1], counts)
    positions += np.arange(offsets[-1])
    return positions


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Group consecutive items into slices of at most ``target_size``, excluding each last item."""
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across processes."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def hash_integers(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each integer, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64) + np.uint64(
        (salt + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield whole texts in order, in batches of a few megabytes. Nulls become empty strings."""
    texts = texts.fill_null("")
    for batch_slice in slice_by_size(
        pc.binary_length(texts).to_numpy(), _SLICE_BYTES
    ) or [slice(0)]:
        yield texts[batch_slice]


def map_text_batches(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str, text_col: str
) -> Column:
    """Apply ``batch_fn`` to ``text_col`` as an Arrow UDF, one batch of whole texts at a time."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([batch_fn(batch) for batch in slices(texts)])

    return arrow_udf(apply_in_batches, return_type)(col(text_col).cast("string"))


def record(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
