"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import re
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, posexplode_outer
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from coldledger.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    map_text_batches,
    ranges,
)

_ID = np.dtype("<u4")
_MAX_CACHED_WORDS = 750_000

# Normalizer and pre-tokenizer config for lowercasing BPE tokenizers with end-of-word markers.
# These encode each word independently and never merge letters with punctuation.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Words of lowercase Latin letters, which the steps above neither change nor split.
_PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document piece: document id, piece (0-based), start, length and token_ids.

    ``end_id`` is appended to each document's token ids. Only documents longer than ``capacity`` are
    split, into full pieces and a remainder. token_ids holds little-endian uint32 values. The
    tokenizer's JSON file is read on the driver and broadcast to the executors.

    A null or empty text produces only ``end_id``. Every row is a separate document, even with a
    null or duplicate id. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("A piece must hold at least one token")
    # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        ids, offsets = broadcast.value["encoder"].encode(texts)
        return _split_into_pieces(
            np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1, capacity
        )

    tokenized = docs.select(
        id_col,
        map_text_batches(tokenize_batch, "array<binary>", text_col).alias("pieces"),
    )
    return tokenized.select(
        id_col, posexplode_outer("pieces").alias("piece", "token_ids")
    ).select(
        id_col,
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (length("token_ids") / _ID.itemsize).cast("long").alias("length"),
        "token_ids",
    )


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word when words are encoded independently.

    This is several times faster than encoding whole texts, the fallback for other tokenizers.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        normalizers = (config["normalizer"] or {}).get("normalizers")
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers")
        self.wordwise = (
            normalizers == _WORD_LEVEL_NORMALIZERS
            and pre_tokenizers == _WORD_LEVEL_PRE_TOKENIZERS
            and all(
                _is_preserved_in_word(token["content"])
                for token in config["added_tokens"]
            )
        )
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._spell = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the ``len(texts) + 1`` offsets delimiting the texts."""
        if not self.wordwise:
            ids, counts = _flatten_token_ids(
                [self._ask(text) for text in texts.to_pylist()]
            )
            return ids, counts_to_offsets(counts)
        words = TokenizedTexts.of(texts)
        ids, counts = self._encode_words(words.vocabulary)
        starts = counts_to_offsets(counts)[words.ids]
        counts = counts[words.ids]
        return ids[ranges(starts, counts)], counts_to_offsets(counts)[words.bounds]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and counts. "Word," is split into "word" and "," for more cache hits."""
        prefix = pc.utf8_slice_codeunits(words, 0, -1)
        suffix = pc.utf8_slice_codeunits(words, -1)
        punctuated = pc.and_(
            pc.utf8_is_alpha(prefix), pc.is_in(suffix, pa.array(list(".,;:!?")))
        )
        stems = pc.if_else(punctuated, prefix, words)
        stems = pc.if_else(pc.utf8_is_alpha(stems), pc.ascii_lower(stems), stems)
        parts = pa.concat_arrays(
            [stems, pc.if_else(punctuated, suffix, "")]
        ).dictionary_encode()

        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, counts = _flatten_token_ids(self._recall(distinct))
        order = parts.indices.to_numpy().reshape(2, len(words)).T.ravel()
        ordered_ids = ids[ranges(counts_to_offsets(counts)[order], counts[order])]
        return ordered_ids, counts[order[::2]] + counts[order[1::2]]

    def _recall(self, words: list[str]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        if len(self._known) + len(cache_misses) > _MAX_CACHED_WORDS:
            self._known.clear()
        for i in cache_misses:
            encoded[i] = self._known[words[i]] = self._ask(words[i])
        return encoded

    def _ask(self, text: str) -> bytes:
        """Encode a single text. Batch encoding would start a thread per core in every task."""
        if self.wordwise and _PLAIN_WORD.fullmatch(text):
            byte_level_text = text if text.isascii() else self._spell(text)[0][0]
            ids = [token.id for token in self._merge(byte_level_text)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


def _is_preserved_in_word(token: str) -> bool:
    """Return whether a special token stays within one word that ``_encode_words`` leaves intact."""
    return token.split() == [token] and "<" in token


def _flatten_token_ids(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // _ID.itemsize
    return np.frombuffer(b"".join(encoded), _ID), counts


def _split_into_pieces(ids: np.ndarray, counts: np.ndarray, capacity: int) -> pa.Array:
    """Split flattened ``ids`` into a list of pieces per document, given each one's token count."""
    piece_counts = -(-counts // capacity)
    local_starts = ranges(np.zeros_like(counts), piece_counts) * capacity
    starts = np.append(
        np.repeat(counts_to_offsets(counts)[:-1], piece_counts) + local_starts, len(ids)
    )
    offsets = pa.array(starts * _ID.itemsize, pa.int32()).buffers()[1]
    pieces = pa.Array.from_buffers(
        pa.binary(), len(local_starts), [None, offsets, pa.py_buffer(ids)]
    )
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(piece_counts), pa.int32()), pieces
    )
