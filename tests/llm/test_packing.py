"""Test tokenization against the reference tokenizer, and lossless packing of synthetic texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coldledger.llm.packing import assemble_sequences, pack_pieces, place
from coldledger.llm.tokenizing import CachingEncoder, tokenize_documents
from tests.comparison import collect_records, collect_tuples
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)

# Fragments whose tokenization depends on case, Unicode normalization or adjacent characters.
EDGE_CASE_FRAGMENTS = (
    *"aJsSİΣßéÉ÷ÿ'.,!?9 \n\xa0\x1c\x85\u030c\u0301\u0338\u1100\u1161😀",
    *("'s", "'LL", "Word", "<|endoftext|>", "<|ENDOFTEXT|>"),
)


def get_tokenizer_path(filename: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.mark.parametrize(
    ("name", "wordwise"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_caching_encoder_matches_reference_tokenizer(name, wordwise):
    tokenizer_json = Path(get_tokenizer_path(f"{name}.json")).read_text()
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.wordwise == wordwise

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.text()
            | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        )
    )
    def assert_token_ids_match(texts: list[str]) -> None:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == expected

    assert_token_ids_match()


def test_documents_round_trip_through_packed_sequences(spark):
    rng, capacity = random.Random(14), 256
    rows = [
        (i, generate_text(rng, int(rng.lognormvariate(3.5, 1)))) for i in range(1_500)
    ]
    rows += [
        (-1, None),
        (-2, ""),
        (-3, "a " * 255),
        (-4, "a " * 256),
        (-5, generate_text(rng, 40_000)),
    ]
    rows += [(None, "nameless"), *[rows[0]] * 700]
    docs_df = with_colliding_columns(documents(spark, rows), "piece", "length")

    pieces_df = tokenize_documents(docs_df, get_tokenizer_path(), capacity, end_id=1)
    packed_df = pack_pieces(
        with_colliding_columns(pieces_df, "offset"), capacity, shard_sequences=300
    )
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df), "sequence_id", "token_ids")
    )
    layout = collect_records(
        packed_df.drop("token_ids").orderBy("sequence_id", "offset")
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            expected[doc_id, piece, start, tuple(ids[start : start + capacity])] += 1

    def read_piece(row: dict) -> tuple:
        ids = np.frombuffer(sequences[row["sequence_id"]], "<u4")[row["offset"] :][
            : row["length"]
        ]
        return row["doc_id"], row["piece"], row["start"], tuple(ids.tolist())

    assert Counter(map(read_piece, layout)) == expected
    assert_colliding_columns_preserved(layout)
    for _, group in groupby(layout, key=lambda row: row["sequence_id"]):
        offsets, lengths = zip(
            *((row["offset"], row["length"]) for row in group), strict=True
        )
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)]
        assert sum(lengths) <= capacity
    assert len(sequences) <= 1.01 * sum(row["length"] for row in layout) / capacity


def test_pairs_large_pieces_and_places_small_pieces_by_best_fit():
    sequence_ids, offsets = place([90, 60, 55, 45, 40, 38, 33, 20, 9], 100)
    assert sequence_ids.tolist() == [0, 1, 2, 2, 1, 3, 3, 3, 3]
    assert offsets.tolist() == [0, 0, 0, 55, 60, 0, 38, 71, 91]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(34, 100), max_size=9))
def test_packing_is_optimal_for_large_pieces(lengths):
    def count_min_sequences(remaining: list[int]) -> int:
        if not remaining:
            return 0
        first, *rest = remaining
        candidates = (i for i, length in enumerate(rest) if first + length <= 100)
        return 1 + min(
            [
                count_min_sequences(rest),
                *(count_min_sequences(rest[:i] + rest[i + 1 :]) for i in candidates),
            ]
        )

    sequence_ids, _ = place(sorted(lengths, reverse=True), 100)
    assert len(set(sequence_ids)) == count_min_sequences(lengths)


def test_accepts_null_and_negative_lengths_but_rejects_oversized_pieces(spark):
    pieces_df = spark.createDataFrame([(None,), (-1,), (10,)], "length long")
    assert collect_tuples(pack_pieces(pieces_df, 10)) == [
        (-1, 0, 10),
        (10, 0, 0),
        (None, 0, 10),
    ]
    with pytest.raises(ValueError, match="exceeds"):
        pack_pieces(pieces_df, 9)


def test_empty_input_returns_no_rows(spark):
    pieces_df = tokenize_documents(
        documents(spark, []), get_tokenizer_path(), 8, end_id=1
    )
    assert assemble_sequences(pack_pieces(pieces_df, 8)).collect() == []
