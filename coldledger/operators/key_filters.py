"""Bloom filter pruning to avoid shuffling a wide table when few of its keys are needed.

A Bloom filter of those keys is broadcast, capped at 4 MB regardless of key count. Rows it excludes
are not shuffled, and the caller joins or groups the remaining candidates. False positives from a
saturated filter therefore affect performance, but never correctness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from coldledger.operators.frames import union_all
from coldledger.storage.folders import materialise

# About 10 MB of narrow rows in memory. Parquet size is a poor estimate of in-memory size.
MAX_BROADCAST_ROWS = 65_536

# A key's hash selects one of 2^15 blocks, one of its 16 words, and four bits of that word.
_HASH = "_filter_hash"
_WORDS_PER_BLOCK = 16
_BLOCK_INDEX_SQL = f"({_HASH} & 32767)"
_WORD_INDEX_SQL = f"CAST(shiftright({_HASH}, 15) & {_WORDS_PER_BLOCK - 1} AS INT)"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, CAST(shiftright({_HASH}, {shift}) & 63 AS INT))"
    for shift in (20, 26, 32, 38)
)


def with_join_hint(keys_df: DataFrame, key_count: float) -> DataFrame:
    """Hint a broadcast join for small key sets, else shuffle hash. Neither sorts the other side."""
    return keys_df.hint(
        "broadcast" if key_count <= MAX_BROADCAST_ROWS else "shuffle_hash"
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Semi-join ``df`` to ``key_count`` materialised keys on all columns of ``keys_df``."""
    if key_count > MAX_BROADCAST_ROWS:
        df, _ = split_by_keys(df, keys_df)
    return df.join(with_join_hint(keys_df, key_count), keys_df.columns, "left_semi")


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` and rows that definitely do not."""
    cast_keys_df = keys_df.select(
        *(
            col(name).try_cast(df.schema[name].dataType).alias(name)
            for name in keys_df.columns
        )
    )
    return _split_by_bloom_filter(
        df,
        keys_df.columns,
        _build_bloom_filter(cast_keys_df.selectExpr(_key_hash_sql(keys_df.columns))),
    )


def split_duplicate_candidates(
    df: DataFrame, key_exprs: Sequence[str], *other_dfs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates and rows with a key unique across it and ``other_dfs``.

    ``key_exprs`` are SQL expressions. Rows with the same key always go to the same output. Finding
    duplicates requires an extra pass that shuffles an eight-byte hash per row.
    """
    hashes_df = union_all(
        input_df.selectExpr(_key_hash_sql(key_exprs)) for input_df in (df, *other_dfs)
    )
    duplicates_df = hashes_df.groupBy(_HASH).count().filter("count > 1")
    return _split_by_bloom_filter(
        df, key_exprs, materialise(_build_bloom_filter(duplicates_df), "repeated-keys")
    )


def _key_hash_sql(key_exprs: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key_exprs)}) AS {_HASH}"


def _build_bloom_filter(hashes_df: DataFrame) -> DataFrame:
    words_sql = ", ".join(
        f"bit_or(IF(word = {word}, bits, 0))" for word in range(_WORDS_PER_BLOCK)
    )
    return (
        hashes_df.selectExpr(
            f"{_BLOCK_INDEX_SQL} AS _filter_block",
            f"{_WORD_INDEX_SQL} AS word",
            f"{_BIT_MASK_SQL} AS bits",
        )
        .groupBy("_filter_block")
        .agg(expr(f"array({words_sql}) AS _filter_words"))
    )


def _split_by_bloom_filter(
    df: DataFrame, key_exprs: Sequence[str], bloom_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    hashed_df = df.selectExpr("*", _key_hash_sql(key_exprs))
    joined_df = hashed_df.join(
        broadcast(bloom_df), expr(f"{_BLOCK_INDEX_SQL} = _filter_block"), "left"
    )
    might_contain = expr(
        f"(_filter_words[{_WORD_INDEX_SQL}] & ({_BIT_MASK_SQL})) <=> ({_BIT_MASK_SQL})"
    )
    temp_cols = (_HASH, *bloom_df.columns)
    return joined_df.filter(might_contain).drop(*temp_cols), joined_df.filter(
        ~might_contain
    ).drop(*temp_cols)
