"""Shared built-in column expressions, and helpers for preserving the caller's input columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    isnull,
    lit,
    regexp_replace,
    split,
    transform,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\f\r"


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null.

    Splitting on a single literal character is a third faster than counting regex matches.
    """
    tokens = split(regexp_replace(text, r"[\x09-\x0D]", " "), " ")
    return coalesce(array_size(array_remove(tokens, "")), lit(0)).cast("long")


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null key that distinguishes texts with the same id. Null ids sort last."""
    return F.struct(
        isnull(id_col).alias("nameless"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("text_hash"),
    )


def hint_document_join(results_df: DataFrame) -> DataFrame:
    """Mark per-document results as the right (build) side of a shuffle hash join with the texts.

    The results grow with the corpus, so they are never broadcast. They are much narrower than the
    texts, so each task builds a hash table from its partition and streams the texts without a sort.
    """
    return results_df.hint("shuffle_hash")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return transform(array(value), lambda x: func(x))[0]


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields to ``df`` as top-level columns, replacing any with the same name."""
    temp_col = f"result_{uuid.uuid4().hex}"
    with_struct_df = df.withColumn(temp_col, struct)
    field_names = with_struct_df.schema[temp_col].dataType.names
    return with_struct_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def pack_row(df: DataFrame, /, **temp_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add ``temp_cols`` without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unpack_row(packed_df: DataFrame, /, **result_cols: Column) -> DataFrame:
    """Restore the columns packed by ``pack_row``, adding or overwriting with ``result_cols``."""
    input_names = packed_df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in input_names}
    columns |= {
        name.lower(): column.alias(name) for name, column in result_cols.items()
    }
    return packed_df.select(*columns.values())
