"""Synthetic test documents: generated text and deliberate edge cases."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo an er in ol é ß".split()
_VOCABULARY = [
    "".join(
        random.Random(number).choices(
            _SYLLABLES, k=1 + min(number // 20, 1 + number % 3)
        )
    )
    for number in range(3000)
]
_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row",
    "key",
    "group",
    "deleted",
    "lines",
    "tilt",
    "draw",
    "shard",
    "id",
    "a.b c",
)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` synthetic words with some punctuation. Frequent words are short."""
    words = (
        _VOCABULARY[int(len(_VOCABULARY) ** rng.random()) - 1] for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["."] + [""] * 9) for word in words)


def split_words(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples of doc_id, text and optionally source."""
    records = [dict(zip(_SCHEMA.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA))


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``COLLIDING_COLUMNS`` and ``extra_columns``, each with its own name as the value."""
    return df.withColumns(
        {name: lit(name) for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def assert_colliding_columns_preserved(records: list[dict]) -> None:
    """Assert that the columns added by ``with_colliding_columns`` still contain their names."""
    assert records
    assert all(row[name] == name for row in records for name in COLLIDING_COLUMNS)
