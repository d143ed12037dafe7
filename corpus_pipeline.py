"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. All but the
last preserve the columns of ``docs``, regardless of name or content. Empty input gives empty
output, and long texts are never truncated. See the operators' docstrings for tie-breaking rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from coldledger.llm import queries
from coldledger.llm.columns import WHITE_SPACE, pack_row, unpack_row
from coldledger.llm.entropy_balancing import mix_sources, cyclic_weights
from coldledger.llm.jaccard_join import keep_one_per_class
from coldledger.llm.line_winnowing import remove_repeated_runs
from coldledger.llm.ordinal_quality import select_documents
from coldledger.storage.folders import Folder, create_scratch_folder


def filter_documents_by_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop low-quality documents using a classifier fitted on the labelled ones in ``sf_dir``.

    Null and empty texts are dropped. Duplicate rows get the same result, and IDs are ignored.
    """
    return select_documents(
        docs, queries.quality_grader(spark, sf_dir), queries.SOUND_BUT_TOXIC
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated line sequences, and drop documents this leaves blank.

    n_chars is recomputed for changed texts. Null and empty texts, null IDs and duplicate rows are
    kept.
    """
    cleaned_df = remove_repeated_runs(
        pack_row(docs, doc_id=col("doc_id"), text=col("text"))
    )
    is_unchanged = col("removed_lines") == 0
    return unpack_row(
        cleaned_df.filter(is_unchanged | col("text").rlike(f"[^{WHITE_SPACE}]")),
        text=col("text"),
        n_chars=when(is_unchanged, col("row.n_chars")).otherwise(length("text")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster; null IDs sort last.

    Duplicate rows are reduced to one. Null and empty texts never match and are always kept.
    """
    return keep_one_per_class(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample so that each source, including null, has its target share of words.

    Copies keep their doc_id. Null and empty texts are dropped, and every duplicate row counts.
    """
    return mix_sources(docs, cyclic_weights(*queries.SOURCE_WEIGHTS), queries.MIXTURE)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into training sequences, treating each document copy separately.

    A null or empty text produces a single end-of-document token.
    """
    return queries.packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_documents_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final result.

    Each result is written as Parquet to a folder named after its stage, then read back. The folders
    are created in ``output_dir``, or else in shared scratch space kept until the application ends.
    """
    output = (
        Folder(spark, output_dir)
        if output_dir
        else create_scratch_folder(spark, "corpus")
    )
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = (output / name).write_table(stage(spark, docs, sf_dir))
    return docs
