"""Queries that run the operators with production settings on ``<name>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, transform, when

from coldledger.llm.chat_format import format_conversations, compute_audit_digests
from coldledger.llm.columns import word_count
from coldledger.llm.compression_bands import fit_bands, evaluate_quality
from coldledger.llm.entropy_balancing import (
    MixtureConfig,
    assign_copies,
    cyclic_weights,
)
from coldledger.llm.inner_product_search import top_inner_products
from coldledger.llm.jaccard_join import similarity_classes
from coldledger.llm.line_winnowing import remove_repeated_runs
from coldledger.llm.ordinal_quality import OrdinalModel, fit_grader, grade_documents
from coldledger.llm.packing import pack_pieces
from coldledger.llm.tokenizing import tokenize_documents
from coldledger.llm.toxic_spans import fit_tagger, tag_documents
from coldledger.llm.url_rules import SiteRule, classify_urls, mine_rules
from coldledger.session import apply_default_conf
from coldledger.storage.folders import materialise

JUNK, SOUND_BUT_TOXIC, SOUND = range(3)

MIXTURE = MixtureConfig(budget=1.5, max_copies=2)
SOURCE_WEIGHTS = (5, 2, 1)

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

SITE_RULES = (
    SiteRule("block", "net"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)

# Brute-force DuckDB reference query for ``nearest_embeddings``.
NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, item.vec_id,
        list_dot_product(query.steps, item.steps)::BIGINT AS score
    FROM usable AS query JOIN usable AS item ON query.vec_id <> item.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``sf_dir``."""
    return apply_default_conf(spark).read.parquet(f"{sf_dir}/{name}.parquet")


def compression_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word statistics, compression ratios and quality filter result."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return evaluate_quality(docs, fit_bands(docs)).drop("text")


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and compute digests of the resulting turns and training text."""
    return compute_audit_digests(format_conversations(turns))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its count of directly similar documents."""
    return similarity_classes(table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 inner product matches for every 20th embedding, quantised to 1/64."""

    def quantise(component: Column) -> Column:
        scaled = 64 * component.cast("double")
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    vectors = table(spark, sf_dir, "embeddings").select(
        "vec_id", transform("embedding", quantise).alias("embedding")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and count the lines removed."""
    return remove_repeated_runs(
        table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def quality_grader(spark: SparkSession, sf_dir: str) -> OrdinalModel:
    """Fit an ordinal model on three grades derived from the quality and toxic labels."""
    grade = (
        when(col("quality") == 0, JUNK)
        .when((col("quality") == 1) & (col("toxic") == 1), SOUND_BUT_TOXIC)
        .when(col("quality") == 1, SOUND)
    )
    ratings = table(spark, sf_dir, "labels").select("doc_id", grade.alias("grade"))
    return fit_grader(table(spark, sf_dir, "documents"), ratings)


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of not being junk, and kept flag."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return grade_documents(docs, quality_grader(spark, sf_dir), SOUND_BUT_TOXIC).drop(
        "text"
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count in the training mixture, with its source's target."""
    docs = table(spark, sf_dir, "documents")
    sizes = materialise(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    mixture = assign_copies(
        sizes, cyclic_weights(*SOURCE_WEIGHTS), MIXTURE, size=col("size")
    )
    words_used = (col("size") * col("copies")).alias("taken")
    return mixture.select(
        "doc_id", "size", "source_size", "target", words_used, "source", "copies"
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces = tokenize_documents(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    with_checksums = pieces.withColumn("ids_crc32", crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(with_checksums, SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ``packing_layout`` of the documents table."""
    return packing_layout(table(spark, sf_dir, "documents"))


def url_verdicts(pages: DataFrame, moderated: DataFrame) -> DataFrame:
    """Classify pages by the site rules, falling back to rules mined from ``moderated`` URLs."""
    return classify_urls(
        pages.select("page_id", "url"), mine_rules(moderated), SITE_RULES
    ).drop("url")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity and toxic spans. held_out marks a 20% evaluation split."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = table(spark, sf_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text"
    )
    tagger = fit_tagger(docs, table(spark, sf_dir, "labels").filter(~held_out))
    return tag_documents(docs, tagger).drop("text")
