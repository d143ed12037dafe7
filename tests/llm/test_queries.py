"""Test the built-in queries and corpus pipeline on sample tables and synthetic edge cases."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from coldledger.llm import queries
from tests.comparison import assert_same_rows, collect_records, run_sql, collect_tuples
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
    split_words,
)
from tests.llm.test_jaccard_join import brute_force_jaccard_clusters
from tests.llm.test_packing import get_tokenizer_path


def compute_label_agreement(spark, data_dir: str, result_df, condition: str) -> float:
    labelled_df = result_df.join(queries.table(spark, data_dir, "labels"), "doc_id")
    return labelled_df.selectExpr(f"avg(int({condition}))").first()[0]


def test_nearest_embeddings_match_reference_sql(spark, sample_tables):
    expected = run_sql(queries.NEAREST_EMBEDDINGS_SQL, sample_tables)
    assert_same_rows(queries.nearest_embeddings(spark, sample_tables), expected)


def test_compression_bands_keep_high_quality_documents(spark, sample_tables):
    quality_df = queries.compression_quality(spark, sample_tables)
    assert (
        compute_label_agreement(
            spark, sample_tables, quality_df, "kept OR base_failed OR quality = 0"
        )
        == 1
    )
    assert not quality_df.filter("reason = 'repetitive'").isEmpty()


def test_detects_toxicity_in_held_out_documents(spark, sample_tables):
    held_out_df = queries.toxicity_scores(spark, sample_tables).filter("held_out")
    assert (
        compute_label_agreement(spark, sample_tables, held_out_df, "predicted = toxic")
        >= 0.97
    )


@pytest.fixture(scope="module")
def stages(spark, sample_tables, tmp_path_factory) -> list[list[dict]]:
    """Run the pipeline and return the input documents followed by each stage's output."""
    output_dir = tmp_path_factory.mktemp("pipeline")
    corpus_pipeline.run(spark, sample_tables, str(output_dir))
    paths = [output_dir / name for name, _ in corpus_pipeline.STAGES]
    paths.insert(0, f"{sample_tables}/documents.parquet")
    return [pq.read_table(path).to_pylist() for path in paths]


def test_quality_stage_drops_only_low_quality_documents(sample_tables, stages):
    retained_ids = {row["doc_id"] for row in stages[1]}
    labels = pq.read_table(f"{sample_tables}/labels.parquet").to_pylist()
    assert (
        np.mean([(row["doc_id"] in retained_ids) == row["quality"] for row in labels])
        >= 0.99
    )
    assert [row for row in stages[0] if row["doc_id"] in retained_ids] == sorted(
        stages[1], key=lambda row: row["doc_id"]
    )


def test_line_dedup_stage_keeps_one_copy_of_each_long_line(stages):
    before, after = (
        Counter(
            line for row in rows for line in row["text"].split("\n") if len(line) >= 200
        )
        for rows in stages[1:3]
    )
    assert max(before.values()) > 1
    assert after == Counter(before.keys())
    assert all(row["n_chars"] == len(row["text"]) > 0 for row in stages[2])


def test_near_dedup_stage_keeps_lowest_doc_id_per_cluster(stages):
    rows = sorted(stages[2], key=lambda row: row["doc_id"])
    expected_ids = {
        rows[root]["doc_id"]
        for _, root, _ in brute_force_jaccard_clusters([row["text"] for row in rows])
    }
    assert sorted(row["doc_id"] for row in stages[3]) == sorted(expected_ids)
    assert len(expected_ids) < len(rows)


def test_mixing_stage_meets_budget_with_at_most_two_copies(stages):
    before, after = (
        sum(len(split_words(row["text"])) for row in rows) for rows in stages[3:5]
    )
    assert after == pytest.approx(1.5 * before, rel=0.01)
    assert set(Counter(row["doc_id"] for row in stages[4]).values()) == {1, 2}
    assert {tuple(rows[0]) for rows in stages[:5]} == {tuple(stages[0][0])}


def test_packing_stage_includes_every_document_copy(stages):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = Counter()
    texts = [row["text"] for row in stages[4]]
    for row, encoding in zip(
        stages[4], tokenizer.encode_batch(texts, False, False), strict=True
    ):
        ids = np.array([*encoding.ids, 1], "<u4")
        for start in range(0, len(ids), 4096):
            expected[row["doc_id"], start, zlib.crc32(ids[start : start + 4096])] += 1
    assert (
        Counter((row["doc_id"], row["start"], row["ids_crc32"]) for row in stages[5])
        == expected
    )


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.filter_documents_by_quality, [3, 3, None]),
        (corpus_pipeline.remove_repeated_lines, [1, 2, 3, 3, None]),
        (corpus_pipeline.remove_near_duplicates, [1, 2, 3, None]),
        (corpus_pipeline.mix_to_target_weights, {3, None}),
        (corpus_pipeline.pack_into_sequences, {1, 2, 3, None}),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, sample_tables, stages, stage, ids
):
    typical_text, *other_texts = (
        row["text"].replace("\n", " ") for row in stages[3] if row["n_chars"] > 999
    )
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, typical_text),
        (3, typical_text),
        (None, " ".join(other_texts), "b"),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    docs_df = with_colliding_columns(docs_df, "kept", "removed_lines", "copies")

    result_df = stage(spark, docs_df, sample_tables)

    assert type(ids)(doc_id for (doc_id,) in collect_tuples(result_df, "doc_id")) == ids
    if stage is not corpus_pipeline.pack_into_sequences:
        assert result_df.dtypes == docs_df.dtypes
        assert_colliding_columns_preserved(collect_records(result_df))
    assert stage(spark, docs_df.limit(0), sample_tables).collect() == []
