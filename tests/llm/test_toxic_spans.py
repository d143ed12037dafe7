"""Test the linear-chain model against brute force, and the tagger on synthetic toxic text."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest

from coldledger.llm.linear_chain import START_TAG, forward_backward
from coldledger.llm.toxic_spans import fit_tagger, tag_documents
from tests.comparison import collect_records, collect_tuples
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)

TOXIC_WORDS = ("zworgish", "zworgling", "Zworgs", "zworged", "quaxhead")


def extract_span_texts(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["spans"]]


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(16)
    lengths = np.array([3, 0, 1, 8, 5])
    scores = 3 * rng.normal(size=lengths.sum())
    transitions = rng.normal(size=(3, 2))

    marginals = []
    transition_counts = np.zeros((3, 2))
    log_partition = 0.0
    for doc_scores in np.split(scores, np.cumsum(lengths)[:-1]):
        taggings = list(product((0, 1), repeat=len(doc_scores)))
        paths = [list(pairwise((START_TAG, *tags))) for tags in taggings]
        weights = np.exp(
            np.dot(taggings, doc_scores)
            + [sum(transitions[s] for s in path) for path in paths]
        )
        marginals.extend(weights @ np.array(taggings) / weights.sum())
        log_partition += np.log(weights.sum())
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            for step in path:
                transition_counts[step] += probability

    result = forward_backward(scores, lengths, transitions)
    assert result.marginals == pytest.approx(marginals)
    assert result.transitions == pytest.approx(transition_counts)
    assert result.log_partition == pytest.approx(log_partition)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str, list[str]]]:
    rng, rows = random.Random(17), []
    for doc_id in range(700):
        toxic_words = rng.sample(TOXIC_WORDS, 2) if doc_id % 5 == 0 else []
        parts = [
            f"{generate_text(rng, rng.randrange(5, 80))} {word}" for word in toxic_words
        ]
        rows.append((doc_id, "\n".join([*parts, generate_text(rng, 80)]), toxic_words))
    return rows


@pytest.fixture(scope="module")
def tagger(spark, texts):
    duplicates = [(1_000 + i, f"a harmless zebra {TOXIC_WORDS[0]}") for i in range(100)]
    docs_df = documents(
        spark, [row[:2] for row in texts] + duplicates + [(None, "x"), (900, None)]
    )
    labels = [
        (doc_id, int(bool(toxic_words))) for doc_id, _, toxic_words in texts[:500]
    ]
    labels += [(doc_id, 1) for doc_id, _ in duplicates] + [
        labels[0],
        (None, 1),
        (501, None),
        (900, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return fit_tagger(
        with_colliding_columns(docs_df, "label"), with_colliding_columns(labels, "text")
    )


def test_scores_held_out_texts_and_locates_toxic_spans(spark, texts, tagger):
    for row in collect_records(
        tag_documents(documents(spark, [row[:2] for row in texts[500:]]), tagger)
    ):
        toxic_words = texts[row["doc_id"]][2]
        assert extract_span_texts(row) == toxic_words
        assert row["predicted"] == bool(toxic_words) == (row["score"] >= 0.5)


def test_handles_nulls_duplicates_long_texts_and_unseen_inflections(spark, tagger):
    long_text = generate_text(random.Random(18), 600_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} 😀 (QUAXHEAD)"),
        (5, "a harmless zebra"),
    ]
    rows += [(None, "ba de zworgiest ba")] * 2
    docs_df = with_colliding_columns(documents(spark, rows), "score", "spans")

    actual = collect_records(tag_documents(docs_df, tagger).orderBy("doc_id"))

    assert [(row["predicted"], extract_span_texts(row)) for row in actual] == [
        *[(1, ["zworgiest"])] * 2,
        *[(0, [])] * 3,
        *[(1, ["(QUAXHEAD)"]), (0, [])],
    ]
    assert [row["score"] for row in actual[1:4]] == [actual[0]["score"], 0, 0]
    assert_colliding_columns_preserved(actual)
    assert tag_documents(documents(spark, []), tagger).collect() == []


def test_learns_context_dependent_toxicity_from_span_labels(spark):
    rng, rows, labels = random.Random(19), [], []
    for doc_id in range(300):
        prefix = generate_text(rng, 20)
        phrase = "quax toad" if doc_id % 3 == 0 else "toad"
        rows.append((doc_id, f"{prefix} {phrase} {generate_text(rng, 20)}"))
        spans = [(len(prefix) + 1, len(prefix) + 10)] if doc_id % 3 == 0 else None
        labels.append((doc_id, bool(spans), spans))
    schema = "doc_id long, toxic boolean, marked array<struct<start:int,end:int>>"
    docs_df = documents(spark, rows)

    tagger = fit_tagger(
        docs_df, spark.createDataFrame(labels[:240], schema), spans_col="marked"
    )

    for row in collect_records(tag_documents(docs_df.filter("doc_id >= 240"), tagger)):
        assert extract_span_texts(row) == (
            ["quax toad"] if row["doc_id"] % 3 == 0 else []
        )


def test_predicts_non_toxic_without_training_labels(spark):
    docs_df = documents(spark, [(1, "some words")])
    tagger = fit_tagger(docs_df, spark.createDataFrame([], "doc_id long, toxic int"))
    assert collect_tuples(tag_documents(docs_df, tagger), "score", "predicted") == [
        (0, 0)
    ]
