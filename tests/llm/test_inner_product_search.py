"""Test top-k inner product search against brute force on synthetic vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from coldledger.llm.inner_product_search import top_inner_products
from coldledger.llm.norm_buckets import (
    CoordinateIndex,
    Vectors,
    search_bucket,
    search_top_k,
)
from tests.comparison import collect_tuples
from tests.llm.corpus import with_colliding_columns


def brute_force_top_k(queries: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, item, strict=False)), item_id)
            for item_id, item in items
            if item_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, item_id, -score) for rank, (score, item_id) in top_k
        ]
    return sorted(results)


def make_embeddings_df(spark, rows: list[tuple], element_type: str = "long"):
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")


def vectors(matrix: np.ndarray) -> Vectors:
    return Vectors(np.arange(len(matrix)), matrix, np.linalg.norm(matrix, axis=1))


def test_sharded_search_matches_brute_force_with_duplicates_and_skewed_norms(spark):
    rng = np.random.default_rng(7)
    matrix = (rng.normal(size=(1800, 6)) * rng.lognormal(1, 1.2, (1800, 1))).astype(int)
    matrix[::3] = matrix[np.linalg.norm(matrix, axis=1).argsort()[-100]]
    rows = list(enumerate(matrix.tolist()))
    result_df = top_inner_products(
        make_embeddings_df(spark, rows[::20]),
        make_embeddings_df(spark, rows),
        20,
        shard_rows=200,
        block_rows=40,
    )
    assert collect_tuples(result_df) == brute_force_top_k(rows[::20], rows, 20)


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(1, 1), (2, 0), (3, 0.05), (4, 1), (48, 0.3)]
)
def test_shard_search_is_exact_for_each_pruning_strategy(dimensions, spread):
    rng = np.random.default_rng(dimensions)
    directions = vectors(rng.normal(size=(6000, dimensions))).directions
    items = vectors(
        (200 * directions * rng.lognormal(0, spread, (6000, 1))).astype(np.int64)
    )
    queries = items[::40]

    rows, ids, scores = search_top_k(
        queries, np.full(150, -np.inf), items, 5, skip_own_id=False
    )

    products = queries.matrix @ items.matrix.T
    assert ids.tolist() == np.argsort(-products, kind="stable")[:, :5].ravel().tolist()
    assert scores.tolist() == products[rows, ids].tolist()


def test_coordinate_index_is_used_only_for_high_cosine_thresholds():
    bucket = vectors(
        vectors(np.random.default_rng(8).normal(size=(1000, 3))).directions
    )
    uses_index, rows, candidates = CoordinateIndex(bucket).candidates(
        bucket[:2], np.array([0.999, 0.7])
    )
    assert uses_index.tolist() == [True, False]
    assert set(np.flatnonzero(bucket.matrix @ bucket.matrix[0] >= 0.999)) <= set(
        candidates
    )
    assert len(rows) < 20


def test_prunes_bucket_when_norm_bound_is_below_threshold():
    bucket = vectors(np.array([[3, 4], [1, 0]]))
    assert list(search_bucket(bucket[:1], np.array([26.0]), bucket)) == []


def test_handles_nulls_duplicates_mixed_dimensions_and_large_values(spark):
    valid_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [0, 0]),
        (3, []),
        (4, [-1]),
        (5, [2, 1, 7]),
    ]
    valid_rows += [(6, [2**31 - 1, 1]), (7, [2**31 - 1, 2]), (8, [2**31 - 1, 3])]
    invalid_rows = [(None, [1, 1]), (10, None), (11, [1, None]), (12, [2**62, 2**62])]
    df = with_colliding_columns(
        make_embeddings_df(spark, valid_rows + invalid_rows),
        "score",
        "rank",
        "norm",
        "class",
    )
    assert collect_tuples(top_inner_products(df, df, 20)) == brute_force_top_k(
        valid_rows, valid_rows, 20
    )


def test_scores_floats_as_doubles_and_skips_non_finite_vectors(spark):
    rows = [
        (1, [0.5, 1.0]),
        (2, [0.25, -2.0]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 0.0]),
    ]
    df = make_embeddings_df(spark, rows, "float")
    result_df = top_inner_products(df, df, 1, skip_own_id=False)
    assert collect_tuples(result_df) == [(1, 1, 1, 1.25), (2, 1, 2, 4.0625)]


def test_empty_queries_or_items_return_no_rows(spark):
    non_empty_df = make_embeddings_df(spark, [(1, [1])])
    empty_df = make_embeddings_df(spark, [])
    assert top_inner_products(non_empty_df, empty_df, 3).collect() == []
    assert top_inner_products(empty_df, non_empty_df, 3).columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
