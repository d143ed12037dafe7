"""Test the Jaccard similarity join against a brute-force all-pairs comparison.

The synthetic data covers duplicates, chains of near-duplicates and shared passages.
"""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from coldledger.llm import chosen_path, jaccard_join
from coldledger.llm.chosen_path import SimilarityConfig
from coldledger.llm.components import find_connected_components
from coldledger.llm.jaccard_join import keep_one_per_class, similarity_classes
from coldledger.llm.workspace import temporary_workspace
from tests.comparison import get_physical_plan, collect_records, collect_tuples
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    split_words,
)


def label_connected_components(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def brute_force_jaccard_clusters(texts: list[str | None]) -> list[tuple[int, int, int]]:
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in map(split_words, texts)
    ]
    edges = [
        (left, right)
        for left, right in combinations(range(len(texts)), 2)
        if (overlap := len(shingles[left] & shingles[right]))
        and 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    cluster_ids = label_connected_components(len(texts), edges)
    return [
        (doc_id, cluster_ids[doc_id], degrees[doc_id]) for doc_id in range(len(texts))
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_splits_skewed_buckets_and_counts_each_edge_once(spark, monkeypatch):
    rng = random.Random(4)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    texts = [apply_random_edits(rng, original, rng.randrange(1, 4)) for _ in range(150)]
    texts += [original] * 150
    texts += [f"{passage} {generate_text(rng, 70)}" for _ in range(150)]
    texts += [apply_random_edits(rng, text, 2) for text in texts[-20:]]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    rng.shuffle(texts)

    depths = []
    original_split = chosen_path._split_by_shuffles

    def spy_split(*args):
        levels = original_split(*args)
        depths.append(len(levels))
        return levels

    monkeypatch.setattr(chosen_path, "_split_by_shuffles", spy_split)
    config = SimilarityConfig(
        leaf_rows=10, task_rows=110, block_rows=50, block_shingles=6_000
    )

    clusters_df = similarity_classes(documents(spark, enumerate(texts)), config)

    assert collect_tuples(clusters_df) == brute_force_jaccard_clusters(texts)
    assert max(depths) > 1


def test_skips_comparisons_within_near_duplicate_cliques(spark, monkeypatch):
    rng = random.Random(7)
    clique_base = generate_text(rng, 120)
    outlier_base = generate_text(rng, 120)
    texts = [
        apply_random_edits(rng, original, 1)
        for original in (clique_base, outlier_base)
        for _ in range(300)
    ]
    texts += [
        apply_random_edits(rng, outlier_base, n_edits) for n_edits in (2, 2, 2, 3, 3)
    ]
    texts += rng.choices(texts, k=40)
    rng.shuffle(texts)

    tile_rows = []
    original_tiles = jaccard_join._tiles

    def spy_tiles(*args):
        tiles_df = original_tiles(*args)
        tile_rows.extend(collect_tuples(tiles_df, "leaf", "node"))
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    config = SimilarityConfig(leaf_rows=10, block_rows=10)

    clusters_df = similarity_classes(documents(spark, enumerate(texts)), config)

    assert collect_tuples(clusters_df) == brute_force_jaccard_clusters(texts)
    # Comparing all pairs of a group's 30 blocks would emit 9,000 rows for each of the two groups.
    assert max(Counter(leaf for leaf, _ in tile_rows).values()) < 600
    assert len({node for _, node in tile_rows}) <= 305


def test_matches_pairs_at_threshold_but_not_below(spark):
    texts = []
    for pair_id in range(300):
        words = [f"{pair_id}-{i}" for i in range(104)]
        texts += [" ".join(words), " ".join(words[: 84 - pair_id % 2])]
    expected = brute_force_jaccard_clusters(texts)
    assert sum(degree for _, _, degree in expected) == 300
    assert (
        collect_tuples(similarity_classes(documents(spark, enumerate(texts))))
        == expected
    )


@pytest.fixture(scope="module")
def awkward_docs(spark):
    rng = random.Random(5)
    long_text = generate_text(rng, 300_000)
    typical_text = generate_text(rng, 100)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "two words"),
        (6, " two\nwords"),
    ]
    rows += [
        (7, "two words more"),
        (8, long_text),
        (9, apply_random_edits(rng, long_text, 100)),
    ]
    rows += [
        (10, typical_text),
        (10, typical_text),
        (None, apply_random_edits(rng, typical_text, 1)),
        (10, "another text"),
    ]
    return with_colliding_columns(
        documents(spark, [*rows, (None, "nameless")]), "class_id", "digest"
    )


def test_handles_nulls_duplicates_and_short_and_long_texts(awkward_docs):
    assert collect_tuples(similarity_classes(awkward_docs)) == [
        *[(doc_id, doc_id, 0) for doc_id in (1, 2, 3, 4)],
        *[(5, 5, 1), (6, 5, 1), (7, 7, 0), (8, 8, 1), (9, 8, 1)],
        *[(10, 10, 0), (10, 10, 2), (10, 10, 2), (None, 10, 2), (None, None, 0)],
    ]


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(awkward_docs):
    deduped_df = keep_one_per_class(awkward_docs)
    actual = collect_records(deduped_df)
    assert deduped_df.columns == awkward_docs.columns
    assert "hashpartitioning(cast" not in get_physical_plan(deduped_df)
    assert Counter(row["doc_id"] for row in actual) == Counter(
        [1, 2, 3, 4, 5, 7, 8, 10, 10, None]
    )
    assert_colliding_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(documents(spark, [])).collect() == []


def test_deeper_recursion_adds_runs_to_meet_target_recall(spark, monkeypatch):
    columns = ("bucket", "size", "leaf", "node", "shingles")
    level_df = spark.range(1).select(*(lit(0).alias(name) for name in columns))
    config, runs = SimilarityConfig(), []

    def fake_split(sets_df, roots, *_):
        runs.extend(level_df.select(roots).first()[0])
        return [level_df] * 9

    monkeypatch.setattr(chosen_path, "_split_by_shuffles", fake_split)
    with temporary_workspace(level_df, "test") as workspace:
        chosen_path.build_leaf_buckets(
            level_df.withColumn("signature", lit(b"")), config, workspace
        )

    miss_prob = config.miss_chance(9)
    assert (
        miss_prob ** len(set(runs)) <= 1 - config.recall < miss_prob ** (len(runs) - 1)
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(6)
    path = rng.sample(range(40), 40)
    edges = list(zip(path, path[1:], strict=False)) + [
        (99, leaf) for leaf in range(40, 100)
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]

    edges_df = spark.createDataFrame(edges, "a long, b long")
    with temporary_workspace(edges_df, "test") as workspace:
        roots = collect_tuples(find_connected_components(edges_df, workspace))

    expected = enumerate(label_connected_components(200, edges))
    assert roots == [(node, root) for node, root in expected if node != root]
