"""Test source mixing on synthetic data: target sizes, sampling rates and rounded copy counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from coldledger.llm.entropy_balancing import (
    MixtureConfig,
    assign_copies,
    mix_sources,
    weights_by_source,
    cyclic_weights,
)
from tests.comparison import collect_records, collect_tuples
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)

# Sorted by code point, nulls last.
SOURCES = ("Z", "a", "hot", "é", "\uffff", "😀", None)
WEIGHTS = dict(zip(SOURCES, (5, 2, 1) * 3, strict=False))


def compute_redistributed_targets(sizes: dict, budget: float) -> dict:
    capped: dict = {}
    while True:
        remaining_weight = sum(
            WEIGHTS[source] for source in sizes if source not in capped
        )
        size_per_weight = (
            budget * sum(sizes.values()) - sum(capped.values())
        ) / remaining_weight
        targets = {
            source: WEIGHTS[source] * size_per_weight
            for source in sizes
            if source not in capped
        }
        over_cap = {
            source for source, target in targets.items() if target > 2 * sizes[source]
        }
        if not over_cap:
            return capped | targets
        capped |= {source: 2 * sizes[source] for source in over_cap}


def solve_rates_by_bisection(sizes: list[int], target: float) -> list[float]:
    low, high = -50.0, 1.0
    for _ in range(100):
        tilt = (low + high) / 2
        rates = [math.exp(min(tilt * size, math.log(2))) for size in sizes]
        low, high = (tilt, high) if math.sumprod(rates, sizes) < target else (low, tilt)
    return rates


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(13)
    sources = rng.choices(SOURCES, [1, 2, 9, 5, 1.4, 1, 6], k=3_000)
    rows = [
        (i, source, int(rng.lognormvariate(5, 1.3)) + 1)
        for i, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, "doc_id long, source string, words long")


def apply_mixture(sized):
    return assign_copies(
        sized, cyclic_weights(5, 2, 1), MixtureConfig(1.2), size=col("words")
    )


@pytest.fixture(scope="module")
def assigned(sized) -> list[dict]:
    return collect_records(apply_mixture(sized))


def test_targets_rates_and_copies_match_reference(assigned):
    by_source = {
        name: [row for row in assigned if row["source"] == name] for name in SOURCES
    }
    sizes = {
        name: sum(row["words"] for row in rows) for name, rows in by_source.items()
    }
    targets = compute_redistributed_targets(sizes, 1.2)
    target_rates = sorted(targets[name] / sizes[name] for name in SOURCES)
    assert target_rates[0] < 1 < target_rates[2] < target_rates[-1] == 2

    for name, rows in by_source.items():
        doc_sizes = [row["size"] for row in rows]
        assert {row["source_size"] for row in rows} == {sizes[name]}
        assert [row["target"] for row in rows] == pytest.approx(
            [targets[name]] * len(rows)
        )
        expected_rates = solve_rates_by_bisection(doc_sizes, targets[name])
        assert [row["rate"] for row in rows] == pytest.approx(expected_rates, abs=1e-3)
        assert all(abs(row["copies"] - row["rate"]) < 1 for row in rows)
        sampled_size = sum(row["size"] * row["copies"] for row in rows)
        assert abs(sampled_size - targets[name]) <= min(
            max(doc_sizes) / 2, 0.02 * targets[name]
        )


def test_copy_counts_are_independent_of_partitioning(sized, assigned):
    actual = collect_tuples(apply_mixture(sized.repartition(5)), "doc_id", "copies")
    assert actual == sorted((row["doc_id"], row["copies"]) for row in assigned)


def test_rate_is_uniform_per_source_without_size_tilt(sized):
    config = MixtureConfig(budget=0.1, max_copies=3, tilt_by_size=False)
    result_df = assign_copies(
        sized, weights_by_source({"hot": 1, None: 1}), config, size=col("words")
    )
    rates = collect_tuples(
        result_df.selectExpr("source", "rate", "target / source_size").distinct()
    )
    assert [row[1] for row in rates] == pytest.approx(
        [row[2] for row in rates], rel=1e-5
    )
    assert {source for source, rate, _ in rates if rate} == {"hot", None}


def test_handles_nulls_duplicates_and_long_texts_with_infeasible_budget(spark):
    rows = [
        (1, None, "blank"),
        (2, " \t", "blank"),
        (3, "", "a"),
        (4, "one\x0btwo\xa0too ", "a"),
    ]
    rows += [
        (5, "word " * 500_000, None),
        (None, "x", "a"),
        (None, "x", "a"),
        (6, "y", "unwanted"),
    ]
    docs_df = with_colliding_columns(documents(spark, rows), "size", "copies")
    weight = weights_by_source({"unwanted": -1}, others=1)

    assert collect_tuples(
        assign_copies(docs_df, weight, MixtureConfig(9)), "doc_id", "size", "copies"
    ) == [
        *[(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 2, 2), (5, 500_000, 2), (6, 1, 0)],
        *[(None, 1, 2)] * 2,
    ]
    actual = collect_records(mix_sources(docs_df, weight, MixtureConfig(9)))
    assert Counter(row["doc_id"] for row in actual) == {4: 2, 5: 2, None: 4}
    assert {(row["size"], row["copies"]) for row in actual} == {("size", "copies")}
    assert_colliding_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), cyclic_weights(1)).collect() == []
