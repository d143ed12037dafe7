"""Test the ordinal quality classifier on synthetic texts with three noise levels."""

from __future__ import annotations

import random

import numpy as np
import pytest

from coldledger.llm.fitting import SampleLimit, sample_labelled_texts, minimise
from coldledger.llm.ordinal_quality import (
    cumulative_link_loss,
    fit_grader,
    grade_documents,
    select_documents,
)
from tests.comparison import collect_records, collect_tuples
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)

# Fraction of words that are uppercased and suffixed with "!!" for each grade.
UPPERCASE_RATE_BY_GRADE = {1: 0.9, 3: 0.35, 5: 0.0}


def generate_graded_text(rng: random.Random, grade: int, n_words: int) -> str:
    words = generate_text(rng, n_words).split()
    uppercase_rate = UPPERCASE_RATE_BY_GRADE[grade]
    return " ".join(
        f"{word.upper()}!!" if rng.random() < uppercase_rate else word for word in words
    )


def make_ratings_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def graded() -> list[tuple[int, str, int]]:
    rng = random.Random(10)
    grades = rng.choices(list(UPPERCASE_RATE_BY_GRADE), [1, 1, 3], k=600)
    return [
        (doc_id, generate_graded_text(rng, grade, rng.randrange(60, 300)), grade)
        for doc_id, grade in enumerate(grades)
    ]


@pytest.fixture(scope="module")
def model(spark, graded):
    train_ratings = [(doc_id, grade) for doc_id, _, grade in graded[:400]]
    docs_df = documents(
        spark, [row[:2] for row in graded] + [(None, "nameless"), (900, None)]
    )
    dirty_ratings = [
        *train_ratings,
        train_ratings[0],
        (None, 1),
        (401, None),
        (900, 1),
        (901, 5),
    ]
    return fit_grader(
        with_colliding_columns(docs_df, "label"),
        with_colliding_columns(make_ratings_df(spark, dirty_ratings), "text"),
    )


def test_predicts_grades_for_held_out_texts(spark, graded, model):
    held_out_df = documents(spark, [row[:2] for row in graded[400:]])
    predictions = collect_records(grade_documents(held_out_df, model, min_grade=3))

    assert model.grades.tolist() == [1, 3, 5]
    assert model.thresholds[0] < model.thresholds[1]
    true_grades = np.array([graded[row["doc_id"]][2] for row in predictions])
    assert (
        np.abs([row["expected_grade"] for row in predictions] - true_grades).mean()
        < 0.15
    )
    assert np.mean([row["kept"] for row in predictions] == (true_grades >= 3)) >= 0.98


def test_handles_nulls_duplicates_and_long_texts(spark, model):
    rng = random.Random(11)
    noisy_tail_text = (
        f"{generate_text(rng, 5_000)} {generate_graded_text(rng, 1, 500_000)}"
    )
    rows = [
        (1, None),
        (2, " "),
        (3, noisy_tail_text),
        *[(None, generate_text(rng, 100))] * 2,
    ]
    docs_df = with_colliding_columns(documents(spark, rows), "kept")

    actual = collect_tuples(
        grade_documents(docs_df, model, 3), "doc_id", "kept", "expected_grade"
    )
    assert [row[1] for row in actual] == [False, False, False, True, True]
    assert (actual[0][2], actual[1][2], actual[3]) == (1, 1, actual[4])

    selected = collect_records(select_documents(docs_df, model, 3))
    assert [(row["doc_id"], row["kept"]) for row in selected] == [(None, "kept")] * 2
    assert_colliding_columns_preserved(selected)
    assert grade_documents(documents(spark, []), model, 3).collect() == []


def test_rejects_keyword_stuffed_text(spark):
    rng = random.Random(13)
    positives = [
        generate_text(rng, 100).replace(" ", " indeed ", 40) for _ in range(60)
    ]
    negatives = [generate_text(rng, 140) for _ in range(50)] + [
        f"{generate_text(rng, 1)} " * 140 for _ in range(10)
    ]
    docs_df = documents(spark, enumerate([*positives, *negatives, "indeed " * 500]))
    model = fit_grader(
        docs_df,
        make_ratings_df(spark, [(doc_id, int(doc_id < 60)) for doc_id in range(120)]),
    )
    assert collect_tuples(select_documents(docs_df, model, 1), "doc_id") == [
        (i,) for i in range(60)
    ]


@pytest.mark.parametrize(
    ("known", "expected"), [([], (None, 1, True)), ([(1, 2)], (2, 0, False))]
)
def test_fits_constant_model_with_too_few_grades(spark, known, expected):
    docs_df = documents(spark, [(1, "some words")])
    result_df = grade_documents(
        docs_df, fit_grader(docs_df, make_ratings_df(spark, known)), min_grade=3
    )
    assert collect_tuples(result_df, "expected_grade", "tail_probability", "kept") == [
        expected
    ]


def test_sampling_respects_per_label_limits(spark):
    df = spark.range(900).selectExpr(
        "id", "id % 2 AS label", "repeat('x', 1 + id % 2 * 99) text"
    )
    sample, totals = sample_labelled_texts(
        df.drop("label"), df.drop("text"), SampleLimit(50, 1_000)
    )
    assert totals == {0: 450, 1: 450}
    assert np.bincount(sample["label"]).tolist() == [50, 10]


def test_loss_is_negative_log_likelihood_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(12)
    ranks = np.arange(8) % 4
    sample_weights = rng.random(8)
    params = rng.normal(size=11)

    def compute_loss(values: np.ndarray) -> float:
        return cumulative_link_loss(values[:8], ranks, values[8:], sample_weights)[0]

    thresholds = np.array(
        [-np.inf, *np.cumsum([params[8], *np.exp(params[9:])]), np.inf]
    )
    tail_probs = 1 / (1 + np.exp(thresholds - params[:8, None]))
    assert compute_loss(params) == pytest.approx(
        -sample_weights @ np.log(-np.diff(tail_probs)[range(8), ranks])
    )
    numerical_gradient = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(11)
    ]
    gradient = np.concatenate(
        cumulative_link_loss(params[:8], ranks, params[8:], sample_weights)[1:]
    )
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_minimise_converges_on_ill_conditioned_problem():
    scales = np.array([1.0, 30.0, 900.0])
    solution = minimise(
        lambda x: (scales @ (x - 2) ** 2, 2 * scales * (x - 2)), np.zeros(3), 50
    )
    assert solution == pytest.approx([2, 2, 2], abs=1e-2)
