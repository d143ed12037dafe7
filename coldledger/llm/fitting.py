"""Shared classifier training utilities: bounded stratified sampling and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from coldledger.llm.workspace import temporary_workspace
from coldledger.operators.frames import union_all

_MAX_LABELS = 16


@dataclass(frozen=True)
class SampleLimit:
    """Maximum training sample size per label. Texts are never truncated."""

    rows: int = 2_000
    characters: int = 4_000_000


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, limit: SampleLimit
) -> tuple[pa.Table, dict[int, int]]:
    """Return a deterministic sample of ``texts`` (id, text) joined to ``labels`` (id, label, ...).

    Also returns the total number of texts per label before sampling. Null ids and null labels are
    dropped, duplicate rows count once, and a text with two labels is an example of both.
    """
    with temporary_workspace(texts, "labels") as work:
        valid_labels = labels.filter("label IS NOT NULL").join(
            texts.select("id"), "id", "left_semi"
        )
        valid_labels = work.store(
            valid_labels.dropDuplicates(["id", "label"]).withColumn(
                "draw", xxhash64("id")
            )
        )
        label_counts = dict(
            valid_labels.groupBy("label").count().limit(_MAX_LABELS + 1).collect()
        )
        if len(label_counts) > _MAX_LABELS:
            raise ValueError(f"A label may take at most {_MAX_LABELS} values")
        strata = (
            valid_labels.filter(col("label") == label).orderBy("draw").limit(limit.rows)
            for label in label_counts
        )
        sampled_labels = broadcast(union_all([valid_labels.limit(0), *strata]))
        length = F.length("text")
        sample = (
            texts.join(sampled_labels, "id")
            .groupBy(valid_labels.columns)
            .agg(coalesce(F.min("text"), lit("")).alias("text"))
            .filter(length <= limit.characters)
            .withColumn(
                "filled",
                F.sum(length).over(Window.partitionBy("label").orderBy("draw")),
            )
            .filter(col("filled") <= limit.characters)
        )
        return (
            sample.toArrow().sort_by([("draw", "ascending"), ("label", "ascending")]),
            label_counts,
        )


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``objective`` returns a value and its gradient."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(iterations):
        step = -_apply_inverse_hessian(gradient, history)
        if -(gradient @ step) <= 1e-7 * max(abs(value), 1):
            break
        for _ in range(30):
            next_value, next_gradient = objective(x + step)
            if next_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        x = x + step
        value = next_value
        gradient = next_gradient
    return x


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ result) / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - (grad_diff @ result) / (step @ grad_diff)) * step
    return result
