"""An ordinal quality classifier: cumulative-link regression on hashed text features.

One weight vector scores a text, and ordered thresholds convert the score to the probability of each
grade or higher: ``P(grade >= g) = sigmoid(score - threshold[g])``. See McCullagh, "Regression
models for ordinal data", 1980.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coldledger.llm.columns import expand_struct
from coldledger.llm.fitting import SampleLimit, sample_labelled_texts, minimise
from coldledger.llm.words import (
    TokenizedTexts,
    hash_strings,
    map_text_batches,
    record,
    hash_integers,
    slices,
)

_FEATURE_HASH_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_HASH_BITS
# Added to the word count to smooth feature frequencies, so very short texts give a weak signal.
_PADDING_WORDS = 16
_RESULT_SCHEMA = "expected_grade double, tail_probability double, kept boolean"


@dataclass(frozen=True)
class OrdinalModel:
    """Grades in ascending order, thresholds between adjacent grades, and shared feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class _SparseFeatures:
    """A sparse feature matrix in coordinate (COO) format, with ``texts`` rows."""

    texts: int
    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.slots], self.texts)

    def gradient(self, score_grad: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.slots, self.values * score_grad[self.rows], _NUM_FEATURES
        )


def fit_grader(
    docs: DataFrame,
    ratings: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    penalty: float = 0.02,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
) -> OrdinalModel:
    """Fit the model to integer ``ratings``, sampling up to ``sample_limit`` per grade.

    Samples are weighted to match the grade distribution across all ratings.
    ``penalty`` is the L2 regularisation strength. Null ids and grades are ignored, and duplicate
    ratings count once. If there is only one grade, the model predicts it for every text.
    """
    sample, totals = sample_labelled_texts(
        docs.select(col(id_col).alias("id"), col(text_col).alias("text")),
        ratings.select(
            col(id_col).alias("id"), col(grade_col).cast("long").alias("label")
        ),
        sample_limit,
    )
    grades, ranks, sample_counts = np.unique(
        sample["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), np.zeros(_NUM_FEATURES, np.float32))
    sample_weights = (np.array([totals[grade] for grade in grades]) / sample_counts)[
        ranks
    ]
    sample_weights /= sample_weights.mean()
    batches = [
        _extract_features(TokenizedTexts.of(batch))
        for batch in slices(sample["text"].combine_chunks())
    ]
    batch_ends = np.cumsum([batch.texts for batch in batches])[:-1]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:_NUM_FEATURES]
        spacing = params[_NUM_FEATURES:]
        scores = np.concatenate([batch.scores(weights) for batch in batches])
        loss, score_grad, spacing_grad = cumulative_link_loss(
            scores, ranks, spacing, sample_weights
        )
        weight_grad = sum(
            map(_SparseFeatures.gradient, batches, np.split(score_grad, batch_ends))
        )
        gradient = np.concatenate([weight_grad + penalty * weights, spacing_grad])
        return loss + penalty * (weights @ weights) / 2, gradient

    fitted = minimise(
        objective, np.zeros(_NUM_FEATURES + len(grades) - 1), iterations=60
    )
    return OrdinalModel(
        grades,
        _thresholds(fitted[_NUM_FEATURES:]),
        fitted[:_NUM_FEATURES].astype(np.float32),
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int,
    min_probability: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add expected_grade, tail_probability (of ``min_grade`` or higher) and kept to ``docs``.

    kept is true when ``tail_probability >= min_probability``. Texts that are null or have no words
    get the lowest grade with probability 1. A model fitted on no ratings predicts null and keeps
    every row. Long texts are not truncated. Rows are scored on their text alone, without a shuffle,
    so duplicates score the same and empty input gives empty output. The new columns replace any of
    the same name.
    """
    grade_fn = partial(_grade_batch, model, min_grade, min_probability)
    return expand_struct(docs, map_text_batches(grade_fn, _RESULT_SCHEMA, text_col))


def select_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int,
    min_probability: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Filter to the rows that ``grade_documents`` marks as kept, leaving columns unchanged."""
    grade_fn = partial(_grade_batch, model, min_grade, min_probability)
    return docs.where(map_text_batches(grade_fn, _RESULT_SCHEMA, text_col)["kept"])


def cumulative_link_loss(
    scores: np.ndarray,
    ranks: np.ndarray,
    spacing: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients for ``scores`` and ``spacing``.

    ``spacing`` holds the first threshold, then the log of each gap, which keeps thresholds ordered.
    """
    edges = np.concatenate([[-np.inf], _thresholds(spacing), [np.inf]])
    lower_margin = scores - edges[ranks]
    upper_margin = edges[ranks + 1] - scores
    gap_factor = -np.expm1(-np.diff(edges))[ranks]
    losses = (
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(gap_factor)
    )
    lower_grad = sample_weights * (_sigmoid(-lower_margin) + 1 / gap_factor - 1)
    upper_grad = -sample_weights * (_sigmoid(-upper_margin) + 1 / gap_factor - 1)
    edge_grad = np.bincount(
        np.append(ranks, ranks + 1), np.append(lower_grad, upper_grad), len(edges)
    )
    spacing_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * np.append(1, _gaps(spacing))
    return sample_weights @ losses, -(lower_grad + upper_grad), spacing_grad


def _grade_batch(
    model: OrdinalModel, min_grade: int, min_chance: float, texts: pa.Array
) -> pa.Array:
    if not len(model.grades):
        expected = pa.nulls(len(texts), pa.float64())
        tail_prob = np.ones(len(texts))
    else:
        words = TokenizedTexts.of(texts)
        scores = np.where(
            words.counts > 0, _extract_features(words).scores(model.weights), -np.inf
        )
        grade_tail_probs = np.ones((len(texts), len(model.grades) + 1))
        grade_tail_probs[:, 1:-1] = _sigmoid(scores[:, None] - model.thresholds)
        grade_tail_probs[:, -1] = 0
        expected = -np.diff(grade_tail_probs) @ model.grades
        tail_prob = grade_tail_probs[:, np.searchsorted(model.grades, min_grade)]
    return record(
        expected_grade=expected,
        tail_probability=tail_prob,
        kept=tail_prob >= min_chance,
    )


def _extract_features(words: TokenizedTexts) -> _SparseFeatures:
    """Return square-root frequencies of hashed word, suffix, shape and repetition features."""
    vocabulary = words.vocabulary
    text_indices = words.owners
    shapes = np.minimum(pc.utf8_length(vocabulary).to_numpy(), 15)
    for predicate in (
        pc.utf8_is_upper,
        pc.utf8_is_lower,
        pc.utf8_is_alpha,
        pc.utf8_is_numeric,
    ):
        shapes = 2 * shapes + predicate(vocabulary).to_numpy(zero_copy_only=False)
    suffixes = pc.utf8_slice_codeunits(vocabulary, -1).dictionary_encode()
    word_features = (
        hash_strings(pc.utf8_lower(vocabulary)),
        hash_strings(suffixes.dictionary)[suffixes.indices.to_numpy()],
        shapes,
    )
    repetition = _repetition_flags(words)
    groups = [
        _feature_index(values, salt)[words.ids]
        for salt, values in enumerate(word_features)
    ]
    groups.append(_feature_index(np.arange(4), len(word_features))[repetition])
    feature_ids = np.stack(groups)
    # Count runs of one word only as repetition, so a high-weight word can't inflate a junk score.
    in_repeated_run = repetition == 3
    feature_ids[:, in_repeated_run] = feature_ids[-1, in_repeated_run]

    keys, counts = np.unique(
        (text_indices << _FEATURE_HASH_BITS) + feature_ids, return_counts=True
    )
    rows = keys >> _FEATURE_HASH_BITS
    frequencies = counts / (words.counts[rows] + _PADDING_WORDS)
    return _SparseFeatures(
        len(words.counts), rows, keys % _NUM_FEATURES, np.sqrt(frequencies)
    )


def _repetition_flags(words: TokenizedTexts) -> np.ndarray:
    """Flag each word: 1 if it ends a bigram seen in its text, +2 if it equals the previous word."""
    previous = words.neighbours(-1)
    bigrams = hash_integers((words.owners << 32) + previous) + words.ids.astype(
        np.uint64
    )
    return pd.Series(bigrams).duplicated().to_numpy() + 2 * (previous == words.ids)


def _feature_index(values: np.ndarray, salt: int) -> np.ndarray:
    return (hash_integers(values, salt) % np.uint64(_NUM_FEATURES)).astype(np.int64)


def _thresholds(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(spacing[0], _gaps(spacing)))


def _gaps(spacing: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(spacing[1:], -20, 20))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
