"""Toxic span detection with a word-level linear-chain conditional random field (CRF).

Each word's features are its normalised form and its prefixes, so unseen inflections of an insult
are recognised. Transition weights let neighbouring tags influence an ambiguous word. See Lafferty,
McCallum and Pereira, "Conditional random fields", 2001.
"""

from __future__ import annotations

import string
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
from coldledger.llm.linear_chain import START_TAG, forward_backward
from coldledger.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    hash_strings,
    map_text_batches,
    record,
    hash_integers,
)

_PREFIX_LENGTHS = (5, 4, 3)
_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…–—"
# Minimum lift (toxic vs. clean frequency) and log-likelihood ratio for a feature to be a toxic cue.
_CUE_LIFT, _CUE_EVIDENCE = 20, 12
# Minimum occurrences for a feature to get a weight if it never appears on a toxic word.
_COMMON_MIN_COUNT = 20
# Exclude words below this probability from the noisy-OR, or length alone would make a text toxic.
_SUSPECT_THRESHOLD = 0.1
_RESULT_SCHEMA = "score double, predicted int, spans array<struct<start:long,end:long>>"


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF: feature hashes, their weights for the toxic tag, and transition weights."""

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def fit_tagger(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    l2_penalty: float = 0.05,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    spans_col: str | None = None,
) -> Tagger:
    """Fit the CRF on a sample of toxic and clean texts, each capped by ``sample_limit``.

    If ``labels`` has a ``spans_col`` of (start, end) code point offsets, words that overlap a span
    are tagged toxic. Otherwise tags are inferred from document-level labels: a word in a toxic
    text is tagged toxic if it or one of its prefixes occurs almost exclusively in toxic texts.
    ``l2_penalty`` is the L2 regularisation strength.

    Null ids and labels are ignored, and duplicate labels count once. If no word is tagged toxic,
    the tagger scores every text 0.
    """
    span_cols = [col(spans_col).alias("spans")] if spans_col else []
    label = col(label_col).cast("boolean").cast("int").alias("label")
    sample, _ = sample_labelled_texts(
        docs.select(col(id_col).alias("id"), col(text_col).alias("text")),
        labels.select(col(id_col).alias("id"), label, *span_cols),
        sample_limit,
    )
    texts = sample["text"].combine_chunks()
    words = TokenizedTexts.of(texts)
    features, feature_indices = np.unique(
        _word_features(words.vocabulary), return_inverse=True
    )
    if spans_col:
        tags = _tags_from_spans(texts.to_pylist(), sample["spans"].to_pylist(), words)
    else:
        tags = _tags_from_document_labels(
            words, feature_indices, sample["label"].to_numpy() == 1
        )
    if not tags.any():
        return Tagger(features[:0], np.zeros(0), np.array([[0, -np.inf]] * 3))
    return _train(words, features, feature_indices, tags, l2_penalty)


def tag_documents(
    docs: DataFrame, tagger: Tagger, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and ``spans`` to ``docs``.

    ``score`` is the noisy-OR of the word probabilities that reach ``_SUSPECT_THRESHOLD``, or the
    highest word probability if that is greater. ``spans`` holds the runs of words with probability
    >= 0.5, as [start, end) code point offsets.

    Null texts and texts without words score 0 and have no spans. Long texts are not truncated.
    Rows are scored independently with no shuffle, so duplicates get the same result and empty
    input gives empty output. Existing columns with the same names are overwritten.
    """
    return expand_struct(
        docs, map_text_batches(partial(_tag_batch, tagger), _RESULT_SCHEMA, text_col)
    )


def _tag_batch(tagger: Tagger, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    known_features = pd.Index(tagger.features)
    weights = np.append(tagger.weights, 0)
    emissions = sum(
        weights[known_features.get_indexer(hashes)]
        for hashes in _word_features(words.vocabulary)
    )
    probs = forward_backward(
        emissions[words.ids], words.counts, tagger.transitions
    ).marginals

    text_indices = words.owners
    max_prob = np.zeros(len(texts))
    clean_prob = np.ones(len(texts))
    np.maximum.at(max_prob, text_indices, probs)
    is_suspect = probs >= _SUSPECT_THRESHOLD
    np.multiply.at(clean_prob, text_indices[is_suspect], 1 - probs[is_suspect])
    # Round off floating-point noise that depends on a text's position in its batch.
    score = np.clip(np.maximum(max_prob, 1 - clean_prob), 0, 1).round(9)
    return record(
        score=score,
        predicted=(score >= 0.5).astype(np.int32),
        spans=_extract_spans(texts, words, probs >= 0.5),
    )


def _train(
    words: TokenizedTexts,
    features: np.ndarray,
    feature_indices: np.ndarray,
    tags: np.ndarray,
    l2_penalty: float,
) -> Tagger:
    """Maximise the conditional likelihood of the tags. The last six parameters are transitions."""
    toxic_counts = _sum_by_feature(words, feature_indices, tags)
    selected = (toxic_counts > 0) | (
        _sum_by_feature(words, feature_indices, np.ones(len(tags))) >= _COMMON_MIN_COUNT
    )
    previous_tags = np.roll(tags, 1).astype(int)
    previous_tags[words.firsts] = START_TAG
    observed = np.append(
        toxic_counts[selected], np.bincount(2 * previous_tags + tags, minlength=6)
    )
    # Frequent features have the highest curvature; preconditioning speeds up convergence.
    scale = 1 / np.sqrt(1 + np.minimum(observed, tags.sum()) / 20)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        params = params * scale
        weights = np.zeros(len(features))
        weights[selected] = params[:-6]
        posterior = forward_backward(
            weights[feature_indices].sum(axis=0)[words.ids],
            words.counts,
            params[-6:].reshape(3, 2),
        )
        expected = np.append(
            _sum_by_feature(words, feature_indices, posterior.marginals)[selected],
            posterior.transitions,
        )
        loss = (
            posterior.log_partition
            - observed @ params
            + l2_penalty * (params @ params) / 2
        )
        return loss, (expected - observed + l2_penalty * params) * scale

    initial_params = np.append(np.zeros(selected.sum()), [0, np.log(tags.mean())] * 3)
    fitted_params = minimise(objective, initial_params / scale, iterations=30) * scale
    return Tagger(
        features[selected], fitted_params[:-6], fitted_params[-6:].reshape(3, 2)
    )


def _tags_from_document_labels(
    words: TokenizedTexts, feature_indices: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Infer word-level tags by marking the cue words in toxic texts.

    Occurrences are deduplicated by word, neighbours and label; otherwise every word in a heavily
    duplicated toxic text would look like a cue. Prefix counts exclude words already matched by a
    more specific cue, so one insult does not flag every word that shares its prefix.
    """
    in_toxic_text = is_toxic[words.owners]
    context_hashes = hash_integers((words.neighbours(-1) << 32) + words.neighbours(1))
    dedup_keys = context_hashes + (2 * words.ids + in_toxic_text).astype(np.uint64)
    is_first = ~pd.Series(dedup_keys).duplicated().to_numpy()
    if not 0 < (is_first & in_toxic_text).sum() < is_first.sum():
        return np.zeros(len(words.ids), bool)
    base_rate = (is_first & in_toxic_text).sum() / is_first.sum()
    class_counts = [
        np.bincount(words.ids, is_first & mask, feature_indices.shape[1])
        for mask in (in_toxic_text, ~in_toxic_text)
    ]
    is_cue = np.zeros(feature_indices.shape[1], bool)
    for indices in feature_indices:
        toxic_counts, clean_counts = (
            np.bincount(indices, counts * ~is_cue)[indices] for counts in class_counts
        )
        is_cue |= _is_toxic_cue(toxic_counts, clean_counts, base_rate)
    return in_toxic_text & is_cue[words.ids]


def _is_toxic_cue(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Check the log-likelihood ratio and lift thresholds, given the toxic ``base_rate``."""
    total_counts = np.maximum(toxic_counts + clean_counts, 1)
    log_likelihood_ratio = sum(
        count * np.log(np.maximum(count, 1) / (total_counts * prior))
        for count, prior in ((toxic_counts, base_rate), (clean_counts, 1 - base_rate))
    )
    return (log_likelihood_ratio >= _CUE_EVIDENCE) & (
        toxic_counts / base_rate >= _CUE_LIFT * clean_counts / (1 - base_rate)
    )


def _tags_from_spans(
    texts: list[str], spans: list[list[dict] | None], words: TokenizedTexts
) -> np.ndarray:
    tags = np.zeros(len(words.ids), bool)
    for text, text_spans, offset in zip(texts, spans, words.bounds, strict=False):
        starts, ends = _word_offsets(text)
        for span in text_spans or []:
            if span and None not in (span["start"], span["end"]):
                tags[offset : offset + len(starts)] |= (starts < span["end"]) & (
                    ends > span["start"]
                )
    return tags


def _extract_spans(
    texts: pa.Array, words: TokenizedTexts, tags: np.ndarray
) -> pa.Array:
    span_counts = np.zeros(len(texts), int)
    spans = [np.zeros((2, 0), np.int64)]
    for text_index in np.flatnonzero(words.total(tags)):
        starts, ends = _word_offsets(texts[text_index].as_py())
        run_starts, run_ends = _find_true_runs(
            tags[words.bounds[text_index] : words.bounds[text_index + 1]]
        )
        spans.append(np.stack([starts[run_starts], ends[run_ends - 1]]))
        span_counts[text_index] = len(run_starts)
    start, end = np.concatenate(spans, axis=1)
    offsets = pa.array(counts_to_offsets(span_counts), pa.int32())
    return pa.ListArray.from_arrays(offsets, record(start=start, end=end))


def _word_offsets(text: str) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return _find_true_runs(
        (code_points != 0x20) & ((code_points < 0x09) | (code_points > 0x0D))
    )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _word_features(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word and its prefixes, ignoring case and surrounding punctuation."""
    normalised = pc.utf8_lower(pc.utf8_trim(vocabulary, _PUNCTUATION))
    forms = [
        normalised,
        *(pc.utf8_slice_codeunits(normalised, 0, length) for length in _PREFIX_LENGTHS),
    ]
    return np.stack(
        [
            hash_integers(hash_strings(form.dictionary), salt)[form.indices.to_numpy()]
            for salt, form in enumerate(form.dictionary_encode() for form in forms)
        ]
    )


def _sum_by_feature(
    words: TokenizedTexts, feature_indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum the per-word ``values`` by feature."""
    word_totals = np.bincount(words.ids, values, len(words.vocabulary))
    return np.bincount(
        feature_indices.ravel(), np.tile(word_totals, len(feature_indices))
    )
