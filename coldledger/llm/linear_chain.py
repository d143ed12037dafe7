"""Forward-backward inference for a linear-chain conditional random field with two tags.

The texts in a batch are concatenated into one chain, where each text's first word ignores the
previous tag. Messages are prefix products of 2 x 2 matrices, computed by a recursive prefix scan.
The cost is a few array operations per word, whether the batch has many short texts or one long one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from coldledger.llm.words import counts_to_offsets, slice_by_size

START_TAG = 2
_MAX_SCORE = 40
# Process a few whole texts at a time so the working arrays fit in the CPU cache.
_CHAIN_WORDS = 1 << 15


class InferenceResult(NamedTuple):
    """Per-word marginals for tag 1, expected transition counts, and the log partition function."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> InferenceResult:
    """Run forward-backward on texts of ``lengths`` words, given concatenated ``scores`` for tag 1.

    ``transitions[a, b]`` is the score of tag ``b`` following tag ``a``, which may be ``START_TAG``.
    """
    lengths = lengths[lengths > 0]
    offsets = counts_to_offsets(lengths)
    marginals = np.zeros(len(scores))
    expected_counts = np.zeros((3, 2))
    log_partition = 0.0
    for text_slice in slice_by_size(lengths, _CHAIN_WORDS):
        word_slice = slice(offsets[text_slice.start], offsets[text_slice.stop])
        text_starts = offsets[text_slice] - word_slice.start
        pair_probs, chunk_log_partition = _pair_marginals(
            scores[word_slice], text_starts, transitions
        )
        marginals[word_slice] = pair_probs[0, 1] + pair_probs[1, 1]
        start_counts = pair_probs[:, :, text_starts].sum(axis=2)
        expected_counts += np.vstack(
            [pair_probs.sum(axis=2) - start_counts, start_counts.sum(axis=0)]
        )
        log_partition += chunk_log_partition
    return InferenceResult(marginals, expected_counts, log_partition)


def _pair_marginals(
    scores: np.ndarray, text_starts: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return marginals indexed by (previous tag, tag, word), and the log partition function."""
    transition_weights = np.exp(np.clip(transitions, -_MAX_SCORE, _MAX_SCORE))
    potentials = np.repeat(transition_weights[:START_TAG, :, None], len(scores), axis=2)
    potentials[:, :, text_starts] = transition_weights[START_TAG, None, :, None]
    potentials[:, 1] *= np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))

    backward = _incoming_messages(potentials.transpose(1, 0, 2)[:, :, ::-1])[:, ::-1]
    potentials *= _incoming_messages(potentials)[:, None]
    log_partition = np.log(potentials.sum(axis=(0, 1))).sum()
    potentials *= backward
    potentials /= potentials.sum(axis=(0, 1))
    return potentials, log_partition


def _incoming_messages(potentials: np.ndarray) -> np.ndarray:
    """Compute the normalised incoming message at each position of a chain."""
    length = potentials.shape[2]
    messages = np.full((2, length), 0.5)
    if length > 1:
        even = potentials[:, :, :-1:2]
        odd = potentials[:, :, 1::2]
        products = np.ones((2, 2, (length + 1) // 2))
        products[:, :, : length // 2] = even[:, :1] * odd[0] + even[:, 1:] * odd[1]
        products /= products.sum(axis=(0, 1))
        messages[:, ::2] = _incoming_messages(products)
        odd_messages = messages[0, :-1:2] * even[0] + messages[1, :-1:2] * even[1]
        messages[:, 1::2] = odd_messages / odd_messages.sum(axis=0)
    return messages
