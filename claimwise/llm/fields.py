"""Fitting linear-chain conditional random fields with hashed features."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from claimwise.llm.chains import LANE, forward_backward, lanes

#: Words between two updates of the weights.
STEP = 20_000


def scores_of(ids: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Each word's score for every label: the sum of its features' weights."""
    return table[ids].sum(axis=1)


def weights_of(ids: np.ndarray, table: np.ndarray) -> np.ndarray:
    score = scores_of(ids, table)
    return np.exp(score - score.max(axis=1, keepdims=True))


def fit(ids: np.ndarray, gold: np.ndarray, orders: Iterable[np.ndarray], slots: int, n_labels: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features and (as factors) of transitions, by gradient ascent on the likelihood.

    ids: feature rows of each word; gold: its label; orders: for each pass over
    the data, the words in the order in which they stand next to each other.
    """
    table, transition = np.zeros((slots, n_labels)), np.zeros((n_labels, n_labels))
    seen, eye = np.ones(slots), np.eye(n_labels)
    for order in orders:
        for chunk in np.array_split(order, max(1, len(order) // STEP)):
            if not len(chunk):
                continue
            own, right = ids[chunk], gold[chunk]
            cut = lanes(np.array([0, len(chunk)]))
            state, pairs = forward_backward(weights_of(own, table), np.exp(transition), np.ones(n_labels), cut)
            slope, rows = eye[right] - state, own.ravel()
            seen += np.bincount(rows, minlength=slots)
            for label in range(n_labels):
                table[:, label] += 0.5 * np.bincount(rows, np.repeat(slope[:, label], own.shape[1]), slots) / np.sqrt(seen)
            inner = np.ones(len(chunk) - 1, bool)
            inner[LANE - 1::LANE] = False
            true = np.zeros_like(transition)
            np.add.at(true, (right[:-1][inner], right[1:][inner]), 1.0)
            transition += 2.0 * (true - pairs) / len(chunk)
    return table.astype(np.float32), np.exp(transition)
