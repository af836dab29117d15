"""Recursions of chain models (HMM, linear-chain CRF) over many word sequences at once.

Texts are cut into lanes of at most LANE words, and all lanes advance together,
so that one numpy call does a step of every lane.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANE = 128


@dataclass
class Lanes:
    """Lanes by falling length: first word, number of words, text, and place within the text."""

    start: np.ndarray
    length: np.ndarray
    text: np.ndarray
    part: np.ndarray

    def steps(self):
        """(step, number of lanes that have one, their words), in order."""
        for t in range(int(self.length[0]) if len(self.length) else 0):
            n = int(np.searchsorted(-self.length, -t, side="left"))
            yield t, n, self.start[:n] + t


def lanes(first: np.ndarray, length: int = LANE) -> Lanes:
    counts = np.diff(first)
    parts = -(-counts // length)
    text = np.repeat(np.arange(len(counts)), parts)
    part = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    start = first[:-1][text] + part * length
    size = np.minimum(length, first[1:][text] - start)
    order = np.argsort(-size, kind="stable")
    return Lanes(start[order], size[order], text[order], part[order])


def forward_backward(emission: np.ndarray, transition: np.ndarray, begin: np.ndarray, cut: Lanes):
    """Each word's state probabilities, and the summed probabilities of neighbouring states.

    All arguments are weights, not logarithms; each row of ``emission`` is a
    word's and may be scaled freely.
    """
    n_states = len(begin)
    ahead = np.zeros((int(cut.length.max(initial=0)), len(cut.start), n_states))
    steps = list(cut.steps())
    for t, n, words in steps:
        now = (begin if t == 0 else ahead[t - 1, :n] @ transition) * emission[words]
        ahead[t, :n] = now / now.sum(axis=1, keepdims=True)
    state = np.zeros((len(emission), n_states))
    pairs = np.zeros((n_states, n_states))
    back = np.ones((len(cut.start), n_states))
    for t, n, words in reversed(steps):
        here = ahead[t, :n] * back[:n]
        state[words] = here / here.sum(axis=1, keepdims=True)
        if t:
            coming = emission[words] * back[:n]
            before = coming @ transition.T
            total = (ahead[t - 1, :n] * before).sum(axis=1, keepdims=True)
            pairs += transition * ((ahead[t - 1, :n] / total).T @ coming)
            back[:n] = before / before.sum(axis=1, keepdims=True)
    return state, pairs


def viterbi(scores: np.ndarray, transition: np.ndarray, begin: np.ndarray, cut: Lanes) -> np.ndarray:
    """The best state of each word; all arguments are logarithms or scores."""
    n_states = len(begin)
    steps = list(cut.steps())
    came = np.zeros((len(steps), len(cut.start), n_states), np.int8)
    best = np.zeros((len(cut.start), n_states))
    for t, n, words in steps:
        if t:
            through = best[:n, :, None] + transition
            came[t, :n] = through.argmax(axis=1)
            best[:n] = through.max(axis=1) + scores[words]
        else:
            best[:n] = begin + scores[words]
    out = np.zeros(len(scores), np.int8)
    state = best.argmax(axis=1)
    for t, n, words in reversed(steps):
        out[words] = state[:n]
        state[:n] = came[t, np.arange(n), state[:n]]
    return out


def log_likelihood(emission: np.ndarray, transition: np.ndarray, begin: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log-likelihood of each whole text under an HMM, by the scaled forward recursion.

    A lane carries one forward vector for each state that it may be entered in.
    These matrices are then multiplied in the order of the text, which gives
    exactly the recursion over the whole text.
    """
    cut, k = lanes(first), len(begin)
    through = np.tile(np.eye(k), (len(cut.start), 1, 1))
    scale = np.zeros(len(cut.start))
    starts = cut.part == 0
    for t, n, words in cut.steps():
        # The first word of a text has no transition into it.
        moved = (through[:n].reshape(-1, k) @ transition).reshape(n, k, k)
        if t == 0:
            moved[starts[:n]] = np.eye(k)
        moved *= emission[words][:, None, :]
        size = moved.max(axis=(1, 2))
        through[:n] = moved / size[:, None, None]
        scale[:n] += np.log(size)
    result = np.zeros(len(first) - 1)
    np.add.at(result, cut.text, scale)
    vector = np.tile(begin, (len(first) - 1, 1))
    order = np.argsort(cut.part, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(cut.part[order])) + 1) if len(order) else []:
        text = cut.text[own]
        moved = np.einsum("ni,nij->nj", vector[text], through[own])
        size = moved.sum(axis=1)
        vector[text] = moved / size[:, None]
        result[text] += np.log(size)
    return result
