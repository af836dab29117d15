"""Language identification with a linear-chain conditional random field.

Every word gets a language.  Its features are its first and last letters,
letter groups inside it, and the word itself (the lexicon); learned transition
weights between neighbouring words make passages keep their language.  The
field is trained on code-switched sequences, made by putting pieces of texts
in different languages one after another.  Forward-backward gives each word's
probabilities, whose mean over the text scores the text's languages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimwise.llm.chains import Lanes, forward_backward, lanes
from claimwise.llm.corpus import map_texts, read_table
from claimwise.llm.fields import fit, weights_of
from claimwise.llm.samples import fetched, held_out, sampled
from claimwise.llm.words import ALPHANUMERIC, Words, find_words

UNKNOWN = "und"
#: Rows of the weight table, and documents that the field is fitted on at most.
SLOTS = 1 << 18
SAMPLE = 2_000


def features(words: Words) -> np.ndarray:
    """Rows of the weight table for each word: affixes, inner letter groups and the word itself."""
    start, end = words.starts, words.ends
    ranges = [(start, end), (start, np.minimum(start + 2, end)), (start, np.minimum(start + 3, end)),
              (np.maximum(end - 2, start), end), (np.maximum(end - 3, start), end),
              (np.minimum(start + 1, end), np.minimum(start + 4, end)), (np.minimum(start + 3, end), np.minimum(start + 6, end))]
    return np.stack([((words.hashes(a, b) >> np.uint64(7)) + np.uint64(k * 7919)) % np.uint64(SLOTS)
                     for k, (a, b) in enumerate(ranges)], axis=1).astype(np.int32)


def switched(cut: Lanes, rng: np.random.Generator) -> np.ndarray:
    """Words in an order that puts pieces of different texts next to each other."""
    half = np.concatenate([np.stack([cut.start, cut.length // 2], 1),
                           np.stack([cut.start + cut.length // 2, cut.length - cut.length // 2], 1)])
    half = half[rng.permutation(len(half))]
    half = half[half[:, 1] > 0]
    return np.repeat(half[:, 0] - np.cumsum(half[:, 1]) + half[:, 1], half[:, 1]) + np.arange(half[:, 1].sum())


def train(texts: pa.Array, labels: np.ndarray, n_labels: int, passes: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The weight table and transition weights."""
    words, rng = find_words(texts, ALPHANUMERIC), np.random.default_rng(5)
    cut = lanes(words.first)
    return fit(features(words), np.repeat(labels, words.per_text), (switched(cut, rng) for _ in range(passes)), SLOTS, n_labels)


def identify(docs: DataFrame, learn_from: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Per row of ``docs``: doc_id, lang_pred and score (its mean word probability).

    The field learns from about ``sample`` rows of ``learn_from`` (doc_id, text,
    lang) with a text and a lang.  A NULL text and one without any letter are
    ``und`` with score 0, as is everything if there is nothing to learn from.
    """
    rows = fetched(sampled(learn_from.where("text is not null and lang is not null").select("doc_id", "text", "lang"), sample))
    names = sorted(set(rows["lang"].to_pylist()))
    labels = np.array([names.index(x) for x in rows["lang"].to_pylist()], np.int64)
    model = train(pa.array(rows["text"].to_pylist(), pa.string()), labels, len(names)) if names else None
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(carried, texts):
        languages, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if sent.value is None or not len(texts):
            return [carried[0], languages, score]
        table, transition = sent.value
        words = find_words(texts, ALPHANUMERIC)
        state, _ = forward_backward(weights_of(features(words), table), transition, np.ones(len(names)), lanes(words.first))
        sums = np.concatenate([np.zeros((1, len(names))), np.cumsum(state, axis=0)])
        mean = (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(words.per_text, 1)[:, None]
        letters = np.append(0, np.cumsum((words.data >= 97) & (words.data <= 122)))
        plain = letters[words.offsets[1:]] > letters[words.offsets[:-1]]
        for i in range(len(texts)):
            if plain[i] or any(c.isalpha() for c in texts[i].as_py()):
                languages[i], score[i] = names[int(mean[i].argmax())], min(1.0, float(mean[i].max()))
        return [carried[0], languages, score]

    return map_texts(docs, predict, "doc_id long, lang_pred string, score double")


def identified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    found = identify(docs, docs.where(~held_out("doc_id", 3)))
    return found.select("doc_id", held_out("doc_id", 3).alias("held_out"), "lang_pred", "score")
