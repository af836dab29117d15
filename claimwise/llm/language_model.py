"""Scoring texts with a hidden Markov language model.

The model sees each token as a class: a frequent word is a class of its own,
other words share one by their last letters.  Hidden states follow each other
and emit classes; Baum-Welch counts, summed up over all partitions, train
them.  A token's probability is its class's times its smoothed share of the
class's tokens.  The scaled forward recursion gives the exact likelihood of a
whole text.

Word counts cover every training text.  Only a bounded table of the most
frequent words is broadcast; rarer words meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.chains import forward_backward, lanes, log_likelihood
from claimwise.llm.corpus import map_texts, read_table, text_blocks
from claimwise.llm.samples import fetched, held_out, sampled
from claimwise.llm.words import NOT_SPACE, find_words
from claimwise.sources.workspace import checkpoint_root

STATES = 8
#: Classes by last letters, and classes of single frequent words.
ENDINGS, SINGLES = 1024, 2048
#: Words whose counts are broadcast at most.
TABLE = 1 << 18
#: Texts that give the states their first shape.
SAMPLE = 400
#: Distinct words that a task counts before it passes them on.
FLUSH = 1_000_000
END = np.uint64(0xE0F)


@dataclass
class Tokens:
    """Tokens of all texts, each text closed by an end token: word hashes and classes by last letters."""

    word: np.ndarray
    ending: np.ndarray
    first: np.ndarray


def tokens(texts: pa.Array) -> Tokens:
    words = find_words(texts, NOT_SPACE)
    first = words.first + np.arange(len(words.first))
    is_end = np.zeros(first[-1], bool)
    is_end[first[1:] - 1] = True
    word, ending = np.full(first[-1], END), np.zeros(first[-1], np.int64)
    word[~is_end] = words.hashes()
    tail = words.hashes(np.maximum(words.ends - 3, words.starts), words.ends)
    ending[~is_end] = (tail % np.uint64(ENDINGS - 1)).astype(np.int64) + 1
    return Tokens(word, ending, first)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, ending, n) of all texts; each task adds up its own texts first."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, ending, n = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ending), pa.array(n)],
                                              ["word", "ending", "n"])

        waiting: list[Tokens] = []
        for _, texts in text_blocks(batches):
            waiting.append(tokens(texts))
            if sum(len(t.word) for t in waiting) < 2 * FLUSH:
                continue
            word, ending, n = added(word, ending, n, waiting)
            waiting = []
            if len(word) > FLUSH:
                yield batch()
                word, ending, n = word[:0], ending[:0], n[:0]
        word, ending, n = added(word, ending, n, waiting)
        yield batch()

    return (docs.select("text").mapInArrow(rows, "word long, ending long, n long")
            .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))


def added(word: np.ndarray, ending: np.ndarray, n: np.ndarray, more: list[Tokens]):
    every = np.concatenate([word, *(t.word for t in more)])
    keys, at, where = np.unique(every, return_index=True, return_inverse=True)
    counts = np.bincount(where, np.concatenate([n, np.ones(len(every) - len(n))]), len(keys))
    return keys, np.concatenate([ending, *(t.ending for t in more)])[at], counts.astype(np.int64)


@dataclass
class Vocabulary:
    """Counts of frequent words by sorted hash, the class of each, and every class's total."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    log_total: np.ndarray

    def look_up(self, t: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count (0: not in the table) and class."""
        place = np.minimum(np.searchsorted(self.words, t.word), max(len(self.words) - 1, 0))
        if not len(self.words):
            return np.zeros(len(t.word), np.int64), t.ending
        known = self.words[place] == t.word
        return np.where(known, self.counts[place], 0), np.where(known, self.classes[place], t.ending)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The table of frequent words: all words above the count that TABLE words reach."""
    step = F.floor(F.log2("n") * 16).cast("int")
    levels = counts.groupBy(step.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    size, lowest = 0, None
    for level, words in levels:
        if size + words > TABLE:
            break
        size, lowest = size + words, level
    top = counts.where(step >= lowest if lowest is not None else F.lit(False)).toArrow()
    word = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(word)
    word, n, ending = word[order], top["n"].to_numpy()[order], top["ending"].to_numpy()[order]
    single = np.lexsort([word, -n])[:SINGLES]
    classes = ending.copy()
    classes[single] = ENDINGS + np.arange(len(single))
    groups = counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect()
    total, kinds = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for ending_, n_, kinds_ in groups:
        total[ending_], kinds[ending_] = n_, kinds_
    total -= np.bincount(ending[single], n[single], ENDINGS)
    kinds -= np.bincount(ending[single], minlength=ENDINGS)
    return Vocabulary(word, n, classes, np.log10(total + 0.5 * (kinds + 1)))


@dataclass
class Markov:
    begin: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def expected(model: Markov, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Baum-Welch counts of one block in a row: begins, moves, emissions.  Texts are cut into lanes."""
    cut = lanes(first)
    state, pairs = forward_backward(model.emit.T[classes], model.move, model.begin, cut)
    emitted = np.stack([np.bincount(classes, state[:, k], ENDINGS + SINGLES) for k in range(STATES)])
    return np.concatenate([state[first[:-1]].sum(axis=0), pairs.ravel(), emitted.ravel()])


def estimated(counts: np.ndarray) -> Markov:
    begin, move, emit = np.split(counts, [STATES, STATES + STATES**2])
    share = lambda x: x / x.sum(axis=-1, keepdims=True)
    emit = emit.reshape(STATES, -1)
    # A little of the common distribution keeps every class possible in every state.
    common = share(emit.sum(axis=0) + 0.1)
    return Markov(share(begin + 0.1), share(move.reshape(STATES, STATES) + 0.1), share(share(emit + 1e-9) + 0.01 * common))


def train(docs: DataFrame, words: Vocabulary, passes: int, sample: int = SAMPLE) -> Markov:
    """States shaped on a small sample, then trained on all texts ``passes`` times."""
    texts = fetched(sampled(docs.where("text is not null").select("doc_id", "text"), sample))["text"].to_pylist()
    t = tokens(pa.array(texts, pa.string()))
    classes = words.look_up(t)[1]
    rng = np.random.default_rng(11)
    emit = np.bincount(classes, minlength=ENDINGS + SINGLES) * rng.uniform(0.5, 1.5, (STATES, ENDINGS + SINGLES))
    model = estimated(np.concatenate([np.ones(STATES), (np.eye(STATES) * 50 + 1).ravel(), emit.ravel()]))
    for _ in range(15 if len(texts) else 0):
        model = estimated(expected(model, classes, t.first))
    for _ in range(passes):
        sent = docs.sparkSession.sparkContext.broadcast((words, model))

        def counted(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            vocabulary_, current = sent.value
            total = np.zeros(STATES + STATES**2 + STATES * (ENDINGS + SINGLES))
            for _, block in text_blocks(batches):
                t = tokens(block)
                total += expected(current, vocabulary_.look_up(t)[1], t.first)
            cell = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["cell", "n"])

        sums = (docs.select("text").mapInArrow(counted, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
                .toArrow())
        total = np.zeros(STATES + STATES**2 + STATES * (ENDINGS + SINGLES))
        total[sums["cell"].to_numpy()] = sums["n"].to_numpy()
        model = estimated(total)
    return model


def score_texts(docs: DataFrame, learn_from: DataFrame, passes: int = 2) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Words are split at white space, with A-Z in lower case, and every text ends
    with an end token.  n_known counts tokens that occur in ``learn_from``,
    train_tokens all tokens there.  base_score sums the log10 probabilities of
    a smoothed unigram model, score is the Markov model's log10 probability.
    NULL counts as an empty text, which is only an end token.  Rows with the same
    id are scored on their own.
    """
    checkpoint_root(docs.sparkSession)
    counts = count_words(learn_from).checkpoint()
    n, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = vocabulary(counts)
    model = train(learn_from, words, passes)
    sent = docs.sparkSession.sparkContext.broadcast((words, model))
    base_total = float(np.log10(n + 0.5 * (kinds + 1)))

    def score(carried, texts):
        vocabulary_, model_ = sent.value
        t = tokens(texts)
        count, class_ = vocabulary_.look_up(t)
        likelihood = log_likelihood(model_.emit.T[class_], model_.move, model_.begin, t.first) / np.log(10)
        known, shared = count > 0, class_ < ENDINGS
        part = np.where(known, np.log10(count + 0.5), 0.0)
        share = np.where(shared, part - vocabulary_.log_total[np.minimum(class_, ENDINGS - 1)], 0.0)
        summed = lambda x: np.add.reduceat(x, t.first[:-1])
        rare = np.append(0, np.cumsum(~known))[t.first]
        return [carried[0], np.diff(t.first), summed(known.astype(np.int64)), summed(part), likelihood + summed(share),
                pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(t.word[~known].view(np.int64)))]

    scored = (map_texts(docs, score, "doc_id long, n_tokens long, n_known long, part double, score double, rare array<long>")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(n)).cast("long").alias("train_tokens"),
        (F.col("part") + more - F.col("n_tokens") * base_total).alias("base_score"), (F.col("score") + more).alias("score"))


def language_scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log probability of each document, learned from four fifths of them."""
    docs = read_table(spark, sf_dir, "documents")
    found = score_texts(docs, docs.where(~held_out("doc_id", 5)))
    return found.select("doc_id", held_out("doc_id", 5).alias("held_out"),
                        "n_tokens", "n_known", "train_tokens", "base_score", "score")
