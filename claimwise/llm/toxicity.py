"""Toxicity scores from a convolutional text classifier in numpy.

Words and their first letters are hashed; each hash that says something about
the labels has an embedding learned from them.  Filters over one, two and
three neighbouring words are max-pooled over the whole text, and a logistic
layer turns them into a score.  Thresholds are calibrated by language, which
is guessed from the text's bytes, so that a score of 0.7 separates best in
each language.

Every labelled text takes part: Spark counts the hashes and bytes, the filters are
fitted on parts of the texts side by side and averaged, and the thresholds come
from a histogram of all scores.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.corpus import map_texts, read_table
from claimwise.llm.samples import held_out
from claimwise.llm.words import ALPHANUMERIC, Words, find_words, mixed
from claimwise.sources.workspace import checkpoint_root

THRESHOLD = 0.7
#: Labelled texts that one task fits filters on, about; all tasks' filters are averaged.
FIT_TEXTS = 12_000
#: Labelled texts that one step of the fit looks at.
BATCH = 3_000
#: Places for hashes; of those that share one, the hash that says most is kept.
SLOTS = 1 << 20
#: Scores that differ by less than 1 / STEPS count as equal when thresholds are set.
STEPS = 1_000
STEM = 6
WIDTHS = (1, 2, 3)
FILTERS = 8
#: Groups of hashes with a dimension each, so that filters can tell one toxic word from several.
GROUPS = 4


@dataclass
class Embeddings:
    """Vectors of the known hashes; slots: the place of a hash, found by its last bits, or -1."""

    keys: np.ndarray
    vectors: np.ndarray
    slots: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        place = self.slots[(hashes & np.uint64(len(self.slots) - 1)).astype(np.int64)]
        known = (place >= 0) & (self.keys[place] == hashes)
        out = np.zeros((len(hashes), self.vectors.shape[1]))
        out[known] = self.vectors[place[known]]
        return out


def log_odds(seen, toxic, share: float, log, prior: float = 10.0):
    """How much likelier than others a text with a hash is toxic; for columns and arrays."""
    return log((toxic + prior * share) / (seen + prior) / share)


def embeddings(keys: np.ndarray, seen: np.ndarray, toxic: np.ndarray, share: float) -> Embeddings:
    """The log odds of each hash that tells toxic texts, in the dimension of the hash's group."""
    odds = log_odds(seen, toxic, share, np.log)
    keep = (toxic >= 3) & (odds > 0.8)
    keys, vectors = keys[keep], np.zeros((keep.sum(), GROUPS))
    vectors[np.arange(len(keys)), (keys >> np.uint64(40)) % np.uint64(GROUPS)] = odds[keep]
    slots = np.full(SLOTS, -1, np.int32)
    slots[(keys & np.uint64(SLOTS - 1)).astype(np.int64)] = np.arange(len(keys))
    if not len(keys):
        keys, vectors = np.zeros(1, np.uint64), np.zeros((1, GROUPS))
    return Embeddings(keys, vectors, slots)


def once_per_text(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes of each text, and their texts."""
    _, once = np.unique(mixed(hashes + mixed(text.astype(np.uint64))), return_index=True)
    return hashes[once], text[once].astype(np.int32)


def stems(words: Words) -> np.ndarray:
    return words.hashes(words.starts, np.minimum(words.starts + STEM, words.ends)) ^ np.uint64(1)


def pooled_inputs(x: np.ndarray, first: np.ndarray, filters: list[np.ndarray]):
    """Max over each text of every filter's response, at least 0, and the word where it is reached."""
    top, place = [], []
    filled = np.diff(first) > 0
    end = np.repeat(first[1:], np.diff(first))
    for kernel in filters:
        width = kernel.shape[0]
        response = x @ kernel[0]
        for k in range(1, width):
            inside = np.flatnonzero(np.arange(len(x) - k) + k < end[:len(x) - k]) if len(x) > k else np.zeros(0, np.int64)
            response[inside] += x[inside + k] @ kernel[k]
        best, at = np.zeros((len(first) - 1, kernel.shape[2])), np.full((len(first) - 1, kernel.shape[2]), -1)
        if len(x):
            best[filled] = np.maximum.reduceat(response, first[:-1][filled], axis=0)
            reached = response == np.repeat(best, np.diff(first), axis=0)
            word, f = np.nonzero(reached)
            at[np.searchsorted(first, word, side="right") - 1, f] = word
        top.append(np.maximum(best, 0))
        place.append(np.where(best > 0, at, -1))
    return np.concatenate(top, axis=1), place


def fit_filters(x: np.ndarray, first: np.ndarray, toxic: np.ndarray, steps: int = 150):
    """Filters and output weights by gradient descent on the logistic loss, one batch of texts after the other."""
    rng = np.random.default_rng(3)
    own_group = np.arange(x.shape[1])[:, None] % GROUPS == np.arange(FILTERS) % GROUPS
    filters = [rng.normal(0, 0.05, (w, x.shape[1], FILTERS)) + 0.4 * own_group for w in WIDTHS]
    out, bias = np.full(len(WIDTHS) * FILTERS, 0.3), -3.0
    speed, size = 0.05, [np.zeros_like(p) for p in (*filters, out)] + [0.0]
    cuts = np.linspace(0, len(toxic), max(round(len(toxic) / BATCH), 1) + 1).astype(int)
    batches = [(x[first[a]:first[b]], first[a:b + 1] - first[a], toxic[a:b]) for a, b in zip(cuts, cuts[1:])]
    for step in range(steps):
        x, first, toxic = batches[step % len(batches)]
        top, place = pooled_inputs(x, first, filters)
        score = 1 / (1 + np.exp(-np.clip(top @ out + bias, -30, 30)))
        error = (score - toxic) / max(len(toxic), 1)
        slopes = []
        for i, kernel in enumerate(filters):
            slope = np.zeros_like(kernel)
            text, f = np.nonzero(place[i] >= 0)
            word, pull = place[i][text, f], error[text] * out[i * FILTERS + f]
            for k in range(kernel.shape[0]):
                inside = word + k < first[1:][text]
                for own in range(FILTERS):
                    mine = inside & (f == own)
                    slope[k, :, own] = pull[mine] @ x[word[mine] + k]
            slopes.append(slope)
        slopes += [top.T @ error + 1e-4 * out, error.sum()]
        params = [*filters, out, bias]
        for i, slope in enumerate(slopes):
            size[i] = 0.9 * size[i] + 0.1 * slope**2
            params[i] = params[i] - speed * slope / (np.sqrt(size[i]) + 1e-6)
        *filters, out, bias = params
    return filters, out, bias


def byte_profile(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each byte occurs in each text."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return np.bincount(text * 256 + data, minlength=256 * (len(offsets) - 1)).reshape(-1, 256)


def compact(x: np.ndarray, first: np.ndarray, reach: int = max(WIDTHS) - 1) -> tuple[np.ndarray, np.ndarray]:
    """The same texts without words that no filter can respond to."""
    near = x.any(axis=1)
    for k in range(1, reach + 1):
        near[:-k] |= x[k:].any(axis=1)
        near[k:] |= x[:-k].any(axis=1)
    kept = np.append(0, np.cumsum(near))
    return x[near], kept[first]


@dataclass
class Classifier:
    words: Embeddings
    stems: Embeddings
    filters: list[np.ndarray]
    out: np.ndarray
    bias: float
    profiles: np.ndarray
    shift: np.ndarray

    def inputs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        x = np.concatenate([self.words.look_up(words.hashes()), self.stems.look_up(stems(words))], axis=1)
        return compact(x, words.first)

    def raw(self, words: Words) -> np.ndarray:
        return pooled_inputs(*self.inputs(words), self.filters)[0] @ self.out + self.bias

    def language(self, words: Words) -> np.ndarray:
        return (byte_profile(words.data, words.offsets) @ self.profiles.T).argmax(axis=1)

    def score(self, texts: pa.Array) -> np.ndarray:
        words = find_words(texts, ALPHANUMERIC)
        return 1 / (1 + np.exp(-np.clip(self.raw(words) + self.shift[self.language(words)], -30, 30)))


def best_cut(raw: np.ndarray, seen: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap whose upper side is nearest to the toxic texts (largest F1), of counts by score."""
    order = np.argsort(-raw)
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(seen[order]) + toxic.sum())
    k = int(f1.argmax())
    return float((raw[order][k] + raw[order][min(k + 1, len(raw) - 1)]) / 2)


def hash_counts(texts: DataFrame) -> DataFrame:
    """(kind, lang, hash, seen0, toxic0, seen1, toxic1): texts and toxic texts of each half with a word (kind 0) or stem (1).

    Kind 2 counts bytes by language, all in seen0.
    """
    def count(carried, texts):
        half, toxic, lang = carried[0].to_numpy(), carried[1].to_numpy(), carried[2].dictionary_encode()
        words = find_words(texts, ALPHANUMERIC)
        found = []
        for kind, hashes in enumerate((words.hashes(), stems(words))):
            once, text = once_per_text(hashes, words.text_of_word())
            keys, where = np.unique(once, return_inverse=True)
            found.append((np.full(len(keys), kind), np.full(len(keys), -1), keys.view(np.int64),
                          *[np.bincount(where, (half[text] == h) * w[text], len(keys)) for h in (0, 1) for w in (np.ones(len(half)), toxic)]))
        profile, own = byte_profile(words.data, words.offsets), lang.indices.to_numpy()
        for i in range(len(lang.dictionary)):
            none = np.zeros(256)
            found.append((np.full(256, 2), np.full(256, i), np.arange(256), profile[own == i].sum(axis=0), none, none, none))
        kind, name, keys, *counts = [np.concatenate(column) for column in zip(*found)]
        names = lang.dictionary.take(pa.array(name, mask=name < 0))
        return [kind, names, keys, *[c.astype(np.int64) for c in counts]]

    counts = ["seen0", "toxic0", "seen1", "toxic1"]
    found = map_texts(texts, count, "kind int, lang string, hash long, " + ", ".join(f"{c} long" for c in counts), ("half", "toxic", "lang"))
    return found.groupBy("kind", "lang", "hash").agg(*[F.sum(c).alias(c) for c in counts])


def telling(counts: DataFrame, shares: list[float]) -> DataFrame:
    """The counts of bytes, and of the hashes that tell toxic texts in a half or in all texts, one for each slot."""
    sides = (("seen0", "toxic0"), ("seen1", "toxic1"), ("seen0 + seen1", "toxic0 + toxic1"))
    odds = F.greatest(*[F.when(F.expr(toxic) >= 3, log_odds(F.expr(seen), F.expr(toxic), share, F.log)).otherwise(0.0)
                        for (seen, toxic), share in zip(sides, shares)])
    return (counts.withColumn("odds", odds).where("kind = 2 or odds > 0.8")
            .groupBy("kind", "lang", F.col("hash").bitwiseAND(SLOTS - 1))
            .agg(F.max(F.struct("odds", "hash", "seen0", "toxic0", "seen1", "toxic1")).alias("best"))
            .select("kind", "lang", "best.*"))


def unpacked(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The inputs of all texts in a row, and the first word of each."""
    inputs = rows["inputs"].to_pylist()
    size = np.array([len(i) for i in inputs], np.int64) // (16 * GROUPS)
    return np.frombuffer(b"".join(inputs)).reshape(-1, 2 * GROUPS), np.append(0, np.cumsum(size))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filters of one part of the texts, and its size."""
    if found := [b for b in batches if len(b)]:
        rows = pa.Table.from_batches(found).sort_by("key").combine_chunks()
        fitted = fit_filters(*unpacked(rows), rows["toxic"].to_numpy().astype(float))
        yield pa.RecordBatch.from_pydict({"key": rows["key"].slice(0, 1).combine_chunks(), "size": [len(rows)],
                                          "fitted": [pickle.dumps(fitted)]})


class Lessons(NamedTuple):
    """Texts (doc_id, text, lang) and labels (doc_id, toxic) apart, so that whole texts are moved only once."""

    texts: DataFrame
    labels: DataFrame


def with_key(texts: DataFrame) -> DataFrame:
    """The rows with a text, its digest as ``key`` and the ``half`` of all texts that it belongs to."""
    return (texts.where("text is not null").withColumn("key", F.unhex(F.sha2("text", 256)))
            .withColumn("half", F.pmod(F.xxhash64("key"), F.lit(2)).cast("int")))


def train(texts: DataFrame, labelled: DataFrame, least: int = 30) -> Classifier | None:
    """The classifier of the texts (key, half, text) that are ``labelled`` (key, half, doc_id, lang, toxic).

    Each text is taken once.  None if all have the same label.

    Filters are fitted on half of the texts with embeddings of the other half, so
    that chance words earn no trust.  A language with fewer than ``least`` toxic
    texts takes the common threshold.
    """
    spark = texts.sparkSession
    checkpoint_root(spark)
    labels = (labelled.where("toxic is not null").groupBy("key", "half").agg(F.max(F.struct("doc_id", "toxic", "lang")).alias("last"))
              .select("key", "half", F.col("last.toxic").cast("int").alias("toxic"), F.coalesce("last.lang", F.lit("")).alias("lang")).checkpoint())
    sizes = {r.half: (r.seen, r.toxic) for r in labels.groupBy("half").agg(F.count("*").alias("seen"), F.sum("toxic").alias("toxic")).collect()}
    halves = [sizes.get(h, (0, 0)) for h in (0, 1)]
    total, bad = (sum(column) for column in zip(*halves))
    if bad in (0, total):
        return None
    shares = [max(t / max(n, 1), 1e-6) for n, t in (*halves, (total, bad))]
    counts = telling(hash_counts(texts.groupBy("key").agg(F.first("text").alias("text")).join(labels, "key")), shares).toArrow()
    kinds, column = counts["kind"].to_numpy(), {c: counts[c].to_numpy() for c in ("hash", "seen0", "toxic0", "seen1", "toxic1")}

    def known(kind: int, *parts: int) -> Embeddings:
        own = kinds == kind
        seen, toxic = (sum(column[f"{c}{h}"][own] for h in parts) for c in ("seen", "toxic"))
        return embeddings(column["hash"][own].view(np.uint64), seen, toxic, shares[parts[0] if len(parts) == 1 else 2])

    other_half = spark.sparkContext.broadcast([[known(kind, 1 - h) for kind in (0, 1)] for h in (0, 1)])

    def inputs(carried, texts):
        words = find_words(texts, ALPHANUMERIC)
        half = np.repeat(carried[1].to_numpy(), words.per_text)
        x = np.zeros((len(half), 2 * GROUPS))
        for h in (0, 1):
            x[half == h] = np.concatenate([e.look_up(k[half == h]) for e, k in zip(other_half.value[h], (words.hashes(), stems(words)))], axis=1)
        x, first = compact(x, words.first)
        return [carried[0], pa.array([x[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())]

    small = (map_texts(texts, inputs, "key binary, inputs binary", ("key", "half")).groupBy("key").agg(F.first("inputs").alias("inputs"))
             .join(labels, "key").checkpoint())
    parts = small.repartition(max(round(total / FIT_TEXTS), 1), "key").mapInArrow(_fit, "key binary, size long, fitted binary").toArrow().sort_by("key")
    weight = parts["size"].to_numpy() / total
    fits = [pickle.loads(f) for f in parts["fitted"].to_pylist()]
    filters = [sum(w * f[0][i] for w, f in zip(weight, fits)) for i in range(len(WIDTHS))]
    out, bias = (sum(w * f[i] for w, f in zip(weight, fits)) for i in (1, 2))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = pooled_inputs(*unpacked(batch), filters)[0] @ out + bias
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(np.rint(np.clip(raw, -30, 30) * STEPS).astype(np.int32)), batch["toxic"]],
                                             ["lang", "step", "toxic"])

    scored = (small.mapInArrow(scores, "lang string, step int, toxic int").groupBy("lang", "step")
              .agg(F.count("*").alias("seen"), F.sum("toxic").alias("toxic")).toArrow())
    raw, seen, toxic = scored["step"].to_numpy() / STEPS, scored["seen"].to_numpy(), scored["toxic"].to_numpy()
    languages, own_bytes = np.array(scored["lang"].to_pylist()), np.array(counts["lang"].to_pylist(), object)
    names = np.unique(languages)
    profiles = np.ones((len(names), 256))
    for i, name in enumerate(names):
        own = (kinds == 2) & (own_bytes == name)
        profiles[i, column["hash"][own]] += column["seen0"][own]
    levels, level = np.unique(raw, return_inverse=True)
    common = best_cut(levels, np.bincount(level, seen), np.bincount(level, toxic))
    cuts = [best_cut(raw[own], seen[own], toxic[own]) if toxic[own := languages == n].sum() >= least else common for n in names]
    return Classifier(known(0, 0, 1), known(1, 0, 1), filters, out, bias, np.log(profiles / profiles.sum(axis=1, keepdims=True)),
                      np.log(THRESHOLD / (1 - THRESHOLD)) - np.array(cuts))


def score_toxicity(docs: DataFrame, learn_from: DataFrame | Lessons) -> DataFrame:
    """Per row of ``docs``: doc_id, score (0 to 1) and predicted (1 from a score of 0.7).

    Learns from all rows of ``learn_from`` (doc_id, text, lang, toxic) with a
    text and a label; of repeated texts one counts.  NULL counts as an
    empty text.  Without toxic and clean examples every score is 0.
    """
    if isinstance(learn_from, Lessons):
        texts = with_key(learn_from.texts)
        labelled = texts.select("key", "half", "doc_id", "lang").join(learn_from.labels, "doc_id")
    else:
        texts = labelled = with_key(learn_from)
    model = train(texts, labelled)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(carried, texts):
        scores = sent.value.score(texts) if sent.value else np.zeros(len(texts))
        return [carried[0], scores, (scores >= THRESHOLD).astype(np.int32)]

    return map_texts(docs, score, "doc_id long, score double, predicted int")


def learning_rows(docs: DataFrame, labels: DataFrame) -> Lessons:
    """The labelled documents outside the held-out third."""
    return Lessons(docs.select("doc_id", "text", "lang").where(~held_out("doc_id", 3)),
                   labels.where("toxic is not null").select("doc_id", "toxic"))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of each document."""
    docs = read_table(spark, sf_dir, "documents")
    found = score_toxicity(docs, learning_rows(docs, read_table(spark, sf_dir, "labels")))
    return found.select("doc_id", held_out("doc_id", 3).alias("held_out"), "score", "predicted")
