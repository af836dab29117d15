"""Secrets in documents: known patterns, and a conditional random field for others.

Three patterns find assigned passwords and keys, access key ids and long
hexadecimal strings.  The field learns from these finds what the begin, the
inside and the surroundings of a secret look like: the shape of a token, its
neighbours and what kind of file it stands in.  Viterbi decoding tags every
token of every text, and tagged tokens outside the patterns' finds are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.chains import lanes, viterbi
from claimwise.llm.corpus import map_texts, read_table, text_blocks
from claimwise.llm.fields import fit, scores_of
from claimwise.llm.samples import fetched, sampled
from claimwise.llm.words import NOT_SPACE, Words, find_words

#: Kind, pattern, and fewest characters of the pattern's last group (or of the whole match).
PATTERNS = (
    ("assign", re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I), 6),
    ("access", re.compile(rb"(AKIA[A-Z0-9]+)"), 20),
    ("hex", re.compile(rb"([0-9a-f]{24,})"), 24),
)
KINDS = [kind for kind, _, _ in PATTERNS]
LEARNED = "learned"
OUTSIDE, BEGIN, INSIDE = range(3)
SLOTS = 1 << 16
#: Texts that are searched for training examples at most.
SAMPLE = 20_000


def known_spans(text: bytes) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the patterns' finds in bytes, by start, then in the order of PATTERNS."""
    found = [(m.start(), m.end(), kind) for kind, pattern, least in PATTERNS for m in pattern.finditer(text)
             if m.end(1) - m.start(1) >= least]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def features(words: Words) -> np.ndarray:
    """Rows of the weight table: the token's shape, its first letters, the neighbours' shapes and the kind of file."""
    def count(inside: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(inside))
        return sums[words.ends] - sums[words.starts]

    data, size = words.data, words.ends - words.starts
    digits, capitals = count((data >= 48) & (data <= 57)), count((data >= 65) & (data <= 90))
    small, sets = count((data >= 97) & (data <= 122)), count((data == 61) | (data == 58))
    shape = np.minimum(np.log2(size + 1).astype(np.int64), 7)
    for part in (np.minimum(4 * digits // size, 3), np.minimum(3 * capitals // size, 2), small > 0, sets > 0,
                 digits + capitals + small + sets < size):
        shape = shape * 4 + part
    n = len(size)
    before, after = np.full(n, -1), np.full(n, -1)
    before[1:], after[:-1] = shape[:-1], shape[1:]
    filled = np.diff(words.first) > 0
    before[words.first[:-1][filled]] = after[words.first[1:][filled] - 1] = -1
    # Files differ in how much of them is digits and assignments.
    sums = np.append(0, np.cumsum((digits > 0) | (sets > 0)))
    share = (sums[words.first[1:]] - sums[words.first[:-1]]) * 8 // np.maximum(words.per_text, 1)
    file = np.repeat(share, words.per_text)
    start = words.hashes(words.starts, np.minimum(words.starts + 5, words.ends)).astype(np.int64)
    return np.stack([(k * 7919 + x * 31) % SLOTS for k, x in enumerate(
        (shape, start, before + shape * 65537, after + shape * 65537, file + shape * 65537))], axis=1).astype(np.int32)


def tags(words: Words, texts: list[bytes]) -> np.ndarray:
    out = np.zeros(len(words.starts), np.int64)
    for i, text in enumerate(texts):
        for start, end, _ in known_spans(text):
            a = np.searchsorted(words.ends, words.offsets[i] + start, side="right")
            b = np.searchsorted(words.starts, words.offsets[i] + end)
            out[a:b] = INSIDE
            out[a] = BEGIN
    return out


def train(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(texts, NOT_SPACE, fold=False)
    rng = np.random.default_rng(7)
    cut = lanes(words.first)

    def shuffled() -> np.ndarray:
        order = rng.permutation(len(cut.start))
        size = cut.length[order]
        return np.repeat(cut.start[order] - np.cumsum(size) + size, size) + np.arange(size.sum())

    return fit(features(words), tags(words, texts.cast(pa.binary()).to_pylist()), (shuffled() for _ in range(4)), SLOTS, 3)


def examples(docs: DataFrame, sample: int) -> pa.Array:
    """Texts with finds, and every twentieth of the others, from about ``sample`` rows."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            yield batch.filter(pa.array([bool(known_spans(t)) or k % 20 == 0
                                         for k, t in enumerate(texts.cast(pa.binary()).to_pylist())]))

    kept = sampled(docs.where("text is not null").select("doc_id", "text"), sample).mapInArrow(rows, "doc_id long, text string")
    return pa.array(fetched(kept)["text"].to_pylist(), pa.string())


def find_secrets(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Per row of ``docs``: doc_id and spans, an array of (start, end, kind) in characters.

    Ends are exclusive.  Spans come by start, then in the order assign, access,
    hex, learned.  NULL and empty texts have none.  The field learns from about
    ``sample`` texts.
    """
    sent = docs.sparkSession.sparkContext.broadcast(train(examples(docs, sample)))

    def rows(carried, texts):
        table, transition = sent.value
        words = find_words(texts, NOT_SPACE, fold=False)
        tag = viterbi(scores_of(features(words), table), np.log(transition), np.zeros(3), lanes(words.first))
        tagged = np.flatnonzero(tag != OUTSIDE)
        cuts = np.searchsorted(tagged, words.first)
        character = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
        out = []
        for i, text in enumerate(texts.cast(pa.binary()).to_pylist()):
            at, spans = words.offsets[i], known_spans(text)
            more: list[list[int]] = []
            for w in tagged[cuts[i]:cuts[i + 1]]:
                start, end = int(words.starts[w] - at), int(words.ends[w] - at)
                if any(a < end and start < b for a, b, _ in spans):
                    continue
                if more and tag[w] == INSIDE and tag[w - 1] != OUTSIDE and more[-1][2] == w - 1:
                    more[-1][1:] = end, w
                else:
                    more.append([start, end, w])
            every = sorted([*spans, *((a, b, LEARNED) for a, b, _ in more)], key=lambda s: (s[0], [*KINDS, LEARNED].index(s[2])))
            out.append([{"start": int(character[at + a] - character[at]), "end": int(character[at + b] - character[at]),
                         "kind": kind} for a, b, kind in every])
        return [carried[0], out]

    return map_texts(docs, rows, "doc_id long, spans array<struct<start: long, end: long, kind: string>>")


def documents_with_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets in each document: counts and places."""
    found = find_secrets(read_table(spark, sf_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[number(kind).alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != LEARNED)), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
