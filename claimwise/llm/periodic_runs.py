"""Runs: stretches of a text in which the same words repeat over and over.

A run that starts at word s with period q shows as a maximal pair: the texts
from s and from s + q agree for all but q words of the run, differ after it, and
have different words on their left.  Every place where two suffixes of a text
part is an interval of the tree over the common prefixes of its suffix array.
The tree is walked from the longest common prefixes down.  Each interval holds
its places in order, with the classes of the words on their left, and joining
two intervals compares only neighbours: between the starts of a run and of its
second round lies no other place of the interval.  Neighbours of different left
words whose distance fits the common prefix are exactly the runs.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwise.llm.corpus import map_texts
from claimwise.llm.words import NOT_SPACE, Words, find_words

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Places in the order of the symbols that follow them, by prefix doubling.

    Places drop out of the sorting as soon as no other one has the same start.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    keys, slots = symbols[order], np.arange(n)
    rank, width = np.zeros(n + 1, np.int64), 0
    while True:
        new = np.append(True, keys[1:] != keys[:-1])
        group = np.flatnonzero(new)
        rank[order[slots]] = np.repeat(slots[group], np.diff(np.append(group, len(slots)))) + 1
        slots = slots[~(new & np.append(new[1:], True))]
        if not len(slots):
            return order
        width = 2 * width or 1
        places = order[slots]
        keys = rank[places] * (n + 1) + rank[np.minimum(places + width, n)]
        by_key = np.argsort(keys, kind="stable")
        order[slots], keys = places[by_key], keys[by_key]


def _common(symbols: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from ``a`` and from ``b`` on are the same; ``symbols`` ends with one that is unique."""
    length, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(open_):
        step = np.arange(min(1 << 16, max(8, (1 << 18) // len(open_))))
        at = length[open_, None] + step
        last = len(symbols) - 1
        same = symbols[np.minimum(a[open_, None] + at, last)] == symbols[np.minimum(b[open_, None] + at, last)]
        whole = same.all(axis=1)
        length[open_] += np.where(whole, len(step), same.argmin(axis=1))
        open_ = open_[whole]
    return length


def common_prefixes(symbols: np.ndarray, order: np.ndarray, left: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of ``order`` that share ``least`` symbols or more with the slot before, and how many they share.

    Only places whose left symbol differs from the neighbour's are compared.
    Any other shares one symbol less than the place before it in the text.
    """
    slots = np.arange(1, len(order))
    for k in range(least):
        a, b = order[slots - 1] + k, order[slots] + k
        slots = slots[(np.maximum(a, b) < len(symbols) - 1) & (symbols[np.minimum(a, len(symbols) - 1)]
                                                              == symbols[np.minimum(b, len(symbols) - 1)])]
    slots = slots[np.argsort(order[slots])]
    a, b = order[slots - 1], order[slots]
    compared = np.flatnonzero(left[a] != left[b])
    shared = np.zeros(len(slots), np.int64)
    shared[compared] = _common(symbols, a[compared], b[compared])
    source = np.maximum.accumulate(np.where(left[a] != left[b], np.arange(len(slots)), 0))
    shared = shared[source] - (b - b[source])
    by_slot = np.argsort(slots)
    return slots[by_slot], shared[by_slot]


def _maximal_pairs(places: list[int], shared: np.ndarray, left: list[int], times: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of the repetitions under one interval, whose neighbours share ``shared`` symbols."""
    members = [[p] for p in places]
    start, end = list(range(len(places))), list(range(len(places)))
    left_of, found = dict(zip(places, left)), []
    for k in np.argsort(-shared, kind="stable").tolist():
        common, first, last = int(shared[k]), start[k], end[k + 1]
        small, large = sorted((members[first], members[k + 1]), key=len)
        for p in small:
            at = bisect_left(large, p)
            for other in large[max(at - 1, 0):at + 1]:
                if abs(p - other) * (times - 1) <= common and left_of[p] != left_of[other]:
                    found.append((min(p, other), common + abs(p - other), abs(p - other)))
        if len(small) < 8:
            for p in small:
                insort(large, p)
        else:
            large.extend(small)
            large.sort()
        members[k + 1], members[first] = [], large
        start[last], end[first] = first, last
    return found


def runs_of_words(words: Words, least: int, times: int) -> np.ndarray:
    """(first word, length, period) of all runs in a block of texts, by first word and period."""
    n = len(words.starts)
    if not n:
        return np.zeros((0, 3), np.int64)
    codes = np.unique(words.hashes(), return_inverse=True)[1] + 1
    text = words.text_of_word()
    symbols = np.append(text * (n + 1) + codes, -1)
    left = np.append(0, codes[:-1])
    begins = words.first[:-1][words.per_text > 0]
    left[begins] = -begins - 1
    order = suffix_array(symbols[:-1])
    # The fewest words that the first two rounds of a run share.
    fewest = min(max((times - 1) * q, least - q) for q in range(1, least + 1))
    slots, shared = common_prefixes(symbols, order, left, fewest)
    if not len(slots):
        return np.zeros((0, 3), np.int64)

    # Intervals of the tree's top level, without those in which all left words
    # are the same or no two places are near enough.
    top = np.flatnonzero(np.append(True, np.diff(slots) != 1))
    size = np.diff(np.append(top, len(slots))) + 1
    interval = np.repeat(np.arange(len(top)), size)
    slot = np.repeat(slots[top] - 1, size) + np.arange(len(interval)) - np.repeat(np.cumsum(size) - size, size)
    places = order[slot]
    mixed_left = np.logical_or.reduceat(left[order[slots]] != left[order[slots - 1]], top)
    sorted_places = places[np.lexsort((places, interval))]
    gap = np.where(np.diff(interval) == 0, np.diff(sorted_places), n)
    nearest = np.minimum.reduceat(np.append(gap, n), np.cumsum(size) - size)
    promising = mixed_left & (nearest * (times - 1) <= np.maximum.reduceat(shared, top))

    found: dict[tuple[int, int], int] = {}
    for i in np.flatnonzero(promising).tolist():
        own = order[slots[top[i]] - 1:slots[top[i]] - 1 + size[i]]
        for first, length, period in _maximal_pairs(own.tolist(), shared[top[i]:top[i] + size[i] - 1], left[own].tolist(), times):
            # A run also shows with multiples of its period.
            if length >= least:
                found[first, length] = min(period, found.get((first, length), period))
    rows = sorted((first, period, length) for (first, length), period in found.items())
    return np.array([(first, length, period) for first, period, length in rows], np.int64).reshape(-1, 3)


def _collapsed(words: Words, runs: np.ndarray) -> pa.Array:
    """The texts without the words that only repeat a run's first round, with one space between words."""
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    change = np.zeros(len(words.data) + 1, np.int8)
    change[words.starts[kept]] += 1
    change[words.ends[kept]] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    text = words.text_of_word()[kept]
    spaces = words.ends[kept][np.flatnonzero(np.diff(text) == 0)]
    data = words.data.copy()
    data[spaces], inside[spaces] = 32, True
    offsets = np.append(0, np.cumsum(inside))[words.offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside]))


def find_runs(docs: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """doc_id, runs and collapsed of each row.

    Words are separated by white space and compared as they are.  A run is a
    stretch with smallest period q (words q apart are the same) of at least
    ``least`` words and ``times`` periods that cannot be extended on either
    side.  ``runs`` lists start (word number from 0), length and period, by start
    and period.  ``collapsed`` is the text with only the first q words of each
    run and one space between words.  Both are empty for NULL and texts without
    words.  Repeated rows are answered each; other columns are not read.
    """
    def per_text(carried: list[pa.Array], texts: pa.Array) -> list:
        words = find_words(texts, NOT_SPACE, fold=False)
        runs = runs_of_words(words, least, times)
        offsets = np.searchsorted(runs[:, 0], words.first)
        starts = runs[:, 0] - np.repeat(words.first[:-1], np.diff(offsets))
        fields = pa.StructArray.from_arrays([pa.array(a) for a in (starts, runs[:, 1], runs[:, 2])], ["start", "length", "period"])
        return [*carried, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields), _collapsed(words, runs)]

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, per_text, f"doc_id {doc_id}, runs {RUNS}, collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run with the most rounds; of equal ones the first, then that of the smallest period."""
    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.reduce(runs, F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"), better)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """For each document the number of its runs, the strongest one, and digests of all runs and of the collapsed text."""
    best = F.col("best")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (find_runs(docs).withColumn("best", strongest_run(F.col("runs")))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"),
                    best["length"].alias("length"), best["period"].alias("period"),
                    F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256)
                    .alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
