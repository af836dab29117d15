"""Finding benchmark passages in documents with suffix arrays.

The documents are read in shards of bounded size.  A shard's suffix array
orders its word positions by the words that follow; positions whose first two
words never stand together in the benchmark cannot match and are left out.
Every suffix of the benchmark is looked up by binary search, which gives its
longest verbatim matches and their places.  The benchmark travels to the
shards in blocks of bounded size.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.corpus import map_texts, read_table
from claimwise.llm.words import ALPHANUMERIC, distinct, find_words

WINDOW = 13
#: Benchmark characters that are sent to the executors at once.
BLOCK_CHARACTERS = 50_000_000


def benchmark_suffixes(texts: list[str], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes that begin a window: their words' hashes, lengths and items.

    An item with fewer words than a window is one window.
    """
    words = find_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    hashes, counts = np.concatenate([words.hashes(), np.zeros(window, np.uint64)]), words.per_text
    item, at = words.text_of_word(), np.arange(len(words.starts))
    left = words.first[1:][item] - at
    begins = (left >= window) | (at == words.first[:-1][item])
    at, item = at[begins], item[begins]
    lengths = np.minimum(counts[item], window)
    return hashes[at[:, None] + np.arange(window)], lengths, item


def search(order: np.ndarray, hashes: np.ndarray, queries: np.ndarray, lengths: np.ndarray, after: bool) -> np.ndarray:
    """For each query, how many suffixes in ``order`` come before it (or begin with it, if ``after``)."""
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(order))
    beyond = np.arange(queries.shape[1]) >= lengths[:, None]
    rows = np.arange(len(queries))
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(order) - 1)
        found = hashes[order[middle][:, None] + np.arange(queries.shape[1])]
        differs = (found != queries) & ~beyond
        place = differs.argmax(axis=1)
        smaller = np.where(differs.any(axis=1), found[rows, place] < queries[rows, place], after)
        low, high = np.where(open_ & smaller, middle + 1, low), np.where(open_ & ~smaller, middle, high)
    return low


def matches(texts: pa.Array, suffixes: tuple[np.ndarray, np.ndarray, np.ndarray]):
    """The shard's words, and (first word, length, item) of every place where a window stands."""
    queries, lengths, items = suffixes
    words = find_words(texts, ALPHANUMERIC)
    n, width = len(words.starts), queries.shape[1]
    own = words.hashes()
    text_end = np.repeat(words.first[1:], words.per_text)
    single = distinct(queries[lengths == 1, 0])
    pairs = distinct(queries[lengths > 1, 0] * np.uint64(3) + queries[lengths > 1, 1])
    following = np.append(own[1:], np.uint64(0))
    start = np.flatnonzero(np.isin(own * np.uint64(3) + following, pairs) | np.isin(own, single))
    padded = np.concatenate([own, np.zeros(width, np.uint64)])
    order = start[np.lexsort([padded[start + k] for k in range(width - 1, -1, -1)])]
    if not len(order) or not len(queries):
        return words, np.zeros((0, 3), np.int64)
    first, last = (search(order, padded, queries, lengths, after) for after in (False, True))
    times = last - first
    query = np.repeat(np.arange(len(queries)), times)
    within = np.arange(len(query)) - np.repeat(np.cumsum(times) - times, times)
    place = order[first[query] + within]
    whole = place + lengths[query] <= text_end[place] if n else np.zeros(0, bool)
    return words, np.stack([place, lengths[query], items[query]], axis=1)[whole]


def overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, hits (places of words inside a window), items.

    Words are runs of digits, letters and characters outside ASCII, with A-Z in
    lower case.  A window is ``window`` consecutive words of an item, or the
    whole item if it has fewer.  NULL and empty texts have no words; items
    without words match nothing.  Repeated item ids count as one item.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARACTERS
    found = []
    for k in range(blocks):
        rows = (benchmark.where("text is not null").where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k)
                .select(F.col("item_id").cast("string"), "text").collect())
        names = np.array([r[0] or "" for r in rows], object)
        sent = docs.sparkSession.sparkContext.broadcast(benchmark_suffixes([r[1] for r in rows], window))

        def look_up(carried, texts, sent=sent, names=names):
            words, places = matches(texts, sent.value)
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, places[:, 0], 1)
            np.add.at(change, places[:, 0] + places[:, 1], -1)
            hit = np.flatnonzero(np.cumsum(change)[:-1] > 0)
            cuts = np.searchsorted(hit, words.first)
            text = np.searchsorted(words.first, places[:, 0], side="right") - 1
            items: list[list[str]] = [[] for _ in range(len(texts))]
            for t, i in np.unique(np.stack([text, places[:, 2]], axis=1), axis=0):
                items[t].append(names[i])
            own = hit - np.repeat(words.first[:-1], np.diff(cuts))
            return [carried[0], words.per_text,
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(own, pa.int32())),
                    [sorted(set(x)) for x in items], carried[1]]

        keyed = docs.withColumn("__key", F.xxhash64("text"))
        found.append(map_texts(keyed, look_up, "doc_id long, n_words long, hits array<int>, items array<string>, key long",
                               ("doc_id", "__key")))
    if len(found) == 1:
        return found[0].drop("key")
    # Only rows with matches in a block have anything to bring together.
    merged = (reduce(DataFrame.unionByName, [f.where("size(items) > 0") for f in found]).groupBy("doc_id", "key")
              .agg(F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    return (found[0].select("doc_id", "key", "n_words").alias("a")
            .join(merged.alias("b"), F.expr("a.doc_id <=> b.doc_id and a.key = b.key"), "left")
            .select("a.doc_id", "a.n_words", F.expr("coalesce(b.hits, array())").alias("hits"),
                    F.expr("coalesce(b.items, array())").alias("items")))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: float = 0.05) -> DataFrame:
    """``overlaps`` as counts, and whether at least ``share`` of a document's words are inside a window."""
    return (overlaps(docs, benchmark, window)
            .withColumn("n_hit", F.size("hits").cast("long")).withColumn("n_items", F.size("items").cast("long"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * F.lit(1 / share) >= F.col("n_words"))))


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: float = 0.05) -> DataFrame:
    """``docs`` without contaminated documents; repeated rows share one decision."""
    bad = contamination(docs, benchmark, window, share).where("contaminated").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
