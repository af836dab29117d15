"""Ranked lexical search: the best documents for each of a set of items.

The items' terms form a compact vocabulary.  Each task turns its documents,
tile by tile, into a dense matrix of term impacts and multiplies it by the
matrix of the items' term weights with BLAS.  All entries are whole numbers, and
long items are dealt over several columns so that no sum reaches 2**53; sums of
doubles are then exact, whatever their order.  A task keeps the best documents
of each item, equal scores included in order of doc_id, and one window over
these few rows gives the final ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwise.llm.corpus import read_table, text_blocks
from claimwise.llm.words import ALPHANUMERIC, find_words
from claimwise.sources.workspace import checkpoint_root

#: Text bytes of items that one pass over the documents serves.
ITEM_BYTES = 4_000_000
#: Matrix entries of a tile of documents or of scores (8 bytes each).
TILE = 2_000_000
#: An impact is below a million, and a weight below 44,400 for any 64-bit number
#: of documents, so this many terms sum up to less than 2**53.
TERMS_PER_COLUMN = 200_000


@dataclass
class Items:
    """ids: the items; terms: hashes of their different terms, sorted; counts: terms x columns; first: each item's first column."""

    ids: list
    terms: np.ndarray
    counts: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Items":
        words = find_words(table["text"].combine_chunks(), ALPHANUMERIC)
        used = np.flatnonzero(words.per_text)
        terms, term = np.unique(words.hashes(), return_inverse=True)
        pieces = -(-words.per_text[used] // TERMS_PER_COLUMN)
        first = np.append(0, np.cumsum(pieces))
        place = np.arange(len(term)) - np.repeat(words.first[:-1], words.per_text)
        column = np.repeat(first[:-1], words.per_text[used]) + place // TERMS_PER_COLUMN
        counts = np.zeros((len(terms), first[-1]))
        np.add.at(counts, (term, column), 1)
        ids = table["item_id"].to_pylist()
        return cls([ids[i] for i in used], terms, counts, first[:-1])


def _frequencies(terms: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of terms; then text, term and occurrences for every item term that a text holds."""
    words = find_words(texts, ALPHANUMERIC)
    hashes = words.hashes()
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hit = np.flatnonzero(terms[at] == hashes)
    pairs, tf = np.unique(words.text_of_word()[hit] * len(terms) + at[hit], return_counts=True)
    return words.per_text, pairs // len(terms), pairs % len(terms), tf


def _statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """N, L and the document frequency of each item term, over all documents."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms) + 2, np.int64)
        for _, texts in text_blocks(batches):
            n, _, term, _ = _frequencies(terms, texts)
            found[:-2] += np.bincount(term, minlength=len(terms))
            found[-2:] += np.count_nonzero(n), n.sum()
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["term", "n"])

    total = np.zeros(len(terms) + 2, np.int64)
    counted = docs.select("text").mapInArrow(partial, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total[counted["term"].to_numpy()] = counted["n"].to_numpy()
    return int(total[-2]), int(total[-1]), total[:-2]


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, known: np.ndarray, k: int) -> np.ndarray:
    """Places of each item's ``k`` highest scores; of equal ones, the smallest doc ids, unknown ones last."""
    order = np.lexsort((doc, ~known, -score, item))
    item = item[order]
    start = np.maximum.accumulate(np.where(np.append(True, np.diff(item) != 0)[:len(item)], np.arange(len(item)), 0))
    return order[np.arange(len(item)) - start < k]


def _ranked(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """(item, doc_id, score): at least the ``k`` best documents of every item, by its number."""
    n_docs, n_terms, df = _statistics(docs, items.terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.float64)
    weighted = items.counts * weights[:, None]
    rows = max(1, TILE // max(len(items.terms), len(items.ids)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 3 + [np.zeros(0, bool)]
        least = np.ones(len(items.ids), np.int64)
        for batch, texts in text_blocks(batches):
            ids = batch.column(0)
            known, ids = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            n, text, term, tf = _frequencies(items.terms, texts)
            m = 75 + 25 * n[text] * n_docs // max(n_terms, 1)
            impact = 1_000_000_000 * tf // (1000 * tf + 12 * m)
            for start in range(0, len(texts), rows):
                part = slice(*np.searchsorted(text, (start, start + rows)))
                present, column = np.unique(term[part], return_inverse=True)
                if not len(present):
                    continue
                impacts = np.zeros((min(rows, len(texts) - start), len(present)))
                impacts[text[part] - start, column] = impact[part]
                scores = np.add.reduceat((impacts @ weighted[present]).astype(np.int64), items.first, axis=1)
                row, item = np.nonzero(scores >= least)
                found = [item, scores[row, item], ids[start + row], known[start + row]]
                best = [np.append(a, b) for a, b in zip(best, found)]
                kept = _best(*best, k)
                best = [a[kept] for a in best]
                # Later documents must reach the k-th score, where there is one.
                full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == k)
                last = np.searchsorted(best[0], full, side="right") - 1
                least[full] = best[1][last]
        item, score, doc, known = best
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc, mask=~known), pa.array(score)], ["item", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents (all, if fewer) of each item.

    Terms are runs of letters, digits and characters outside ASCII, with A-Z in
    lower case.  A term weighs more the fewer documents hold it; its part of a
    score grows with its occurrences, ever more slowly, and shrinks with the
    length of the document.  Only scores above 0 count; equal ones are ranked by
    doc_id, a NULL one last.  Texts without terms find nothing and are not
    found.  Items with one item_id count as one item with the terms of all their
    different texts, and repeated documents are ranked each.  Other columns are not
    read.  Items are served in passes of bounded size, each over all documents.
    """
    checkpoint_root(docs.sparkSession)
    # One text for each item, in an order that does not depend on partitions.
    texts = (items.where(F.col("text").isNotNull()).groupBy("item_id")
             .agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text")).checkpoint())
    passes = -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES)
    item_type = items.schema["item_id"].dataType
    results = [docs.sparkSession.createDataFrame([], f"item_id {item_type.simpleString()}, rank int, doc_id long, score long")]
    for i in range(passes):
        own = Items.of(texts.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).toArrow())
        if not own.ids:
            continue
        by_rank = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = (_ranked(docs, own, k).withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= k))
        names = docs.sparkSession.createDataFrame(list(enumerate(own.ids)), f"item long, item_id {item_type.simpleString()}")
        found = ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        results.append(found.checkpoint() if passes > 1 else found)
    return reduce(DataFrame.unionAll, results)


def documents_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
