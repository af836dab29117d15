"""Ranked lexical search against a word-by-word version on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from claimwise.llm import lexical_search

DOCS = "text string, item_id string, doc_id long, score double, rank string"
ITEMS = "text string, item_id long, doc_id long"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [(doc_id, Counter(terms(text))) for text, _, doc_id, *_ in docs]
    held = [(doc_id, tf) for doc_id, tf in held if tf]
    n_docs, length = len(held), sum(sum(tf.values()) for _, tf in held)
    df = Counter(t for _, tf in held for t in tf)
    texts: dict = {}
    for text, item_id, _ in items:
        texts.setdefault(item_id, set()).add(text)
    out = []
    for item_id, own in texts.items():
        scores = []
        for doc_id, tf in held:
            m = 100 - 25 + 25 * sum(tf.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m))
                        for text in own for t in terms(text) if t in tf)
            if score:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    words = [f"{a}{b}" for a in ("ka", "Lo", "ñu", "7", "zé") for b in ("m", "R9", "st", "")]

    def text(n: int) -> str:
        return "".join(rng.choice(words[:rng.randint(1, 20)]) + rng.choice((" ", ", ", "_", "\n", "\x01")) for _ in range(n))

    docs = [(text(rng.randint(1, 60)), "x", i, 0.5, None) for i in range(150)]
    docs += [(docs[3][0], "x", 400 - i, None, "x") for i in range(30)]
    docs += [(None, None, 500, None, None), ("", "", 501, None, None), ("_ --", "", 502, None, None),
             (docs[5][0], None, None, None, None), (text(5000), None, 503, None, None), docs[8], docs[8]]
    items = [(text(rng.randint(1, 30)), i, 1) for i in range(25)]
    items += [(docs[3][0], 40, 1), (None, 41, 1), ("", 42, 1), ("unheard words", 43, 1), ("kam kam kam lor9", None, 1), items[0], (text(4), 1, 2)]
    return docs, items


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_search_matches_brute_force(spark, corpus, k):
    docs, items = corpus
    got = lexical_search.search(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS), k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, items, k)


def test_small_tiles_columns_and_passes_give_the_same_ranks(spark, corpus, monkeypatch):
    docs, items = corpus
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 700)
    monkeypatch.setattr(lexical_search, "TILE", 90)
    monkeypatch.setattr(lexical_search, "TERMS_PER_COLUMN", 3)
    got = lexical_search.search(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), 5)
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, items, 5)


def test_empty_tables_find_nothing(spark, corpus):
    docs, items = spark.createDataFrame(corpus[0], DOCS), spark.createDataFrame(corpus[1], ITEMS)
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert lexical_search.search(docs, items.where("item_id in (41, 42)")).count() == 0
