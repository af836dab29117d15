"""Runs against a search of every start and period.  The texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from claimwise.llm.periodic_runs import find_runs, runs_of_words, suffix_array, summarize_runs
from claimwise.llm.words import NOT_SPACE, find_words


def brute(words: list[str], least: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    found: dict = {}
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(least, times * q):
                found.setdefault((start, i + q - start), q)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def collapse(words: list[str], runs: list[tuple]) -> str:
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(13)
    out = [None, "", " \n", "one", "a a a a a", "a a a a a a", " b\ta a a a a\na a b ", "A a A a A a A a"]
    for _ in range(500):
        parts = []
        for _ in range(rng.randint(1, 5)):
            word = rng.choices("abé", k=rng.randint(1, 6))
            parts += rng.choice([word * rng.randint(1, 9), rng.choices("abcd", k=rng.randint(1, 12))])
            parts += word[:rng.randint(0, 3)]
        out.append(rng.choice([" ", "\n", " \t "]).join(parts))
    unit = [f"w{i}" for i in range(60)]
    return out + [" ".join(["x", *unit * 9, "y", *unit[5:] * 5]), " ".join(["a"] * 3000), " ".join(["a", "b"] * 1500 + ["b"])]


def test_runs_match_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)] + [(None, texts[5], 1, None)],
                                 "doc_id long, text string, start int, runs string").repartition(3)
    got = {r.doc_id: r for r in find_runs(docs).collect()}
    assert len(got) == len(texts) + 1 and got[None].runs == got[5].runs and len(got[5].runs) == 1
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = brute(words)
        assert [tuple(r) for r in got[i].runs] == want, text
        assert got[i].collapsed == collapse(words, want)


@pytest.mark.parametrize("least, times", [(2, 2), (9, 3), (4, 2)])
def test_other_thresholds(texts, least, times):
    for text in texts[:200]:
        words = find_words(pa.array([text or ""]), NOT_SPACE, fold=False)
        assert [tuple(r) for r in runs_of_words(words, least, times).tolist()] == brute((text or "").split(), least, times)


def test_summary_names_the_strongest_run(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in summarize_runs(docs).collect():
        words = (texts[r.doc_id] or "").split()
        runs = brute(words)
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert r.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(collapse(words, runs).encode()).hexdigest()
    assert summarize_runs(docs.limit(0)).count() == 0


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(5)
    for n in (1, 2, 50, 300):
        symbols = rng.integers(1, 3, n)
        assert suffix_array(symbols).tolist() == sorted(range(n), key=lambda i: symbols[i:].tolist())
