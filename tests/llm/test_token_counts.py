"""Token counts against the library that the vocabulary file is made for.  The texts are made up."""

from __future__ import annotations

import json
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from claimwise.llm.token_counts import VOCABULARY, UnsupportedVocabulary, Vocabulary, count_tokens

PARTS = ["a", "b", "É", "é", "'s", "'S", "'LL", "'", " ", " ", "\n", "\t", "\r", "\x85", "\x1c", "\x00", "Σ", "ΑΣ", "İ", "ß",
         "1", "²", "½", "中文", "😀", "<|endoftext|>", "<|startoftext|>", "<|", "|>", "--", "aaaa", "aaaaa", "　", " ",
         "the", "ing", "​", "क्षि", "ﬁ", "xyxyxy", "haha", "Hello"]


def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    mixed = ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(3000)]
    return mixed + ["", " \n", "a" * 30_001, "ab" * 20_000, "=" * 5001, "one two " * 40_000]


@pytest.fixture(scope="module")
def sizes(texts):
    return [len(e.ids) for e in Tokenizer.from_file(path()).encode_batch(texts, add_special_tokens=False)]


def test_counts_equal_the_library(spark, texts, sizes):
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, None, 1, None), (0, texts[0], 2, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, over_limit string").repartition(4)
    got = count_tokens(docs, Vocabulary.read(path()), limit=30)
    want = [(i, len(t.encode()), n, n > 30) for i, (t, n) in enumerate(zip(texts, sizes))]
    want += [(None, 0, 0, False), want[0]]
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert count_tokens(docs.limit(0), Vocabulary.read(path())).count() == 0


def test_counts_do_not_depend_on_remembered_chunks(texts, sizes, monkeypatch):
    monkeypatch.setattr("claimwise.llm.token_counts.REMEMBERED", 100)
    vocabulary = Vocabulary.read(path())
    got = [n for i in range(0, len(texts), 50) for n in vocabulary.text_sizes(pa.array(texts[i:i + 50]))]
    assert got == sizes


def test_other_kinds_of_vocabulary_are_refused(tmp_path):
    with open(path(), encoding="utf-8") as file:
        spec = json.load(file)
    spec["normalizer"] = None
    other = tmp_path / "other.json"
    other.write_text(json.dumps(spec), encoding="utf-8")
    with pytest.raises(UnsupportedVocabulary):
        Vocabulary.read(str(other))
