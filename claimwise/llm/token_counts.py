"""Token counts of whole texts under a byte-pair vocabulary with word ends.

The merges of many words run side by side.  The symbols of all different words
of a block lie in one numpy array; every round finds each word's pair of lowest
rank and merges it in all words at once.  When no word has a pair left, its
remaining symbols are its tokens.  A text's count is the sum over its words.
"""

from __future__ import annotations

import json
import os
import unicodedata
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from claimwise.llm.corpus import map_texts, read_table
from claimwise.llm.words import NOT_SPACE, find_words, text_bytes

VOCABULARY = "word_bpe_49k.json"
#: Chunks whose counts a task keeps; further ones are counted again in every block.
REMEMBERED = 2_000_000
_NONE = np.int32(2**31 - 1)


class UnsupportedVocabulary(ValueError):
    """The vocabulary file describes another kind of tokenizer."""


def byte_symbols() -> list[str]:
    """The letter that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the others take the letters
    from code point 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@dataclass
class Vocabulary:
    """Merges as arrays: ``pairs`` (left symbol * 2**32 + right one, sorted), their ``ranks`` and ``results``.

    ``inner`` and ``last`` give the first symbol of each byte inside and at the
    end of a word.  ``single[rank]`` marks merges whose result may take part in
    an earlier merge; those are applied one place at a time.
    """

    pattern: str
    special: str
    inner: np.ndarray
    last: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    single: np.ndarray
    known: tuple[np.ndarray, np.ndarray] = field(
        default_factory=lambda: (np.array([2**64 - 1], np.uint64), np.zeros(1, np.int64)))

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a vocabulary file (JSON) with lower-case words, word ends and byte-level symbols."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, steps = spec["model"], spec["pre_tokenizer"].get("pretokenizers", [])
        kinds = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        if (model["type"] != "BPE" or not model["end_of_word_suffix"] or model["ignore_merges"]
                or kinds != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]):
            raise UnsupportedVocabulary(path)
        ids, end = model["vocab"], model["end_of_word_suffix"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        left, right = (np.array([ids[m[i]] for m in merges], np.int64) for i in (0, 1))
        result = np.array([ids[a + b] for a, b in merges], np.int32)
        rank = np.arange(len(merges), dtype=np.int32)
        earliest = np.full(len(ids), _NONE, np.int32)
        np.minimum.at(earliest, left, rank)
        np.minimum.at(earliest, right, rank)
        order = np.argsort(left << 32 | right)
        letters = byte_symbols()
        special = [t["content"] for t in spec["added_tokens"]]
        return cls(steps[0]["pattern"]["Regex"], "|".join(map(regex.escape, special)),
                   np.array([ids[c] for c in letters], np.int32), np.array([ids[c + end] for c in letters], np.int32),
                   (left << 32 | right)[order], rank[order], result[order], earliest[result] < rank)

    def merged_sizes(self, words: pa.Array) -> np.ndarray:
        """The number of tokens of each word; words are not empty and without NULLs."""
        data, offsets = text_bytes(words)
        symbols = self.inner[data]
        symbols[offsets[1:] - 1] = self.last[data[offsets[1:] - 1]]
        word = np.repeat(np.arange(len(words)), np.diff(offsets))
        sizes = np.zeros(len(words), np.int64)
        while len(symbols):
            keys = symbols[:-1].astype(np.int64) << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            rank = np.full(len(symbols), _NONE, np.int32)
            rank[:-1] = np.where((self.pairs[at] == keys) & (word[:-1] == word[1:]), self.ranks[at], _NONE)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == _NONE
            sizes[word[starts[done]]] = lengths[done]

            chosen = np.flatnonzero((rank == np.repeat(lowest, lengths)) & (rank != _NONE))
            # Of places that overlap, as in "aaa", every second one is merged.
            streak = np.append(True, (np.diff(chosen) != 1) | (np.diff(word[chosen]) != 0))[:len(chosen)]
            place = np.arange(len(chosen))
            even = (place - np.maximum.accumulate(np.where(streak, place, 0))) % 2 == 0
            first = np.append(True, np.diff(word[chosen]) != 0)[:len(chosen)]
            chosen = chosen[np.where(self.single[rank[chosen]], first, even)]
            symbols[chosen] = self.results[at[chosen]]
            keep = ~np.repeat(done, lengths)
            keep[chosen + 1] = False
            symbols, word = symbols[keep], word[keep]
        return sizes

    def chunk_sizes(self, chunks: list[str]) -> np.ndarray:
        """The number of tokens of each chunk, a text without white space."""
        text = "\n".join(chunks) + "\n"
        if self.special and "<" in text:
            # A special token in the text is one token and separates its neighbours.
            text = regex.sub(self.special, "\r\t\r", text)
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        found = pa.array(regex.findall(f"{self.pattern}|[\n\t]", text.lower()), pa.large_string()).dictionary_encode()
        words, index = found.dictionary, found.indices.to_numpy()
        ends, special = (pc.index(words, mark).as_py() for mark in "\n\t")
        marks = pc.is_in(words, pa.array(["\n", "\t"], words.type)).to_numpy(zero_copy_only=False)
        sizes = np.zeros(len(words), np.int64)
        sizes[~marks] = self.merged_sizes(words.filter(pa.array(~marks)))
        if special >= 0:
            sizes[special] = 1
        total = np.append(0, np.cumsum(sizes[index]))[np.flatnonzero(index == ends) + 1]
        return np.diff(total, prepend=0)

    def text_sizes(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; texts are without NULLs."""
        words = find_words(texts, NOT_SPACE, fold=False)
        hashes, example, index = np.unique(words.hashes(), return_index=True, return_inverse=True)
        known, sizes = self.known
        at = np.searchsorted(known[:-1], hashes)
        counts, new = sizes[at], known[at] != hashes
        if new.any():
            data, example = words.data.tobytes(), example[new]
            counts[new] = self.chunk_sizes([data[a:b].decode() for a, b in zip(words.starts[example].tolist(),
                                                                               words.ends[example].tolist())])
            if len(known) < REMEMBERED:
                self.known = np.insert(known, at[new], hashes[new]), np.insert(sizes, at[new], counts[new])
        total = np.append(0, np.cumsum(counts[index]))
        return np.diff(total[words.first])


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of each row.

    NULL counts as an empty text, which has no tokens.  Texts are never cut.
    Repeated rows are counted each, and columns other than doc_id and text are
    not read.  The strings of the vocabulary's special tokens count as one
    token each.
    """
    def sizes(carried: list[pa.Array], texts: pa.Array) -> list:
        tokens = vocabulary.text_sizes(texts)
        return [*carried, pc.binary_length(texts), tokens, tokens > limit]

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, sizes, f"doc_id {doc_id}, n_bytes long, n_tokens long, over_limit boolean")


def token_counted_documents(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The token counts of all documents; the vocabulary file defaults to one in the folder ``$TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(read_table(spark, sf_dir, "documents"), Vocabulary.read(path))
