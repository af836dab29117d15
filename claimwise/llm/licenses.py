"""Licence notices in documents: tags and phrases, and what licence expressions allow.

One Aho-Corasick automaton finds the notice phrases in the words of a text.
Where it meets an identifier tag, the licence expression behind the tag is
read from the original text, brought into postfix order by the shunting-yard
method and evaluated.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimwise.llm.corpus import map_texts, read_table
from claimwise.llm.words import ALPHANUMERIC, LOWER

#: Notice phrases whose places are counted, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further phrases that only add a label.
MORE_PHRASES = {
    "apache license": "apache", "mit license": "mit", "bsd license": "bsd", "mozilla public license": "mpl",
    "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "cc0": "cc0", "public domain": "public-domain",
    "lesser general public license": "lgpl", "affero general public license": "agpl",
}
TAG = "spdx license identifier"
#: How freely text under a licence may be reused, from 0 (not at all) to 1; by the start of its name.
FREEDOM = {
    "cc-by-nc": 0.3, "cc-by-nd": 0.3, "cc-by-sa": 0.6, "cc-by": 0.9, "cc0": 1.0, "public-domain": 1.0, "unlicense": 1.0,
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "mpl": 0.7, "lgpl": 0.6, "agpl": 0.4, "gpl": 0.5, "reserved": 0.0,
}
UNKNOWN = 0.5

_SPACED = np.where(ALPHANUMERIC, LOWER, 32).astype(np.uint8).tobytes()
_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([A-Za-z0-9.+() \t-]+)", re.IGNORECASE)
_BINDING = {"or": 1, "and": 2, "with": 3}


def freedom(name: str) -> float:
    return next((v for start, v in FREEDOM.items() if name.startswith(start)), UNKNOWN)


def postfix(expression: str) -> list[str]:
    """The names and operators of a licence expression in postfix order.

    ``with`` binds closest, then ``and``, then ``or``.  Reading stops at the
    first place that no expression can continue with; unclosed brackets end
    with the text.
    """
    out: list[str] = []
    waiting: list[str] = []
    value_next = True
    for token in re.findall(r"[()]|[a-z0-9.+-]+", expression.lower()):
        if value_next and (token == ")" or token in _BINDING) or not value_next and token not in (*_BINDING, ")"):
            break
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif token in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[token]:
                out.append(waiting.pop())
            waiting.append(token)
            value_next = True
        else:
            out.append(token)
            value_next = False
    return out + [x for x in reversed(waiting) if x != "("]


def evaluate(expression: str) -> tuple[float, set[str]] | None:
    """The freedom an expression leaves, and its licences; None if it names none.

    Of ``or`` the freer side counts, of ``and`` the stricter; an exception after
    ``with`` leaves the licence's own.
    """
    values: list[tuple[float, set[str]]] = []
    for token in postfix(expression):
        if token not in _BINDING:
            values.append((freedom(token), {token}))
        elif len(values) > 1:
            (b, right), (a, left) = values.pop(), values.pop()
            values.append((a, left) if token == "with" else ((max if token == "or" else min)(a, b), left | right))
    return values[-1] if values else None


def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*PHRASES, *MORE_PHRASES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: bytes, phrases: ahocorasick.Automaton) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels, score of one text in UTF-8."""
    words = text.translate(_SPACED).split()
    spaced = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, free = [], set(), set(), []
    counted, word = 0, 0
    for end, phrase in phrases.iter(spaced):
        start = end - len(phrase) - 1
        if phrase in PHRASES:
            # Ends come in order; starts may step back by less than a phrase.
            word += spaced.count(" ", counted, start) if start >= counted else -spaced.count(" ", start, counted)
            counted = start
            places.append(word)
            base.add(PHRASES[phrase])
        elif phrase == TAG:
            for m in _EXPRESSION.finditer(text.decode("utf-8", "replace")):
                if result := evaluate(m[1]):
                    free.append(result[0])
                    labels |= result[1]
        else:
            labels.add(MORE_PHRASES[phrase])
    labels |= base
    free += [freedom(x) for x in labels] if not free else []
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), min(free, default=UNKNOWN))


def license_notices(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    Places are counted in words, which are runs of digits, letters and
    characters outside ASCII.  ``score`` is the freedom of the strictest notice,
    and 0.5 without one.  NULL counts as an empty text: no words, no labels.
    """
    def rows(carried, texts):
        phrases = automaton()
        found = [scan(t, phrases) for t in texts.cast(pa.binary()).to_pylist()]
        return [carried[0], *(list(c) for c in zip(*found))]

    return map_texts(docs, rows, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                 "base_labels string, labels string, score double")


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices of each document."""
    return license_notices(read_table(spark, sf_dir, "documents"))
