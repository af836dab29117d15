"""Words of many texts at once, found and hashed by numpy on Arrow's buffers.

Words are maximal runs of word bytes.  All separators are ASCII, so working on
UTF-8 bytes gives the same words as working on characters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_EVERY = np.arange(256, dtype=np.uint8)
#: A-Z to a-z, everything else as it is.
LOWER = np.where((_EVERY >= 65) & (_EVERY <= 90), _EVERY + 32, _EVERY).astype(np.uint8)
#: Everything but the space and the control characters from tab to carriage return.
NOT_SPACE = ~((_EVERY == 32) | ((_EVERY >= 9) & (_EVERY <= 13)))
#: Digits, letters and everything outside ASCII.
ALPHANUMERIC = (((_EVERY >= 48) & (_EVERY <= 57)) | ((_EVERY >= 65) & (_EVERY <= 90))
                | ((_EVERY >= 97) & (_EVERY <= 122)) | (_EVERY >= 128))

_STEP = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash's multiplier and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        size = 1 << n.bit_length()
        for i, base in enumerate((_STEP, pow(_STEP, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS


def mixed(h: np.ndarray) -> np.ndarray:
    """The hashes with every input bit spread over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; sorting long arrays of hashes is far faster than ``np.unique``'s hash table."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


@dataclass
class Words:
    """data: all bytes; starts, ends: of each word in data; first: for each text its first word, and the number of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_text)

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of the given byte ranges."""
        powers, inverse = _powers(len(self.data) + 1)
        if not hasattr(self, "_sums"):
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_CODES[self.data] * powers[:len(self.data)], out=self._sums[1:])
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        return mixed((self._sums[ends] - self._sums[starts]) * inverse[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (and the last ends)."""
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, fold: bool = True) -> Words:
    """The words of texts without NULLs, with A-Z in lower case if ``fold``."""
    data, offsets = text_bytes(texts)
    inside = word_bytes[data]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[edge] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[edge - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(LOWER[data] if fold else data, starts, ends, np.searchsorted(starts, offsets), offsets)


def runs(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``length`` consecutive words within a text, and the first word of each.

    A text with fewer words, but not none, has one run: all its words.
    """
    n = len(hashes)
    last = np.repeat(first[1:], np.diff(first))
    at = np.arange(n)
    whole = at + length <= last
    total = np.zeros(n, np.uint64)
    multiplier = 1
    for k in range(length):
        inside = hashes[k:]
        total[:n - k] += np.where(at[:n - k] + k < last[:n - k], inside, np.uint64(0)) * np.uint64(multiplier)
        multiplier = multiplier * _STEP % 2**64
    short = np.zeros(n, bool)
    few = np.diff(first)
    short[first[:-1][(few > 0) & (few < length)]] = True
    keep = whole | short
    return mixed(total[keep]), at[keep]
