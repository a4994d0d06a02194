"""64-bit hashes of the words of a text, computed with whole-array operations.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. The hash of a byte run is its
polynomial value modulo 2**64 over random byte values, taken as a difference
of running sums, so a text costs a fixed number of passes whatever its words.
"""

from __future__ import annotations

import numpy as np

from chorus.functions.keys import MULTIPLIER, mix

SPACE = 0x20
#: Lower-cases A-Z and turns the five other blanks into a space; the length stays.
FOLD = bytes(SPACE if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


class _Powers:
    """Powers of the multiplier and of its inverse modulo 2**64, for the longest text so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << max(16, (n - 1).bit_length())
            inverse = pow(MULTIPLIER, -1, 2**64)
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(size, MULTIPLIER, np.uint64)])
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(size, inverse, np.uint64)])
        return self.up, self.down


_powers = _Powers()


def folded(text: str | None) -> np.ndarray:
    """The text's UTF-8 bytes, A-Z lower-cased and blanks as spaces (null: empty)."""
    return np.frombuffer((text or "").encode("utf-8", "replace").translate(FOLD), np.uint8)


def running(values: np.ndarray) -> np.ndarray:
    """0 and the running sums of the values."""
    sums = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "biu" else np.float64)
    np.cumsum(values, out=sums[1:])
    return sums


def word_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word of a folded text."""
    blank = np.ones(len(codes) + 2, np.int8)
    blank[1:-1] = codes == SPACE
    turns = np.diff(blank)
    return np.flatnonzero(turns == -1), np.flatnonzero(turns == 1)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range of 64-bit values; equal ranges have equal hashes wherever they stand."""
    up, down = _powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte span; equal spans have equal hashes wherever they stand."""
    return range_hashes(_BYTE_VALUES[codes], starts, ends)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word of the text, in order."""
    codes = folded(text)
    return span_hashes(codes, *word_bounds(codes))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def word_runs(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash of each run of ``words`` words, given the words' hashes; fewer words are one run, none have none."""
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        runs = runs * np.uint64(MULTIPLIER) + hashes[k:len(hashes) - width + 1 + k]
    return mix(runs)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words.

    A shorter text with at least one word is one shingle; without words there is none.
    """
    return distinct(word_runs(word_hashes(text), words))
