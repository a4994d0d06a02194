"""Sketches never rule out a similar pair, and banded alignment equals plain edit distance."""

from __future__ import annotations

import random

import numpy as np
import pytest

from chorus.llm import decontaminate
from chorus.llm.hashing import mix
from chorus.llm.similar_sets import maybe_similar, similar_pairs, sketch


@pytest.mark.parametrize("percent", [80, 85])
def test_sketches_keep_every_similar_pair(percent):
    rng = np.random.default_rng(percent)
    for size in (1, 2, 7, 60, 130, 700, 3000):  # sets of one group are of similar size
        base, sets = mix(rng.integers(0, 1 << 62, size, dtype=np.uint64)), []
        for changed in (0, size // 20, size // 10, size // 8, size):
            fresh = mix(rng.integers(0, 1 << 62, changed, dtype=np.uint64))
            sets.append(np.unique(np.concatenate([base[changed:], fresh])))
        maybe, exact = maybe_similar([sketch(s) for s in sets], percent), similar_pairs(sets, percent)
        assert exact[0, 1] and not (exact & ~maybe).any()
        assert not maybe[-1, :-1].any()  # nothing in common


def least_edits(passage, region):
    """Fewest edits that turn the passage into any part of the region."""
    row = [0] * (len(region) + 1)
    for i, letter in enumerate(passage, 1):
        new = [i]
        for j, other in enumerate(region, 1):
            new.append(min(row[j - 1] + (letter != other), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_alignment_equals_edit_distance():
    rng = random.Random(4)
    length, most = 40, 4
    passages, regions, expected = [], [], []
    for edits in [0, 1, 2, 3, 4, 5, 9, 40] * 6:
        passage = [rng.choice(b"abcdefgh") for _ in range(length)]
        copy = list(passage)
        for _ in range(edits):
            at = rng.randrange(len(copy))
            copy[at:at + rng.randrange(2)] = [rng.choice(b"abcdefgh")] * rng.randrange(2)
        before = most + rng.randrange(most + 1)  # so that no path leaves the diagonals of the band
        region = ([1] * before + copy + [1] * length)[:length + 2 * (2 * most + 1)]
        passages.append(passage)
        regions.append(region)
        expected.append(min(most + 1, least_edits(passage, region)))
    edits, start, end = decontaminate.align(np.array(passages, np.uint8), np.array(regions, np.uint8), most)
    assert edits.tolist() == expected
    for k in np.flatnonzero(edits <= most):
        assert least_edits(passages[k], regions[k][start[k]:end[k]]) == edits[k]


def test_least_edits_equal_those_of_the_alignment():
    """Random letters, with copies of a passage that have more and more edits."""
    rng = np.random.default_rng(3)
    for length, most in ((120, 12), (40, 4), (10, 1), (9, 0)):
        width = 2 * (2 * most + 1)
        passages = rng.integers(97, 100, (300, length)).astype(np.uint8)
        regions = rng.integers(97, 100, (300, length + width)).astype(np.uint8)
        for k, (passage, region) in enumerate(zip(passages, regions)):
            copy = np.delete(passage, rng.integers(0, length, k % (most + 3)))
            at = rng.integers(0, width)
            region[at:at + len(copy)] = copy
        found = decontaminate.align(passages, regions, most)[0]
        assert (np.minimum(decontaminate.least_edits(passages, regions, most), most + 1) == found).all()
        assert most == 0 or (found <= most).any()
