"""Score the quality of texts by gradient-boosted trees over their statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.hashing import distinct, folded, running, span_hashes, word_bounds
from chorus.session import saved

#: Statistics are also taken over every run of this many words, as junk often fills only part of a text.
RUN = 30
NAMES = ("words", "word_length", "length_spread", "distinct", "repeats", "symbols", "lone_symbols", "digits", "beyond_ascii",
         "stops", "line_words", "repeated_lines", "most_repeats", "most_symbols", "most_lone", "most_digits",
         "longest_word", "least_stops")
#: At most about this many labelled documents train the trees.
SAMPLE = 20_000
TREES, DEPTH, BINS, RATE, LEAST = 80, 4, 64, 0.15, 10
DIGIT, MARK = (np.array([f(chr(b)) for b in range(128)] + [False] * 128) for f in (
    str.isdigit, lambda c: c.isprintable() and not c.isalnum() and c not in " .,;:!?'\"()-"))


def _highest(values: np.ndarray) -> float:
    """The highest mean of any run of ``RUN`` words, or of all words if there are fewer."""
    sums = running(values)
    width = min(RUN, len(values))
    return float((sums[width:] - sums[:-width]).max()) / width


def statistics(text: str | None) -> list[float]:
    """One value for each of ``NAMES``; all 0 for a text without words, or null."""
    codes = folded(text)
    starts, ends = word_bounds(codes)
    if not len(starts):
        return [0.0] * len(NAMES)
    words, length = span_hashes(codes, starts, ends), ends - starts

    def per_word(table):
        sums = running(table[codes])
        return sums[ends] - sums[starts]

    again = np.zeros(len(words))
    again[1:] = words[1:] == words[:-1]
    marks, digits = per_word(MARK), per_word(DIGIT)
    marked, lone, numeric = (marks > 0).astype(float), (marks == length).astype(float), (digits > 0).astype(float)
    last = codes[ends - 1]
    stops = ((last == ord(".")) | (last == ord(","))).astype(float)
    lines = [x for x in (text or "").split("\n") if x.strip()]
    return [np.log1p(len(words)), length.mean(), length.std(), len(distinct(words)) / len(words), again.mean(),
            marked.mean(), lone.mean(), numeric.mean(), (codes > 127).mean(), stops.mean(), len(words) / max(len(lines), 1),
            1 - len(set(lines)) / max(len(lines), 1), _highest(again), _highest(marked), _highest(lone),
            _highest(numeric), np.log1p(length.max()), -_highest(-stops)]


def document_statistics(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` but ``text``, with ``statistics``; written once, as it is small beside the texts."""
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([np.asarray(statistics(t), np.float32) for t in batch])

    made = F.pandas_udf(run, "array<float>")("text")
    return saved(docs.withColumn("statistics", made).drop("text"), "statistics")


@dataclass(frozen=True)
class Trees:
    """All nodes of all trees in flat arrays; a leaf leads to itself."""

    base: float
    roots: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray

    def chances(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row; every step moves all rows in all trees down one level."""
        at = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(DEPTH):
            at = np.where(x[rows, self.feature[at]] <= self.limit[at], self.below[at], self.above[at])
        return 1 / (1 + np.exp(-(self.base + self.value[at].sum(axis=1))))


def fit(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost trees on histograms of the binned statistics. Without both labels the score is their share."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base, roots, nodes = float(np.log(share / (1 - share))), [], []
    if 0 < y.sum() < len(y):
        limits = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        bins = np.stack([np.searchsorted(e, c) for e, c in zip(limits, x.T)], axis=1)
        flat, raw = bins + np.arange(x.shape[1]) * BINS, np.full(len(y), base)
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-raw))
            gradient, curve = y - p, p * (1 - p)
            roots.append(len(nodes))
            nodes.append(None)
            todo = [(roots[-1], np.arange(len(y)), 0)]
            while todo:
                node, rows, depth = todo.pop()
                g, h = gradient[rows].sum(), curve[rows].sum()
                split = None
                if depth < DEPTH and len(rows) >= 2 * LEAST:
                    gs, hs, ns = (np.bincount(flat[rows].ravel(), w, x.shape[1] * BINS).reshape(-1, BINS).cumsum(axis=1)
                                  for w in (np.repeat(gradient[rows], x.shape[1]), np.repeat(curve[rows], x.shape[1]), None))
                    gain = gs ** 2 / (hs + 1) + (g - gs) ** 2 / (h - hs + 1) - g ** 2 / (h + 1)
                    gain[(ns < LEAST) | (len(rows) - ns < LEAST)] = 0
                    best = np.unravel_index(gain.argmax(), gain.shape)
                    split = best if gain[best] > 1e-3 else None
                if split is None:
                    step = RATE * g / (h + 1)
                    nodes[node] = (0, np.inf, node, node, step)
                    raw[rows] += step
                    continue
                goes = bins[rows, split[0]] <= split[1]
                nodes[node] = (split[0], limits[split[0]][split[1]], len(nodes), len(nodes) + 1, 0.0)
                todo += [(len(nodes), rows[goes], depth + 1), (len(nodes) + 1, rows[~goes], depth + 1)]
                nodes += [None, None]
    columns = list(zip(*nodes)) or [()] * 5
    return Trees(base, np.array(roots, int), *(np.array(c, t) for c, t in zip(columns, (int, float, int, int, float))))


def train(labelled: DataFrame) -> Trees:
    """Trees from rows (doc_id, statistics, label); rows with a null label teach nothing."""
    known = labelled.where(F.col("label").isNotNull()).select("doc_id", "statistics", "label")
    share = min(1.0, SAMPLE / max(1, known.count()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_003)) < share * 1_000_003
    rows = known.where(drawn).toPandas().sort_values("doc_id", kind="stable")
    x = np.stack(rows["statistics"].map(np.asarray)) if len(rows) else np.zeros((0, len(NAMES)))
    return fit(x.astype(np.float64), rows["label"].to_numpy(float))


def score(stats: DataFrame, model: Trees) -> DataFrame:
    """Add ``score``, the chance of label 1, to rows with ``statistics``."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.chances(np.stack(batch.map(np.asarray)).astype(np.float64)) if len(batch) else [], dtype=float)

    return stats.withColumn("score", F.pandas_udf(run, "double")("statistics"))
