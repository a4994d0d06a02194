"""Find toxic passages as the highest-scoring stretches of words.

A word scores by how much oftener toxic documents hold it than others, as
log-odds with a Dirichlet prior from all documents; words too rare to judge
score by their beginnings. Other words cost a little. One pass over a text
finds every stretch that no longer or shorter one beats. Documents set apart
tell how high the scores of chance stretches get, and how high the best stretch
of a toxic text. Both follow extreme-value distributions, which turn the best
stretch of a text into the chance that the text is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.batches import pieces
from chorus.llm.hashing import distinct, folded, mix, running, span_hashes, word_bounds
from chorus.session import saved

#: At most about this many labelled documents of each class train the scores.
SAMPLE_PER_CLASS = 10_000
#: Bytes of the beginnings that stand for a longer word.
BEGINNINGS = (4, 5, 6)
#: Share of the background in the counts, least z-score and log-odds that make a word toxic, cost of another word.
PRIOR, LEAST_Z, LEAST_ODDS, COST = 0.1, 3.0, 2.0, 0.1

#: Bytes that are no ASCII blank or mark.
LETTERS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def units(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of each word (row 0) and of its beginnings; a word too short for one repeats row 0.

    ASCII marks at a word's end are left off, unless there is nothing else.
    """
    last = np.maximum.accumulate(np.where(LETTERS[codes], np.arange(1, len(codes) + 1), 0)) if len(codes) else codes
    ends = np.where(last[ends - 1] > starts, last[ends - 1], ends)
    rows = [span_hashes(codes, starts, ends)]
    for size in BEGINNINGS:
        long = ends - starts > size
        part = mix(span_hashes(codes, starts, np.minimum(starts + size, ends)) + np.uint64(size))
        rows.append(np.where(long, part, rows[0]))
    return np.stack(rows)


def stretches(values: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring stretches (first, end, score) of a score sequence, in linear time.

    A new high value takes in an earlier stretch when that begins lower and ends
    lower in the running sum; links to lower beginnings skip all others.
    """
    total = running(values)
    # First, end, sum before, sum at the end, and the last stretch to the left that begins with a lower sum.
    kept: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(values > 0).tolist():
        first, low, high, left = at, total[at], total[at + 1], len(kept) - 1
        while left >= 0:
            other = kept[left]
            if other[2] >= low:
                left = other[4]
            elif other[3] < high:
                first, low = other[0], other[2]
                del kept[left:]
                left = other[4]
            else:
                break
        kept.append((first, at + 1, low, high, left))
    return [(a, b, float(high - low)) for a, b, low, high, _ in kept]


@dataclass(frozen=True)
class ToxicWords:
    """Scores of toxic units by sorted hash, and the distributions of the highest scores.

    Chance scores have a rate a word and a decay; the best scores of toxic
    texts have a mode and a scale (a Gumbel distribution).
    """

    hashes: np.ndarray
    odds: np.ndarray
    rate: float
    decay: float
    share: float
    mode: float
    scale: float

    def values(self, found: np.ndarray) -> np.ndarray:
        """The score of each word of ``units``: its highest, or the cost of a word that is not toxic."""
        if not len(self.hashes):
            return np.full(found.shape[1], -COST)
        at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        return np.where(self.hashes[at] == found, self.odds[at], -COST).max(axis=0)

    def chance(self, score: float, words: int) -> float:
        """The chance that a text is toxic whose best stretch has this score."""
        by_chance = self.rate * words * self.decay * np.exp(-self.decay * score)
        # A score above the mode is no less toxic than the mode itself.
        below = (min(score, self.mode) - self.mode) / self.scale
        if_toxic = np.exp(-below - np.exp(-below)) / self.scale
        return float(self.share * if_toxic / (self.share * if_toxic + (1 - self.share) * by_chance))


def _unit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(unit, toxic, clean): documents of each class that hold a unit, for each batch."""
    for batch in pieces(batches, 2000):
        for_label = {0: [], 1: []}
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            codes = folded(text)
            for_label[label].append(distinct(units(codes, *word_bounds(codes)).ravel()))
        held = [np.concatenate(for_label[k] or [np.zeros(0, np.uint64)]) for k in (1, 0)]
        names, at = np.unique(np.concatenate(held), return_inverse=True)
        toxic = np.bincount(at[:len(held[0])], minlength=len(names))
        clean = np.bincount(at[len(held[0]):], minlength=len(names))
        yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(toxic), pa.array(clean)],
                                         ["unit", "toxic", "clean"])


def _odds(held, docs, background, all_docs):
    """Log-odds of a unit in a class with a share of the background as prior, and its variance."""
    with_prior = held + PRIOR * background
    return F.log(with_prior / (docs + PRIOR * all_docs - with_prior)), 1 / with_prior


def train(docs: DataFrame, labels: DataFrame) -> ToxicWords:
    """Word scores from documents (doc_id, text) and labels (doc_id, label: 1 is toxic).

    A fifth of the documents only measures how high scores get. Null texts and
    labels teach nothing; without toxic documents no word is toxic.
    """
    spark = docs.sparkSession
    known = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, SAMPLE_PER_CLASS / max(1, counts.get(1, 0))).otherwise(
        SAMPLE_PER_CLASS / max(1, counts.get(0, 0)))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_003))
    chosen = known.where(drawn < share * 1_000_003).select("doc_id", F.col("label").cast("int").alias("label"))
    # The sample is bounded, so its ids can go to every task and the texts stay where they are.
    sample = saved(docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .withColumn("aside", drawn % 5 == 0), "toxicity-sample")
    used = sample.where(~F.col("aside"))
    docs_of = {r["label"]: r["count"] for r in used.groupBy("label").count().collect()}
    toxic_docs, clean_docs = docs_of.get(1, 0), docs_of.get(0, 0)
    prior_share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    none = ToxicWords(np.zeros(0, np.uint64), np.zeros(0), 1.0, 1.0, prior_share, 1.0, 1.0)
    if not toxic_docs:
        return none
    held = (used.select("text", "label").mapInArrow(_unit_counts, "unit long, toxic long, clean long")
            .groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where(F.col("toxic") > 2))
    both = F.col("toxic") + F.col("clean")
    in_toxic, spread = _odds(F.col("toxic"), toxic_docs, both, toxic_docs + clean_docs)
    in_clean, other_spread = _odds(F.col("clean"), clean_docs, both, toxic_docs + clean_docs)
    odds = held.select("unit", (in_toxic - in_clean).alias("odds"), F.sqrt(spread + other_spread).alias("error"))
    found = odds.where((F.col("odds") > LEAST_ODDS) & (F.col("odds") > LEAST_Z * F.col("error"))).toPandas()
    hashes = found["unit"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    words = ToxicWords(hashes[order], found["odds"].to_numpy(float)[order], 1.0, 1.0, prior_share, 1.0, 1.0)

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(label, words, found, sum, best) for each text: its stretches, their scores' sum and the best."""
        for batch in pieces(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                codes = folded(text)
                values = words.values(units(codes, *word_bounds(codes)))
                scores = [s for *_, s in stretches(values)]
                rows.append((len(values), len(scores), float(sum(scores)), max(scores, default=None)))
            yield pa.RecordBatch.from_arrays([batch.column("label"), *map(pa.array, zip(*rows))],
                                             schema=pa.schema([("label", pa.int32()), ("words", pa.int64()), ("found", pa.int64()),
                                                               ("sum", pa.float64()), ("best", pa.float64())]))

    clean, toxic = F.col("label") == 0, F.col("label") == 1
    seen = (sample.where("aside").select("text", "label")
            .mapInArrow(highest, "label int, words long, found long, sum double, best double")
            .agg(*(F.coalesce(F.sum(F.when(clean, F.col(c))), F.lit(0)).alias(c) for c in ("words", "found", "sum")),
                 F.avg(F.when(toxic, F.col("best"))).alias("mean"), F.stddev_samp(F.when(toxic, F.col("best"))).alias("spread")).first())
    # Chance scores above the least one fall off exponentially; one more of a mean excess of 1 is the prior.
    excess = (seen["sum"] - LEAST_ODDS * seen["found"] + 1) / (seen["found"] + 1)
    decay = 1 / max(excess, 0.1)
    rate = (seen["found"] + 0.5) / (seen["words"] + 1000) * float(np.exp(decay * LEAST_ODDS))
    # The mean and spread of a Gumbel distribution give its mode and scale; one toxic word is the least to go by.
    scale = max(seen["spread"] or 0.0, 1.0) * 6 ** 0.5 / np.pi
    mode = max((seen["mean"] or 2 * LEAST_ODDS) - 0.5772 * scale, LEAST_ODDS)
    return ToxicWords(words.hashes, words.odds, rate, decay, prior_share, float(mode), float(scale))


def find_passages(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """All rows of ``docs`` with a struct column ``toxicity``: score (0 to 1) and passages.

    Passages are the stretches that make their text likelier toxic than not:
    first word, end word (exclusive) and score. Texts without toxic words, empty
    and null ones score 0. A column already named ``toxicity`` is replaced.
    """
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            out = []
            for text in batch:
                codes = folded(text)
                starts, ends = word_bounds(codes)
                found = stretches(model.values(units(codes, starts, ends))) if len(starts) else []
                rated = [(a, b, s, model.chance(s, len(starts))) for a, b, s in found]
                out.append((max((r[3] for r in rated), default=0.0),
                            [{"first": a, "end": b, "score": s} for a, b, s, chance in rated if chance >= 0.5]))
            yield pd.DataFrame(out, columns=["score", "passages"])

    kind = "score double, passages array<struct<first:int,end:int,score:double>>"
    return docs.withColumn("toxicity", F.pandas_udf(run, kind)("text"))
