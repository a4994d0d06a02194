"""The best documents of a whole collection for each of many word queries.

The documents are indexed once: how often each holds a word of the queries. Then
every task searches its share of the index block by block. The short lists of a
query are added up term by term, which leaves one list of sums. That list and
the long ones are read document by document: lists whose highest scores together
stay below the best documents so far are only looked up for documents that others
bring in. What the tasks find best is ranked once more over all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm.batches import pieces
from chorus.llm.hashing import span_hashes, word_bounds
from chorus.session import saved

#: Lower-cases A-Z; all ASCII signs but letters and digits become a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Bytes of text indexed together; a list is long if it holds this share of a block or more.
TOGETHER, LONG = 1 << 20, 1 / 32
#: Queries that are searched in one pass over the documents.
ITEMS_PER_PASS = 5000
#: Parts in which a query's finds are ranked before all of them are.
PARTS = 64


def terms_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each term of the texts, and the text that it is from."""
    parts = [np.frombuffer((t or "").encode("utf-8", "replace").translate(LETTERS) + b" ", np.uint8) for t in texts]
    codes = np.concatenate(parts)
    starts, ends = word_bounds(codes)
    return span_hashes(codes, starts, ends), np.searchsorted(np.cumsum([len(p) for p in parts]), starts, "right")


def _index(vocabulary: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=TOGETHER):
            terms, doc = terms_of(batch.column("text").to_pylist())
            at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
            wanted = vocabulary[at] == terms
            held, times = np.unique(doc[wanted] * len(vocabulary) + at[wanted], return_counts=True)
            owner, term = np.divmod(held, len(vocabulary))
            offsets = pa.array(np.r_[0, np.cumsum(np.bincount(owner, minlength=batch.num_rows))].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.bincount(doc, minlength=batch.num_rows)),
                 *(pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (term, times))],
                ["doc_id", "size", "terms", "times"])
    return run


def impacts(weight: np.ndarray, times: np.ndarray, size: np.ndarray, total: int, docs: int) -> np.ndarray:
    """What a term adds to the score of a document of ``size`` terms, in whole numbers."""
    length = 50 + 50 * size * docs // total
    return weight * (1_000_000_000 * times // (1000 * times + 20 * length))


class Block:
    """Some documents' postings by term: document, impact, and the highest impact of each term."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, vocabulary: int, size: int) -> None:
        order = np.argsort(term, kind="stable")
        self.size, self.doc, self.impact = size, doc[order], impact[order].astype(float)
        self.edge = np.searchsorted(term[order], np.arange(vocabulary + 1))
        counts = np.diff(self.edge)
        self.long = counts >= max(1, size * LONG)
        self.highest = np.zeros(vocabulary)
        held = np.flatnonzero(counts)
        if len(held):
            self.highest[held] = np.maximum.reduceat(self.impact, self.edge[held])
        self.by_document = {}

    def postings(self, term: int) -> slice:
        return slice(self.edge[term], self.edge[term + 1])

    def looked_up(self, term: int) -> np.ndarray:
        """A long list by document, 0 where the term is missing."""
        if term not in self.by_document:
            at = self.postings(term)
            self.by_document[term] = np.bincount(self.doc[at], self.impact[at], self.size)
        return self.by_document[term]

    def search(self, terms: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more and above 0, with their scores; sums stay exact below 2**53."""
        long = terms[self.long[terms]]
        short = [self.postings(t) for t in terms[~self.long[terms]]]
        sums = np.bincount(np.concatenate([self.doc[s] for s in short]), np.concatenate([self.impact[s] for s in short]),
                           self.size) if short else np.zeros(self.size)
        lists = sorted([(sums.max(initial=0), -1), *((self.highest[t], int(t)) for t in long)])
        reach = np.cumsum([high for high, _ in lists])
        optional = int(np.searchsorted(reach, least))  # together these lists stay below the least score
        score = np.zeros(self.size)
        for _, t in lists[optional:]:
            score += sums if t < 0 else self.looked_up(t)
        found = np.flatnonzero(score)
        score = score[found]
        for k in range(optional - 1, -1, -1):
            hopeful = score + reach[k] >= least
            found, score = found[hopeful], score[hopeful]
            score = score + (sums if lists[k][1] < 0 else self.looked_up(lists[k][1]))[found]
        good = score >= max(least, 1)
        return found[good], score[good]


def _search(queries: list[tuple[int, np.ndarray]], weight: np.ndarray, total: int, docs: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            terms, times = batch.column("terms"), batch.column("times").flatten().to_numpy().astype(np.int64)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(terms.offsets.to_numpy()))
            term, ids = terms.flatten().to_numpy(), batch.column("doc_id").to_numpy()
            impact = impacts(weight[term], times, batch.column("size").to_numpy()[doc], total, docs)
            block = Block(term, doc, impact, len(weight), batch.num_rows)
            for k, (_, wanted) in enumerate(queries):
                scores, names = best[k]
                found, score = block.search(wanted, scores[-1] if len(scores) == most else 0)
                if len(found):
                    scores, names = np.r_[scores, score], np.r_[names, ids[found]]
                    order = np.lexsort((names, -scores))[:most]
                    best[k] = scores[order], names[order]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([item for item, _ in queries], [len(s) for s, _ in best]), pa.int64()),
             pa.array(np.concatenate([names for _, names in best])),
             pa.array(np.concatenate([scores for scores, _ in best]).astype(np.int64))], ["item_id", "doc_id", "score"])
    return run


def search(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` best documents (doc_id, text) of each item (item_id, text).

    Terms are runs of ASCII letters and digits and of all signs beyond ASCII, A-Z
    lower-cased. A term counts more if fewer documents hold it, and less for
    each repeat and in longer documents. Only scores above 0 are ranked; equal
    ones by doc_id. Texts of one item_id are one query. Null texts hold no terms;
    items without an id are left out, and documents without one count in the
    statistics alone. Items go to every task, ``ITEMS_PER_PASS`` at a time.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = items.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text")
    passes = -(-known.select("item_id").distinct().count() // ITEMS_PER_PASS)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for k in range(passes):
        wanted = {}
        for item, text in known.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).distinct().collect():
            wanted.setdefault(item, []).append(text)
        hashes = {item: np.unique(terms_of(t)[0]) for item, t in sorted(wanted.items())}
        vocabulary = np.unique(np.concatenate([*hashes.values(), np.zeros(1, np.uint64)]))
        index = saved(texts.mapInArrow(_index(vocabulary), "doc_id long, size long, terms array<int>, times array<int>"), "postings")
        filled, total = index.agg(F.count(F.when(F.col("size") > 0, 1)), F.sum("size")).first()
        held = np.zeros(len(vocabulary), np.int64)
        for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[term] = n
        weight = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in held.tolist()])
        queries = [(item, np.searchsorted(vocabulary, h)) for item, h in hashes.items()]
        found = found.unionByName(index.where(F.col("doc_id").isNotNull()).mapInArrow(
            _search(queries, weight, max(1, total or 0), filled, most), "item_id long, doc_id long, score long"))
    order = (F.desc("score"), F.asc("doc_id"))
    part = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).orderBy(*order)
    best = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
