"""Long passages that stand more than once in a corpus, by a compacted de Bruijn graph over words.

Nodes of the graph are runs of a few words, and edges the text from one node to
the next in some document. The graph is sparse: only the run with the least hash
among those of a window is a node, so every window holds one, and equal windows
hold the same. A node that stands in one place only ends the search for its
windows. A node whose places all have the same edge on both sides does not
branch: a path of such nodes compacts to one stretch of text that repeats whole,
which each source finds by joining its nodes with the graph. Only windows that
reach past the ends of such paths are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.batches import pieces
from chorus.llm.hashing import MULTIPLIER, mix, range_hashes, span_hashes, word_bounds
from chorus.session import saved

#: Words of a node; a window needs more.
NODE = 12
#: Turns all blanks into a space.
BLANKS = bytes(32 if 9 <= b <= 13 else b for b in range(256))
#: Bytes of text handled together.
TOGETHER = 1 << 20
KEY = ["text_key", "row_key"]


@dataclass(frozen=True)
class Graph:
    """Windows and nodes of some texts; places count words on from text to text.

    ``start`` has each text's first word, ``window`` the first word of every window
    and ``node`` the number of its node. Nodes have their place, text, hash, and
    the ends of the edges beside them (``left``, ``right``).
    """

    words: np.ndarray
    start: np.ndarray
    window: np.ndarray
    node: np.ndarray
    place: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    left: np.ndarray
    right: np.ndarray


def first_least(values: np.ndarray, width: int) -> np.ndarray:
    """For each place, that of the first least value among the ``width`` values from there on."""
    place, span = np.arange(len(values)), 1
    while span < width and len(values):
        step = min(span, width - span)
        later = values[step:] < values[:-step]
        values, place = np.where(later, values[step:], values[:-step]), np.where(later, place[step:], place[:-step])
        span += step
    return place


def graph_of(texts: list[str | None], width: int) -> Graph:
    """The graph of texts for windows of ``width`` words; texts with fewer have no windows."""
    parts = [np.frombuffer((t or "").encode("utf-8", "replace").translate(BLANKS) + b" ", np.uint8) for t in texts]
    codes = np.concatenate(parts)
    starts, ends = word_bounds(codes)
    text = np.searchsorted(np.cumsum([len(p) for p in parts]), starts, "right")
    words = span_hashes(codes, starts, ends)
    edges = np.searchsorted(text, np.arange(len(texts) + 1))
    window = np.flatnonzero(text[:max(0, len(words) - width + 1)] == text[width - 1:])
    if not len(window):
        none = np.zeros(0, np.int64)
        return Graph(words, edges, none, none, none, none, none.view(np.uint64), none, none)
    runs = range_hashes(words, np.arange(len(words) - NODE + 1), np.arange(NODE, len(words) + 1))
    least = first_least(runs, width - NODE + 1)[window]
    new = np.r_[True, least[1:] != least[:-1]]
    place = least[new]
    owner = text[place]
    first = np.r_[True, owner[1:] != owner[:-1]]
    last = np.r_[first[1:], True]
    left = np.where(first, edges[owner], np.r_[0, place[:-1]])
    right = np.where(last, edges[owner + 1], np.r_[place[1:], 0] + NODE)
    return Graph(words, edges, window, np.cumsum(new) - 1, place, owner, runs[place], left, right)


def surroundings(graph: Graph) -> np.ndarray:
    """A hash of the edges on both sides of each node; an edge that begins or ends a text differs from others."""
    before = range_hashes(graph.words, graph.left, graph.place + NODE) + (graph.left == graph.start[graph.text]).astype(np.uint64)
    after = range_hashes(graph.words, graph.place, graph.right) + (graph.right == graph.start[graph.text + 1]).astype(np.uint64)
    return mix(before * np.uint64(MULTIPLIER) + after)


def _nodes(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=TOGETHER):
            graph = graph_of(batch.column("text").to_pylist(), width)
            yield pa.RecordBatch.from_arrays([pa.array(graph.hash.view(np.int64)), pa.array(surroundings(graph).view(np.int64))],
                                             ["node", "edges"])
    return run


def _sources(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=TOGETHER):
            graph = graph_of(batch.column("text").to_pylist(), width)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(pa.array(graph.text)) for k in KEY), pa.array(graph.hash.view(np.int64)),
                 pa.array((graph.place - graph.start[graph.text]).astype(np.int32))], [*KEY, "node", "at"])
    return run


def stretches(graph: Graph, width: int, repeated: np.ndarray, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows certainly repeat, and which may, given the nodes that do and those of them that don't branch.

    A path of plain nodes repeats from the edge before it to the edge behind it.
    """
    if not len(graph.window):
        return (np.zeros(0, bool),) * 2
    goes_on = np.r_[plain[1:] & plain[:-1] & (graph.text[1:] == graph.text[:-1]), False]
    begins, ends = plain & ~np.r_[False, goes_on[:-1]], plain & ~goes_on
    path = np.where(plain, np.cumsum(begins) - 1, 0)
    low, high = np.r_[graph.left[begins], 0][path], np.r_[graph.right[ends], 0][path]
    own = graph.node
    certain = plain[own] & (graph.window >= low[own]) & (graph.window + width <= high[own])
    return certain, repeated[own] & ~certain


def _compacted(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=TOGETHER):
            graph = graph_of(batch.column("text").to_pylist(), width)
            marks = batch.column("nodes")
            owner = np.repeat(np.arange(batch.num_rows), np.diff(marks.offsets.to_numpy()))
            marks = marks.flatten()
            at = np.searchsorted(graph.place, marks.field("at").to_numpy() + graph.start[owner])
            repeated, plain = np.zeros((2, len(graph.place)), bool)
            repeated[at] = True
            plain[at] = marks.field("plain").to_numpy(zero_copy_only=False)
            certain, open_ = stretches(graph, width, repeated, plain)
            # Certain windows are one span for each run of them.
            sure, asked = graph.window[certain], graph.window[open_]
            text = np.searchsorted(graph.start, sure, "right") - 1
            new = np.r_[True, (sure[1:] != sure[:-1] + 1) | (text[1:] != text[:-1])] if len(sure) else certain[:0]
            first, last, text = sure[new], sure[np.r_[new[1:], True][:len(sure)]], text[new]
            asked_text = np.searchsorted(graph.start, asked, "right") - 1
            nothing = np.zeros(len(first), np.int64)
            text = np.r_[text, asked_text]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(pa.array(text)) for k in KEY),
                 pa.array((np.r_[first, asked] - graph.start[text]).astype(np.int32)),
                 pa.array((np.r_[last, asked] + width - graph.start[text]).astype(np.int32)),
                 pa.array(np.r_[nothing, range_hashes(graph.words, asked, asked + width).view(np.int64)]),
                 pa.array(np.r_[nothing, graph.hash[graph.node[open_]].view(np.int64)]),
                 pa.array(np.arange(len(text)) < len(first))],
                [*KEY, "start", "end", "window", "node", "sure"])
    return run


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, size=TOGETHER):
        sizes, removed, kept = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            words, rest, done = (text or "").encode("utf-8", "replace").split(), [], 0
            for span in sorted((s["start"], s["end"]) for s in spans or ()):
                rest += words[done:span[0]]
                done = max(done, span[1])
            rest += words[done:]
            sizes.append(len(words))
            removed.append(len(words) - len(rest))
            kept.append(b" ".join(rest).decode())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def repeated_spans(texts: DataFrame, width: int) -> DataFrame:
    """(text_key, row_key, spans) for texts with words in a window of ``width`` words that stands elsewhere too."""
    graph = (texts.select("text").mapInArrow(_nodes(width), "node long, edges long").groupBy("node")
             .agg(F.count("*").alias("n"), (F.min("edges") == F.max("edges")).alias("plain")).where(F.col("n") > 1))
    graph = saved(graph.select("node", "plain"), "repeated-nodes")
    places = texts.mapInArrow(_sources(width), "text_key long, row_key long, node long, at int")
    marks = places.join(graph, "node").groupBy(*KEY).agg(F.collect_set(F.struct("at", "plain")).alias("nodes"))
    found = saved(texts.join(marks, KEY).select(*KEY, "text", "nodes").mapInArrow(
        _compacted(width), "text_key long, row_key long, start int, end int, window long, node long, sure boolean"), "stretches")
    asked = found.where(~F.col("sure"))
    # Written first, so that Spark can split the join where one window stands in very many texts.
    twice = saved(asked.groupBy("window", "node").agg(F.count("*").alias("n")).where(F.col("n") > 1).drop("n"), "repeated-windows")
    spans = found.where("sure").select(*KEY, "start", "end").unionByName(
        asked.join(twice, ["window", "node"]).select(*KEY, "start", "end"))
    return spans.groupBy(*KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, width: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for documents (doc_id, text), one row for each row.

    Every word in a run of ``width`` words that also starts anywhere else, in the
    same text or another, is removed, at all its places; the others stay, joined
    by single spaces. Words are cut at blanks and compared exactly. Null texts
    have no words. Repeated rows repeat each other. ``width`` must be above
    ``NODE``. Other columns are ignored.
    """
    if width <= NODE:
        raise ValueError(f"a window needs more than {NODE} words")
    # Rows that are alike in id and text get the same answer, so both together name a row.
    texts = docs.select("doc_id", "text", F.xxhash64("text", "doc_id").alias("text_key"), F.xxhash64("doc_id", "text").alias("row_key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = saved(repeated_spans(texts.select("text", *KEY), width), "repeated-spans")
    return texts.join(spans, KEY, "left").select("doc_id", "text", "spans").mapInArrow(
        _without, f"doc_id {kind}, n_words long, n_removed long, text string")
