"""Find passages of a benchmark in documents, edits included, by the q-gram lemma.

A benchmark item is cut into overlapping passages: long ones, which leave room
for edits, and short ones, of which every excerpt of 13 words holds one whole.
A passage of ``m`` letters
with at most ``e`` edits still shares ``m - q + 1 - e*q`` runs of ``q`` letters
with its source, all near one diagonal. So shared runs are counted in
overlapping diagonal bands, and only bands that reach the bound are aligned.
Case, punctuation and spacing are ignored.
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

Q = 8
#: Letters of a passage and of the step to the next one; share of letters that may be edited.
PASSAGE, STEP, EDITS = 120, 60, 0.1
#: Words of a short passage and of the step to the next one; together one more than the shortest excerpt that is always found.
WORDS, WORD_STEP = 10, 4
#: Items that are looked for in one pass over the documents.
ITEMS_PER_PASS = 5000
BLANK = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
FILTER_BITS, STEP_BITS = 22, 20
#: Signs between two texts that are searched together; bytes of text searched together; places aligned together.
GAP, TOGETHER, ALIGNED = 3 * PASSAGE, 1 << 21, 2048


def letters(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased UTF-8 bytes with one space for each run of other signs, and the place of each in the text's bytes."""
    text = text or ""
    low = text.lower()
    if len(low.encode("utf-8", "replace")) != len(text.encode("utf-8", "replace")):
        low = "".join(c.lower() if c.isascii() else c for c in text)
    codes = np.frombuffer(low.encode("utf-8", "replace").translate(BLANK), np.uint8)
    keep = np.flatnonzero((codes != 32) | np.r_[True, codes[:-1] != 32][:len(codes)])
    return codes[keep], keep


def grams(codes: np.ndarray) -> np.ndarray:
    """Every run of eight bytes as one number."""
    packed = codes.astype(np.uint64)
    for width in (1, 2, 4):
        packed = packed[:-width] | (packed[width:] << np.uint64(8 * width)) if len(packed) > width else packed[:0]
    return packed


def slot(gram: np.ndarray) -> np.ndarray:
    return (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


@dataclass(frozen=True)
class Passages:
    """Passages of the items, and their q-grams: the places of the k-th one start at ``first[k]`` in ``passage`` and ``place``."""

    item: np.ndarray
    text: np.ndarray
    length: np.ndarray
    budget: np.ndarray
    bound: np.ndarray
    span: np.ndarray
    gram: np.ndarray
    first: np.ndarray
    passage: np.ndarray
    place: np.ndarray
    seen: np.ndarray


def cut_items(items: list[tuple[int, str]]) -> Passages:
    """Index the items' passages; items of fewer than ``Q`` letters cannot be told from chance and are left out."""
    names, texts = [], []
    for item, text in items:
        codes, _ = letters(text)
        codes = codes[(codes != 32).argmax():] if len(codes) else codes
        last = max(0, len(codes) - PASSAGE)
        spans = {(start, min(len(codes), start + PASSAGE)) for start in (*range(0, last, STEP), last)}
        blank = np.r_[True, codes == 32, True]
        starts, ends = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
        for start, end in zip(starts[::WORD_STEP].tolist(), ends[WORDS - 1::WORD_STEP].tolist()):
            # Few different lengths, as passages of one length are aligned together.
            spans.add((start, start + min(PASSAGE, (end - start) // Q * Q)))
        for start, end in sorted(spans):
            if len(codes) >= Q:
                names.append(item)
                texts.append(codes[start:end])
    length = np.array([len(t) for t in texts], int)
    budget = np.minimum((length * EDITS).astype(int), (length - Q) // Q)
    gram = [grams(t) for t in texts]
    packed = np.concatenate(gram) if gram else np.zeros(0, np.uint64)
    order = np.argsort(packed, kind="stable")
    owner = np.repeat(np.arange(len(texts)), [len(g) for g in gram]).astype(int)
    place = np.concatenate([np.arange(len(g)) for g in gram]) if gram else np.zeros(0, int)
    seen = np.zeros(1 << FILTER_BITS, bool)
    seen[slot(packed)] = True
    padded = np.zeros((len(texts), PASSAGE), np.uint8)
    for row, text in zip(padded, texts):
        row[:len(text)] = text
    different, first = np.unique(packed[order], return_index=True)
    return Passages(np.array(names, np.int64), padded, length, budget, length - Q + 1 - budget * Q, 2 * budget + 1,
                    different, np.r_[first, len(packed)], owner[order], place[order], seen)


def least_edits(passages: np.ndarray, regions: np.ndarray, most: int) -> np.ndarray:
    """The fewest edits with which each passage stands in its region, as :func:`align` finds them; above ``most``, some number above it.

    A row of costs over at most 64 diagonals is one word of bits: whether the cost
    rises or falls from each diagonal to the next. So a letter takes a few whole-word
    operations for each pair.
    """
    length, width = passages.shape[1], regions.shape[1] - passages.shape[1]
    edits, left = np.full(len(passages), most + 1), np.arange(len(passages))
    regions = np.pad(regions, ((0, 0), (0, 64 - width)))
    band, one = np.uint64((1 << width) - 1), np.uint64(1)
    rises, falls, first = (np.zeros(len(passages), np.uint64) for _ in range(3))  # first: the cost on the first diagonal
    for row in range(length):
        same = np.packbits(regions[:, row:row + 64] == passages[:, row:row + 1], axis=1, bitorder="little").view(np.uint64)[:, 0]
        # The next letter moves all diagonals on by one place; beyond the last one costs only rise.
        rises, falls = rises >> one | np.uint64(1 << width - 1), falls >> one
        kept = (((same & rises) + rises) ^ rises) | same | falls
        more, less = (falls | ~(kept | rises)) << one, (rises & kept) << one
        rises, falls = (less | ~(kept | more)) & band, more & kept & band
        first += one - (kept & one)
        if row % 8 == 7:
            within = first.astype(np.int64) - np.bitwise_count(falls) <= most
            if not within.all():
                left, rises, falls, first, passages, regions = (x[within] for x in (left, rises, falls, first, passages, regions))
            if not len(left):
                return edits
    steps = [np.unpackbits(x[:, None].view(np.uint8), axis=1, bitorder="little")[:, :width].astype(np.int64) for x in (rises, falls)]
    change = steps[0] - steps[1]
    change[:, 0] = first
    edits[left] = np.cumsum(change, axis=1).min(axis=1)
    return edits


def align(passages: np.ndarray, regions: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(edits, start, end) of each passage's best place in its region; edits is ``most + 1`` where it takes more.

    Row by row of both arrays; a region is longer than its passage by the
    diagonals that a place may use. All pairs advance together, one letter at a
    time, and those over budget leave.
    """
    length, width = passages.shape[1], regions.shape[1] - passages.shape[1]
    edits, first, end = np.full(len(passages), most + 1), np.zeros(len(passages), int), np.zeros(len(passages), int)
    steps = np.arange(width, dtype=np.int32)
    left = np.arange(len(passages))
    cost = np.zeros((len(passages), width), np.int32)
    start = np.tile(steps, (len(passages), 1))
    for row in range(length):
        same = cost + (regions[:, row:row + width] != passages[:, row:row + 1])
        above = np.full_like(cost, 1 << 20)
        above[:, :-1] = cost[:, 1:] + 1
        begin = start.copy()
        begin[:, :-1] = np.where(same[:, :-1] <= above[:, :-1], start[:, :-1], start[:, 1:])
        # A letter more in the region costs one for each step to the right.
        reach = np.minimum.accumulate((np.minimum(same, above) - steps) * width + steps, axis=1)
        from_ = reach % width
        cost, start = reach // width + steps, np.take_along_axis(begin, from_, axis=1)
        if row % 8 == 7:
            within = cost.min(axis=1) <= most  # later rows never cost less
            if not within.all():
                left, cost, start, passages, regions = (x[within] for x in (left, cost, start, passages, regions))
            if not len(left):
                break
    if len(left):
        best = cost.argmin(axis=1)[:, None]
        edits[left] = np.minimum(np.take_along_axis(cost, best, axis=1)[:, 0], most + 1)
        first[left], end[left] = np.take_along_axis(start, best, axis=1)[:, 0], best[:, 0] + length
    return edits, first, end


def shared_bands(codes: np.ndarray, index: Passages) -> tuple[np.ndarray, np.ndarray]:
    """(passage, first diagonal) of every band that shares enough q-grams with a passage of the index.

    A band is two spans wide and starts at every span, so one of two
    overlapping bands holds all diagonals of a place.
    """
    gram = grams(codes)
    at = np.flatnonzero(index.seen[slot(gram)])
    known = np.minimum(np.searchsorted(index.gram, gram[at]), len(index.gram) - 1)
    same = index.gram[known] == gram[at]
    at, known = at[same], known[same]
    low, hits = index.first[known], index.first[known + 1] - index.first[known]
    entry = np.arange(hits.sum()) + np.repeat(low - np.cumsum(hits) + hits, hits)
    passage = index.passage[entry]
    # A step is half a band; every two neighbouring steps are one.
    many = np.int64(len(codes) + 2 * PASSAGE)
    keys = passage * many + (np.repeat(at + PASSAGE, hits) - index.place[entry]) // index.span[passage]
    # Most steps hold a few chance hits. Counts by the last bits of the key are never too low, so they rule these out unsorted.
    last = keys & (1 << STEP_BITS) - 1
    counts = np.bincount(last, minlength=1 << STEP_BITS)
    beside = np.maximum(np.roll(counts, 1), np.roll(counts, -1))
    keys, counts = np.unique(keys[(counts + beside)[last] >= index.bound[passage]], return_counts=True)
    # The bands that begin with each step, and those that end with one and hold nothing before it.
    joined = np.diff(keys) == 1
    both = counts.copy()
    both[:-1] += counts[1:] * joined
    alone = np.ones(len(keys), bool)
    alone[1:] = ~joined
    keys, counts = np.r_[keys, keys[alone] - 1], np.r_[both, counts[alone]]
    which, step = np.divmod(keys, many)
    enough = counts >= np.maximum(index.bound[which], 1)
    return which[enough], step[enough] * index.span[which[enough]] - PASSAGE


def leaks(texts: list[str | None], index: Passages) -> list[tuple[int, int, int, int, int]]:
    """(text's place in the list, item, start byte, end byte, edits) of every passage of the index in the texts."""
    gap = np.zeros(GAP, np.uint8)  # no place reaches across it
    parts, places, begins, size = [gap], [gap], [], GAP
    for text in texts:
        codes, place = letters(text)
        begins.append(size)
        parts += [codes, gap]
        places += [place, gap]
        size += len(codes) + GAP
    codes, places, begins = np.concatenate(parts), np.concatenate(places), np.array(begins)
    which, diagonal = shared_bands(codes, index)
    length = index.length[which]
    out = set()
    for size in np.unique(length):
        same = np.flatnonzero(length == size)
        for chosen in np.split(same, range(ALIGNED, len(same), ALIGNED)):
            passage, begin = which[chosen], diagonal[chosen]
            most = int(index.budget[passage[0]])  # it follows from the length
            region = codes[begin[:, None] + np.arange(size + 2 * (2 * most + 1))]
            letters_of = index.text[passage, :size]
            near = least_edits(letters_of, region, most) <= most
            passage, begin = passage[near], begin[near]
            edits, start, end = align(letters_of[near], region[near], most)
            good = edits <= most
            start, end = (begin + start)[good], (begin + end - 1)[good]
            text = np.searchsorted(begins, (start + end) // 2, "right") - 1
            last = np.r_[begins[1:], len(codes)][text] - GAP - 1
            start, end = places[np.maximum(start, begins[text])], places[np.minimum(end, last)] + 1
            items = index.item[passage[good]]
            out.update(zip(*(x.tolist() for x in (text, items, start, end, edits[good]))))
    return sorted(out)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, passages, edits, first, end) for each document that repeats part of an item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. ``passages`` is
    how many passages of the item were found, ``edits`` the fewest in one, and
    first and end bound them in UTF-8 bytes. Null and empty texts match nothing.
    The items go to every task, ``ITEMS_PER_PASS`` at a time.
    """
    spark = docs.sparkSession
    items = (benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull())
             .select(F.col("item_id").cast("long").alias("item_id"), "text").distinct())
    passes = -(-items.count() // ITEMS_PER_PASS)
    kind = "doc_id long, item_id long, first int, end int, edits int"
    found = spark.createDataFrame([], kind)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        index = spark.sparkContext.broadcast(cut_items(sorted(map(tuple, part.collect()))))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, size=TOGETHER):
                ids = batch.column("doc_id").to_pylist()
                rows = [(ids[k], *leak) for k, *leak in leaks(batch.column("text").to_pylist(), index.value)]
                yield pa.RecordBatch.from_pandas(
                    pd.DataFrame(rows, columns=["doc_id", "item_id", "first", "end", "edits"]),
                    pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first", pa.int32()),
                               ("end", pa.int32()), ("edits", pa.int32())]), preserve_index=False)

        found = found.unionByName(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, kind))
    return found.groupBy("doc_id", "item_id").agg(
        F.count_distinct("first", "end").alias("passages"), F.min("edits").alias("edits"),
        F.min("first").alias("first"), F.max("end").alias("end"))
