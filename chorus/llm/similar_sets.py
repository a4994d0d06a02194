"""Groups of documents whose word n-gram sets have a high Jaccard similarity.

The candidate step is a prefix filter. All word runs have one order, from rare to
common. Of two sets with similarity ``s``, each holds at least ``s`` times its own
size in common with the other, so their rarest runs, a share of ``1 - s`` and one
more, can't be all different. These are a set's signatures, and no pair of similar
sets is missed whatever the order. The order goes by how frequent the run's words are:
a run of rare words is hardly ever in two texts by chance, in a collection of any size.

Sets of similar size that share a signature form a candidate group. Some only have
a common phrase, so a group is first compared by sketches that can never tell similar
sets apart; the groups that these links connect are then compared exactly. Both
times blocks of bounded size meet, and only enough links to connect what is
linked leave the task, so neither groups nor pairs are gathered or written out
whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.keys import possibly_in
from chorus.llm.batches import pieces
from chorus.llm.hashing import folded, mix, shingles, span_hashes, word_bounds, word_hashes, word_runs
from chorus.operators.graphs import connected_components
from chorus.session import discard, saved

#: Upper end over lower end of each band of set sizes.
BAND = 1.5
#: Words are counted in so many cells (a power of two), by hash.
WORD_CELLS = 1 << 16
#: Members and sets of one block; two blocks are compared in one task at a time.
BLOCK_MEMBERS, BLOCK_SETS = 200_000, 512


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(WORD_CELLS - 1)).astype(np.int64)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(cell, n): how many words of all batches fall into each cell."""
    counts = np.zeros(WORD_CELLS, np.int64)
    for batch in pieces(batches):
        for text in batch.column("text").to_pylist():
            codes = folded(text)
            counts += 0 if not len(codes) else np.bincount(_cells(span_hashes(codes, *word_bounds(codes))), minlength=WORD_CELLS)
    filled = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["cell", "n"])


def word_commonness(texts: DataFrame) -> np.ndarray:
    """For each cell of words, 16 times the binary logarithm of its words' number in all texts, rounded."""
    rows = texts.select("text").mapInArrow(_word_counts, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(WORD_CELLS, np.int64)
    common[rows["cell"].to_numpy()] = np.round(16 * np.log2(rows["n"].to_numpy() + 1.0))
    return common


def from_rare_to_common(text: str | None, words: int, common: np.ndarray) -> np.ndarray:
    """The shingles of a text, those of rare words first; any two texts have their common shingles in the same order."""
    hashes = word_hashes(text)
    runs = word_runs(hashes, words)
    sums = np.r_[0, np.cumsum(common[_cells(hashes)])]
    width = len(hashes) - len(runs) + 1
    runs = runs[np.lexsort((runs, sums[width:] - sums[:-width]))] if len(runs) else runs
    return runs[np.r_[True, runs[1:] != runs[:-1]]] if len(runs) else runs


def signatures(members: np.ndarray, percent: int) -> np.ndarray:
    """The first members of an ordered set, one of which any set with a similarity of ``percent`` / 100 has among its own."""
    return members[:len(members) * (100 - percent) // 100 + 1]


def sketch(members: np.ndarray) -> bytes:
    """The set's size, and for each of a power of two of cells whether it holds an odd number of members.

    Two sets differ in at least as many members as their sketches do in cells.
    """
    cells = 1 << max(7, (len(members) - 1).bit_length())
    odd = np.bincount((members & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.uint64(len(members)).tobytes() + np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _profiles(words: int, percent: int, common: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sizes, keys, lists, sketches = [], [], [], []
            for text in batch.column("text").to_pylist():
                members = from_rare_to_common(text, words, common.value)
                sizes.append(len(members))
                keys.append(members.sum(dtype=np.uint64) ^ mix(members ^ np.uint64(words)).sum(dtype=np.uint64))
                lists.append(signatures(members, percent))
                sketches.append(sketch(members))
            offsets = np.r_[0, np.cumsum([len(x) for x in lists])].astype(np.int32)
            values = np.concatenate(lists).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.array(keys, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "signatures", "sketch"])
    return run


def connecting_links(similar: np.ndarray, first: int) -> list[tuple[int, int]]:
    """Links that connect all places joined by chains of similar pairs.

    The ``first`` places form one block and the rest another, whose pairs alone
    count; without a rest, all pairs of the one block do.
    """
    if first < len(similar):
        similar[:first, :first] = similar[first:, first:] = False
    out, fresh = [], np.ones(len(similar), bool)
    for root in range(len(similar)):
        if not fresh[root]:
            continue
        fresh[root] = False
        todo = [root]
        while todo:
            at = todo.pop()
            found = np.flatnonzero(similar[at] & fresh)
            fresh[found] = False
            out += [(at, int(x)) for x in found]
            todo += found.tolist()
    return out


def maybe_similar(sketches: list[bytes], percent: int) -> np.ndarray:
    """For each pair, False only if the sketches prove the sets less similar than ``percent`` / 100."""
    parts = [np.frombuffer(x, np.uint64) for x in sketches]
    sizes, least = np.array([x[0] for x in parts]).astype(np.int64), min(len(x) for x in parts) - 1
    cells = np.stack([np.bitwise_xor.reduce(x[1:].reshape(-1, least), axis=0) for x in parts])
    differ = np.concatenate([np.bitwise_count(cells[k:k + 32, None] ^ cells[None]).sum(axis=2, dtype=np.int64)
                             for k in range(0, len(cells), 32)])
    return (100 + percent) * differ <= (100 - percent) * (sizes[:, None] + sizes[None, :])


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each pair, whether the sets have a Jaccard similarity of ``percent`` / 100 or more."""
    sizes = np.array([len(x) for x in sets])
    members, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(members, kind="stable")
    members, owner = members[order], owner[order]
    new = np.r_[True, members[1:] != members[:-1]]
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = np.cumsum(new[shared]) - 1, owner[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + width + 1, width))
    for start, end in zip(edges[:-1], edges[1:]):
        has = np.zeros((len(sets), width), np.float32)
        has[owner[start:end], column[start:end] % width] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None, :] - common
    return (100 * common.astype(np.int64) >= percent * union.astype(np.int64)) & (common > 0)


def _compare(similar: Callable[[list], np.ndarray]):
    def rows(batches: Iterator[pa.RecordBatch]):
        for batch in pieces(batches, 200):
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        src, dst = [], []
        for _, block in groupby(rows(batches), key=lambda r: r[:3]):
            ids, values, first = [], [], 0
            for _, left, _, own, doc_id, value in block:
                ids.append(doc_id)
                values.append(value)
                first += own == left
            if len(ids) > 1:
                for a, b in connecting_links(similar(values), first):
                    src.append(ids[a])
                    dst.append(ids[b])
            if len(src) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])
                src, dst = [], []
        yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])
    return run


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for documents (doc_id, text).

    Documents are linked when their sets of ``words``-word runs have a Jaccard
    similarity of ``percent`` / 100 or more; ``component_id`` is the least
    doc_id reachable by links. A text with fewer words is one run; a text
    without words, or null, has no runs and no links. Repeated rows are copies
    of each other; rows whose doc_id is null keep their size and get a null
    component. Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    common = docs.sparkSession.sparkContext.broadcast(word_commonness(texts))
    signed = saved(texts.mapInArrow(_profiles(words, percent, common),
                                    "doc_id long, n_shingles long, set_key long, signatures array<long>, sketch binary"), "set-signatures")
    profiles = saved(signed.drop("signatures"), "set-profiles")
    # Equal sets go by their key, and by the least of their documents once candidates are found.
    known = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    equal = saved(profiles.where(known).groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("least")), "equal-sets")
    signatures_of = signed.where(known).select("set_key", F.explode("signatures").alias("signature"))
    # Similar sets have a band in common: that of the larger one's size.
    bands = F.sequence(*(F.floor(F.log(F.col("n_shingles") * most) / math.log(BAND)) for most in (1.0, 100.1 / percent)))
    # Signatures that the same sets share make one group, named by its least and greatest set and its size.
    sharing = Window.partitionBy("signature")
    low, high = F.min("set_key").over(sharing), F.max("set_key").over(sharing)
    candidates = (signatures_of.select("set_key", low.alias("low"), high.alias("high"), F.count("*").over(sharing).alias("n"))
                  .where(F.col("low") != F.col("high"))
                  .select("set_key", F.xxhash64("low", "high", "n").alias("candidate")).distinct()
                  .join(equal, "set_key")
                  .select(F.col("least").alias("doc_id"), F.explode(bands).alias("band"), "candidate")
                  .select("doc_id", F.xxhash64("candidate", "band").alias("candidate")).distinct())
    candidates = saved(candidates, "candidates")
    discard(signed)
    sizes = profiles.select("doc_id", "n_shingles").dropDuplicates(["doc_id"])
    hints = compared(candidates, sizes, profiles.select("doc_id", "sketch"), percent,
                     lambda sketches: maybe_similar(sketches, percent))
    groups = saved(connected_components(hints).withColumnRenamed("node", "doc_id").withColumnRenamed("component", "candidate"), "groups")
    discard(candidates, hints)
    links = compared(groups, sizes, texts, percent,
                     lambda group: similar_pairs([shingles(t, words) for t in group], percent))
    merged = connected_components(links)
    discard(groups, links)
    classes = (equal.join(merged, equal["least"] == merged["node"], "left")
               .select("set_key", "n_shingles", F.coalesce("component", "least").alias("linked")))
    keyed = profiles.drop("sketch")
    return (keyed.join(classes, ["set_key", "n_shingles"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("linked", "doc_id")).alias("component_id")))


def compared(groups: DataFrame, sizes: DataFrame, values: DataFrame, percent: int,
             similar: Callable[[list], np.ndarray]) -> DataFrame:
    """(src, dst) links that connect the similar documents of each group (doc_id, candidate).

    ``similar`` compares all pairs of a list of values, which come from the
    second column of ``values``. A group that is too large for one block is cut
    by set size, then by hash. A block meets itself, the later blocks of its
    size class, and those of the next class; sets two classes apart cannot be
    similar.
    """
    ratio = 1.001 * math.log(100 / percent)
    sized = groups.join(sizes, "doc_id")
    blocks_needed = F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_MEMBERS, F.count("*") / BLOCK_SETS)).cast("int")
    large = sized.groupBy("candidate").agg(blocks_needed.alias("n")).where(F.col("n") > 1).select("candidate", F.lit(1).alias("large"))
    sized = saved(sized.join(large, "candidate", "left").withColumn(
        "class", F.when(F.col("large") == 1, F.floor(F.log("n_shingles") / ratio)).otherwise(0).cast("int")), "sized")
    blocks = saved(sized.groupBy("candidate", "class").agg(blocks_needed.alias("n")), "block-counts")

    def near(step, name):
        return blocks.select("candidate", (F.col("class") - step).alias("class"), F.col("n").alias(name))

    dealt = (sized.join(blocks, ["candidate", "class"])
             .join(near(1, "above"), ["candidate", "class"], "left")
             .join(near(-1, "below"), ["candidate", "class"], "left")
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("n")).cast("int")))

    def number(step, block):
        """A block's number holds its class, so that numbers of one group are distinct and ordered."""
        return (F.col("class") + step).cast("long") * F.lit(1 << 32) + block

    def every(n):
        return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    own = number(0, F.col("block"))
    meets = F.concat(
        F.transform(every(F.col("n")), lambda b: F.struct(F.least(own, number(0, b)).alias("left"),
                                                          F.greatest(own, number(0, b)).alias("right"))),
        F.transform(every(F.col("above")), lambda b: F.struct(own.alias("left"), number(1, b).alias("right"))),
        F.transform(every(F.col("below")), lambda b: F.struct(number(-1, b).alias("left"), own.alias("right"))))
    places = saved(dealt.select("doc_id", "candidate", own.alias("own"), F.explode(meets).alias("pair")), "blocks")
    key = ["candidate", "left", "right"]
    column = values.columns[1]
    grouped = groups.select("doc_id").distinct()
    wanted = (values.where(possibly_in(F.col("doc_id"), grouped)).join(grouped, "doc_id", "left_semi")
              .dropDuplicates(["doc_id"]))
    links = saved(places.select("doc_id", "candidate", "own", "pair.*").join(wanted, "doc_id")
                  .select(*key, "own", "doc_id", column)
                  .repartition(*key).sortWithinPartitions(*key, F.when(F.col("own") == F.col("left"), 0).otherwise(1))
                  .mapInArrow(_compare(similar), "src long, dst long"), "links")
    discard(sized, blocks, places)
    return links
