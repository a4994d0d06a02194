"""Log-probabilities of texts under a probabilistic suffix tree over words.

A text is a sequence of words and one end. Each word depends on the longest run
of words before it that the tree holds as a context. A context enters the tree
if it is frequent enough and predicts the next word differently from the
context without its first word, by a divergence test. What a context has not
seen is left to the shorter one, down to the word frequencies, which keep a
share for words never seen.

A context with its next word needs the same count in a corpus of any size, so the
tree grows with the corpus and stays in Spark. The log-probability of a text is
a sum over its runs of words: each run adds what it changes against the runs
inside it. Words and runs of a fixed share of all tokens go to every task, and
the others meet their values in groups, each a range of keys. A filter sized by the
tree spares the groups most runs that the tree lacks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.keys import MULTIPLIER, key_filter, maybe_among, mix
from chorus.llm.batches import pieces
from chorus.llm.hashing import distinct, folded, span_hashes, word_bounds
from chorus.session import discard, saved

#: Least count of a context with its next word.
LEAST_COUNT = 4
#: Contexts stop growing when longer ones could raise the log10 probability of a token by no more than this.
LEAST_LEFT = 5e-3
#: Taken off each count in the tree and left to the shorter context.
DISCOUNT = 0.5
#: Words and runs of at least this share of all tokens go to every task: half a million of each length at most.
COMMON_SHARE = 2e-6
#: The other words and runs meet their values in so many turns, each for a share of the texts, so that only a share is on disk.
TURNS = 4
#: Texts whose rare words and runs are summed together, as a power of two.
BLOCK_BITS = 12
#: Bytes of text handled together, so few that the work arrays stay in a core's cache.
TOGETHER = 1 << 18
#: Tokens whose runs a task counts before it hands them on.
RUNS_TOGETHER = 1 << 20
#: Bytes of text for each group of runs that are counted together.
GROUP_BYTES = 1 << 23
#: The end of a text, as a word hash; a hash of a real word is never 0 but by a chance of one in 2**64.
END = 0
#: What tasks hand on of runs, as bytes of these types: counted runs, and half the keys of runs one word longer.
PACKED = {"context": np.int64, "rest": np.int64, "n": np.int32, "train": np.int32, "longer": np.uint32}
#: The same for the values of words and runs, and for the place of a text in its block.
VALUES = {"known": np.int32, "base": np.float64, "log10": np.float64}
TYPES = PACKED | VALUES | {"word": np.uint64, "count": np.int64, "place": np.uint16}


def tokens_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, an end after each text, and the text that each token is from."""
    gap = np.array([32], np.uint8)
    parts = [folded(t) for t in texts]
    codes = np.concatenate([x for p in parts for x in (p, gap)])
    starts, ends = word_bounds(codes)
    size = np.diff(np.searchsorted(starts, np.cumsum([len(p) + 1 for p in parts])), prepend=0)
    doc = np.repeat(np.arange(len(texts)), size + 1)
    hashes = np.full(len(doc), END, np.int64)
    hashes[np.arange(len(starts)) + np.repeat(np.arange(len(texts)), size)] = span_hashes(codes, starts, ends).view(np.int64)
    return hashes, doc


def run_key(context: np.ndarray, rest: np.ndarray, length: int) -> np.ndarray:
    """The key of a run of ``length`` words, from those of it without its last and without its first word."""
    return mix(context.view(np.uint64) * np.uint64(MULTIPLIER) + rest.view(np.uint64) + np.uint64(length))


def runs(words: np.ndarray, doc: np.ndarray, size: int) -> list[np.ndarray]:
    """For each length up to ``size``, a key of the run of words that ends at each token (0: it would leave the text)."""
    keys = [words.view(np.uint64)]
    for length in range(2, size + 1):
        longer = run_key(np.r_[np.uint64(0), keys[-1][:-1]], keys[-1], length)
        longer[:length - 1] = 0
        longer[length - 1:][doc[length - 1:] != doc[:max(0, len(doc) - length + 1)]] = 0
        keys.append(longer)
    return [k.view(np.int64) for k in keys]


def before(keys: np.ndarray) -> np.ndarray:
    """The run that ends one token earlier."""
    return np.r_[0, keys[:-1]]


def _sums(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where each distinct key stands, by ascending key, and the sums of its counts."""
    order = np.argsort(keys)
    ranked = keys[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]][:len(keys)])
    return order[first], *(np.add.reduceat(c[order], first, dtype=np.result_type(c, np.int64)) if len(keys) else c for c in counts)


def _group_of(keys: np.ndarray, groups: int) -> np.ndarray:
    """The group of each key; a group is a range of keys."""
    return (((keys >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)).astype(np.min_scalar_type(groups))


def _dealt(group: np.ndarray, groups: int, **columns: np.ndarray) -> dict[str, pa.Array]:
    """The bytes of each column for each group, given the ascending groups of its values."""
    bounds = np.searchsorted(group, np.arange(groups + 1))
    typed = {name: values.astype(TYPES[name]) for name, values in columns.items()}
    return {name: pa.Array.from_buffers(pa.binary(), groups, [
        None, pa.py_buffer((bounds * c.itemsize).astype(np.int32)), pa.py_buffer(c)]) for name, c in typed.items()}


def _joined(table: pa.Table, column: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), TYPES[column])


def _packed(frequent: Broadcast | None, length: int, groups: int):
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of ``length`` words that may be frequent, with their counts, and half the key of each run one word longer."""
        parts, size = [], 0
        for batch in pieces(batches, 2000, TOGETHER):
            words, doc = tokens_of(batch.column("text").to_pylist())
            train = ~np.array(batch.column("held_out").to_pylist(), bool)[doc]
            keys = runs(words, doc, length + 1)
            here, longer = keys[-2:]
            kept = np.ones(len(here), bool) if frequent is None else maybe_among(frequent.value, here) & (here != 0)
            at = np.flatnonzero(kept)
            context, rest = (before(keys[-3]), keys[-3]) if length > 1 else (np.zeros_like(here), here)
            parts.append((here[at], context[at], rest[at], train[at],
                          longer[kept & np.r_[False, kept[:-1]] & train & (longer != 0)]))
            size += len(words)
            if size >= RUNS_TOGETHER:
                yield _pack(parts, groups)
                size = 0
        if parts:
            yield _pack(parts, groups)
    return packed


def _pack(parts: list[tuple[np.ndarray, ...]], groups: int) -> pa.RecordBatch:
    here, context, rest, train, longer = map(list, zip(*parts))
    parts.clear()
    here = np.concatenate(here).view(np.uint64)
    at, n, train = _sums(here, np.ones(len(here), np.int32), np.concatenate(train))
    group, context, rest = _group_of(here[at], groups), np.concatenate(context)[at], np.concatenate(rest)[at]
    # Runs with the same context stand together, which makes them small once compressed.
    order = np.argsort(context)
    order = order[np.argsort(group[order], kind="stable")]
    counted = _dealt(group[order], groups, context=context[order], rest=rest[order], n=n[order], train=train[order])
    longer = np.sort(np.concatenate(longer).view(np.uint64))
    # More copies than make a run frequent tell nothing.
    longer = longer[np.r_[np.ones(LEAST_COUNT, bool), longer[LEAST_COUNT:] != longer[:-LEAST_COUNT]][:len(longer)]]
    return pa.RecordBatch.from_pydict(
        {"group": pa.array(np.arange(groups))} | counted | _dealt(_group_of(longer, groups), groups, longer=longer))


def _unpacked(length: int):
    def unpacked(group: pa.Table) -> pa.Table:
        """Counts of the runs of a group, and with a count of 0 the half keys of longer runs that may be frequent."""
        context, rest, n, train, longer = (_joined(group, c) for c in PACKED)
        run = run_key(context, rest, length).view(np.int64) if length > 1 else rest
        at, n, train = _sums(run, n, train)
        if length > 1:
            often = n >= LEAST_COUNT
            at, n, train = at[often], n[often], train[often]
        longer = np.sort(longer)
        longer = distinct(longer[LEAST_COUNT - 1:][longer[LEAST_COUNT - 1:] == longer[:1 - LEAST_COUNT]]).astype(np.int64)
        none = np.zeros_like(longer)
        return pa.table({name: np.r_[x, y] for name, x, y in (
            ("run", run[at], longer), ("context", context[at], none), ("rest", rest[at], none), ("n", n, none), ("train", train, none))})
    return unpacked


def count_runs(texts: DataFrame, frequent: Broadcast | None, length: int, groups: int) -> DataFrame:
    """A saved table (run, context, rest, n, train) of the runs of ``length`` words in texts (text, held_out).

    ``frequent`` is a filter of the runs to count, None for all single words;
    of longer runs, those with ``LEAST_COUNT`` are returned. Rows whose n is 0 are
    keys for the filter of the next length. Most runs are rare, so a run goes to
    other tasks as half a key first, and whole only once it may be frequent.
    """
    packed = texts.select("text", "held_out").mapInArrow(
        _packed(frequent, length, groups), "group long, " + ", ".join(f"{c} binary" for c in PACKED))
    return saved(packed.groupBy("group").applyInArrow(_unpacked(length), "run long, context long, rest long, n long, train long"), "runs")


def _next_filter(counted: DataFrame) -> Broadcast:
    return counted.sparkSession.sparkContext.broadcast(key_filter(counted.where(F.col("n") == 0).select("run")))


def train_tree(texts: DataFrame, words: DataFrame, tokens: int, frequent: Broadcast, groups: int) -> tuple[list[DataFrame], int]:
    """Tables (run, n, value) of a suffix tree from texts, given (word, train, log10) of their words; and its longest context.

    ``frequent`` is a filter of the runs of two words that may be frequent.

    Contexts grow by a word at a time, until all that longer ones could still add
    to the log10 probability of the texts is below ``LEAST_LEFT`` a token.

    ``value`` is what a run adds to the log10 probability of a text: as a context
    with its next word, and as a context of whatever follows. A run may have
    several rows, whose values add up; ``n`` is its count in the texts.
    """
    tree = []
    known = words.where(F.col("train") >= LEAST_COUNT).select(
        F.col("word").alias("run"), F.col("train").alias("n"), "log10")
    n, total, chance, shorter, log10 = map(F.col, ("n", "total", "chance", "shorter", "log10"))
    for length in count(1):
        counted = count_runs(texts, frequent, length + 1, groups)
        found = saved(counted.where(n > 0).drop("train").join(known.select(F.col("run").alias("context"), n.alias("total")), "context")
                      .join(known.select(F.col("run").alias("rest"), log10.alias("shorter")), "rest")
                      .select("run", "context", "n", "total", "shorter", F.log10((n - DISCOUNT) / total).alias("chance")),
                      "next-words")
        by = found.groupBy("context").agg(
            F.first("total").alias("total"), F.sum("n").alias("n"), F.count("*").alias("adds"),
            F.sum(F.pow(F.lit(10.0), "chance")).alias("chance"), F.sum(F.pow(F.lit(10.0), "shorter")).alias("shorter"),
            F.sum(n * (chance - shorter)).alias("gain"), (-F.sum(n * chance)).alias("open"))
        # What the seen words leave goes to all others, in the proportions of the shorter context.
        by = by.withColumn("weight", F.log10(F.greatest(1 - chance, F.lit(1e-9)) / F.greatest(1 - shorter, F.lit(1e-9))))
        gain = (F.col("gain") + F.greatest(total - n, F.lit(0)) * F.col("weight")) * math.log(10)
        contexts = saved(by.where(gain > 0.5 * F.col("adds") * F.log(total.cast("double")))
                         .select("context", "total", "weight"), "contexts")
        # A context that fails the test predicts as the shorter one does, also for longer contexts.
        rated = found.join(contexts.select("context", "weight"), "context", "left")
        tree.append(saved(contexts.select(F.col("context").alias("run"), total.alias("n"), F.col("weight").alias("value"))
                          .unionByName(rated.where(F.col("weight").isNotNull())
                                       .select("run", "n", (chance - shorter - F.col("weight")).alias("value"))), "tree"))
        # Where the next word is certain, more words before it tell nothing.
        left = by.where(F.col("adds") > 1).agg(F.sum("open")).first()[0] or 0
        if left <= LEAST_LEFT * tokens:
            discard(known, counted, found, contexts)
            return tree, length
        frequent = _next_filter(counted)
        longer = saved(rated.select("run", "n", F.when(F.col("weight").isNull(), shorter).otherwise(chance).alias("log10")),
                       "frequent-runs")
        discard(known, counted, found, contexts)
        known = longer


def _ranked_values(group: pa.Table) -> pa.Table:
    """The distinct words and runs of a group, their largest counts and the sums of their values, in one row."""
    word = group["word"].to_numpy().view(np.uint64)
    first, *sums = _sums(word, *(group[c].to_numpy() for c in VALUES))
    n = np.zeros(len(first), np.int64)
    np.maximum.at(n, np.searchsorted(word[first], word), group["n"].to_numpy())
    columns = {"word": word[first], "count": n} | dict(zip(VALUES, sums))
    return pa.table({"group": group["group"][:1]} | {c: [x.astype(TYPES[c]).tobytes()] for c, x in columns.items()})


def _common(least: float):
    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words and runs that occur at least so often."""
        for batch in batches:
            table = pa.Table.from_batches([batch])
            at = np.flatnonzero(_joined(table, "count") >= least)
            yield pa.RecordBatch.from_pydict(
                {"word": _joined(table, "word").view(np.int64)[at]} | {c: _joined(table, c)[at] for c in VALUES})
    return common


def _asked(groups: int):
    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rare words and runs of each block of texts, by group."""
        for batch in batches:
            blocks = batch.column("row").to_numpy() >> BLOCK_BITS
            for block in np.unique(blocks):
                part = batch.filter(pa.array(blocks == block))
                lists = part.column("rare").to_pylist()
                word = np.frombuffer(b"".join(lists), np.uint64)
                place = (part.column("row").to_numpy() & ((1 << BLOCK_BITS) - 1)).astype(np.uint16)
                place = np.repeat(place, [len(x) // word.itemsize for x in lists])
                order = np.argsort(word)
                word = word[order]
                found = pa.RecordBatch.from_pydict({"group": pa.array(np.arange(groups)), "block": pa.array(np.full(groups, block))}
                                                   | _dealt(_group_of(word, groups), groups, word=word, place=place[order]))
                yield found.filter(pc.greater(pc.binary_length(found.column("word")), 0))
    return asked


def _answered(asked: pa.Table, values: pa.Table) -> pa.Table:
    """For each block, the sums of the values that its texts have in this group."""
    names, word, place = _joined(values, "word"), _joined(asked, "word"), _joined(asked, "place")
    block = np.repeat(np.arange(asked.num_rows), pc.binary_length(asked["word"]).to_numpy() // 8)
    at = np.minimum(np.searchsorted(names, word), max(0, len(names) - 1))
    here = np.flatnonzero(names[at] == word) if len(names) else np.zeros(0, np.int64)
    texts = (block[here] << BLOCK_BITS) + place[here]
    first, *sums = _sums(texts, *(_joined(values, c)[at[here]] for c in VALUES))
    texts = texts[first]
    return pa.table({"block": asked["block"]} | _dealt(
        texts >> BLOCK_BITS, asked.num_rows, place=texts & ((1 << BLOCK_BITS) - 1), **dict(zip(VALUES, sums))))


def _block_sums(answers: pa.Table) -> pa.Table:
    """The sums of each text of a block."""
    first, *sums = _sums(place := _joined(answers, "place"), *(_joined(answers, c) for c in VALUES))
    row = (answers["block"][0].as_py() << BLOCK_BITS) + place[first].astype(np.int64)
    return pa.table({"row": row} | {f"rare_{c}": x.astype(float) for c, x in zip(VALUES, sums)})


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of documents (doc_id, text, held_out), one row for each row.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (those seen
    in training), train_tokens, base_score (log10 probability by smoothed word
    frequencies) and score (by the suffix tree). All words that training did not
    see count as one unknown word. Null texts count as empty; only rows whose
    held_out is false are learned from. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(True)).alias("held_out"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    counted = count_runs(texts, None, 1, groups)
    words = counted.where(F.col("n") > 0).select(F.col("run").alias("word"), "n", "train")
    seen = F.col("train")
    totals = words.agg(F.sum("n"), F.sum(seen), *(F.count(F.when(test, 1)) for test in (seen > 0, seen == 1, seen == 2))).first()
    all_tokens, tokens, vocabulary, once, twice = (int(x or 0) for x in totals)
    # What is taken off every count is the share of unknown words; once and twice seen words tell how much.
    off = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
    unknown = off * vocabulary / max(1, tokens) if vocabulary else 1.0
    rated = saved(words.select(
        "word", "n", "train", (seen > 0).cast("int").alias("known"),
        F.log10((seen + 1) / F.lit(float(tokens + vocabulary + 1))).alias("base"),
        F.log10(F.when(seen > 0, (seen - off) / F.lit(float(max(1, tokens)))).otherwise(unknown)).alias("log10")), "word-scores")
    frequent = _next_filter(counted)
    discard(counted)
    levels, longest = train_tree(texts.where(~F.col("held_out")), rated.select("word", "train", "log10"), tokens, frequent, groups)
    tree = reduce(DataFrame.unionByName, levels)
    in_tree = key_filter(tree)
    # Words and runs are one table from here on; runs count only for the score.
    none = F.lit(0.0)
    group = F.shiftrightunsigned(F.shiftrightunsigned("word", 32) * groups, 32)
    weighed = rated.select("word", "n", "known", "base", "log10").unionByName(tree.select(
        F.col("run").alias("word"), "n", F.lit(0).alias("known"), none.alias("base"), F.col("value").alias("log10")))
    values = saved(weighed.withColumn("group", group).groupBy("group").applyInArrow(
        _ranked_values, "group long, word binary, count binary, known binary, base binary, log10 binary"), "ranked-values")
    discard(rated, *levels)
    common = values.drop("group").mapInArrow(
        _common(COMMON_SHARE * all_tokens), "word long, known int, base double, log10 double").toArrow()
    names = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(names)
    shared = spark.sparkContext.broadcast((in_tree, names[order], [common[c].to_numpy()[order] for c in VALUES]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over the common words and runs of each text, and all others as bytes."""
        in_tree, names, values = shared.value
        for batch in pieces(batches, 2000, TOGETHER):
            n = batch.num_rows
            words, doc = tokens_of(batch.column("text").to_pylist())
            size = np.bincount(doc, minlength=n)
            found, owner = [words], [doc]
            for keys in runs(words, doc, longest + 1)[1:]:
                at = np.flatnonzero(keys)
                at = at[maybe_among(in_tree, keys[at])]
                found.append(keys[at])
                owner.append(doc[at])
            words, doc = np.concatenate(found).view(np.uint64), np.concatenate(owner).astype(np.uint16)
            order = np.argsort(words)  # neighbours are looked up fast
            words, doc = words[order], doc[order]
            at = np.minimum(np.searchsorted(names, words), max(0, len(names) - 1))
            here = names[at] == words if len(names) else np.zeros(len(words), bool)
            sums = [np.bincount(doc[here], v[at[here]], n).astype(float) for v in values]
            rare, doc = words[~here], doc[~here]
            order = np.argsort(doc, kind="stable")
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ("doc_id", "held_out")), pa.array(size), *map(pa.array, sums),
                 *_dealt(doc[order], n, word=rare[order]).values()],
                ["doc_id", "held_out", "n_tokens", *VALUES, "rare"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    scored = []
    for turn in range(TURNS):
        parts = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(TURNS)) == turn).mapInArrow(
            read, f"doc_id {id_type}, held_out boolean, n_tokens long, known double, base double, log10 double, rare binary")
        parts = saved(parts.withColumn("row", F.monotonically_increasing_id()), "text-sums")
        asked = parts.select("row", "rare").mapInArrow(_asked(groups), "group long, block long, word binary, place binary")
        rare = (asked.groupBy("group").cogroup(values.drop("count").groupBy("group"))
                .applyInArrow(_answered, "block long, place binary, known binary, base binary, log10 binary")
                .groupBy("block").applyInArrow(_block_sums, "row long, rare_known double, rare_base double, rare_log10 double"))
        scored.append(saved(parts.drop("rare").join(rare, "row", "left"), "rare-sums"))
        discard(parts)
    discard(values)
    known, base, score = (F.col(c) + F.coalesce(f"rare_{c}", F.lit(0.0)) for c in VALUES)
    return reduce(DataFrame.unionByName, scored).select(
        "doc_id", "held_out", "n_tokens", known.cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), score.alias("score"))
