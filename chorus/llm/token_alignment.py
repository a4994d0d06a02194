"""How two tokenizers cut the same texts, and which of their ids go together.

Both tokenizers cover the same bytes, so each token's start finds the token of
the other side that covers it, by an as-of merge keyed by document. The pairs of
both directions are all overlaps. Where two overlapping tokens end together, a
group of tokens ends on both sides, and the two are linked. Ids that are often
linked all over a corpus stand for the same text.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.batches import pieces
from chorus.session import saved

#: How byte-level tokenizers cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text aligned together.
TOGETHER = 1 << 20
#: Linked id pairs of at least this share of all links go to every task: 250,000 at most.
COMMON_SHARE = 4e-6


@dataclass(frozen=True)
class Tokenizer:
    """``encode`` turns texts into ids, ``entries`` has the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    entries: list[bytes]


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def byte_level(content: bytes) -> Tokenizer:
    """A byte-level BPE tokenizer of a ``tokenizers`` JSON file, whose ids follow the order of merges."""
    import tiktoken

    file, letters = json.loads(content), byte_letters()
    special = {t["content"] for t in file["added_tokens"]}
    ranks = {bytes(letters[c] for c in entry): k for entry, k in file["model"]["vocab"].items() if entry not in special}
    entries = [b""] * (max(ranks.values()) + 1)
    for entry, k in ranks.items():
        entries[k] = entry
    ordinary = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return Tokenizer(lambda texts: [ordinary.encode_ordinary(" " + t) for t in texts], entries)


def pieces_of_text(content: bytes) -> Tokenizer:
    """A SentencePiece model; it puts a space before each text by itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    entries = [bytes([int(model.id_to_piece(k)[1:-1], 16)]) if model.is_byte(k)
               else model.id_to_piece(k).replace("▁", " ").encode() for k in range(model.get_piece_size())]
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), entries)


@lru_cache(maxsize=4)
def tokenizer(content: bytes) -> Tokenizer:
    """The tokenizer of a file's content, built once in each Python process."""
    return byte_level(content) if content.lstrip()[:1] == b"{" else pieces_of_text(content)


@lru_cache(maxsize=4)
def decimals(size: int, last: str) -> np.ndarray:
    """Each id with a comma behind it, then each with ``last`` behind it."""
    return np.array([f"{k}{mark}" for mark in (",", last) for k in range(size)], object)


def tokens(ids: list[list[int]], entries: list[bytes]) -> pd.DataFrame:
    """One row a token, in order: document, id, and its bytes' start and end, counted on from document to document."""
    sizes = np.array([len(e) for e in entries])
    flat = np.fromiter(chain.from_iterable(ids), np.int64, sum(map(len, ids)))
    end = np.cumsum(sizes[flat])
    return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [len(x) for x in ids]), "id": flat,
                         "start": end - sizes[flat], "end": end, "place": np.arange(len(flat))})


def overlaps(first: pd.DataFrame, second: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places of all overlapping tokens of two sides that cover the same bytes."""
    def covering(starts, side):
        found = pd.merge_asof(starts[["doc", "start", "place"]], side[["doc", "start", "place"]], on="start", by="doc",
                              suffixes=("", "_over"))
        return found["place"].to_numpy(), found["place_over"].to_numpy()

    a, over = covering(first, second)
    # Tokens that start together have met already.
    met = np.zeros(len(second), bool)
    met[over[first["start"].to_numpy() == second["start"].to_numpy()[over]]] = True
    b, under = covering(second[~met], first)
    return np.r_[a, under], np.r_[over, b]


def groups_text(first: pd.DataFrame, second: pd.DataFrame, a_last: np.ndarray, b_last: np.ndarray,
                sizes: tuple[int, int], docs: int) -> list[str]:
    """For each document its groups as ``a1,a2|b1;a3|b2,b3``, given the last tokens of every group in order."""
    out = np.empty(len(first) + len(second), object)
    for side, last, others, size, mark in ((first, a_last, np.r_[0, b_last + 1], sizes[0], "|"),
                                           (second, b_last, a_last + 1, sizes[1], ";")):
        ends = np.zeros(len(side), np.int64)
        ends[last] = 1
        group = np.cumsum(ends) - ends
        # Before a token stand all of its own side and the groups of the other side that come first.
        out[np.arange(len(side)) + others[group]] = decimals(size, mark)[side["id"].to_numpy() + ends * size]
    counts = sum(np.bincount(side["doc"], minlength=docs) for side in (first, second))
    edges = np.r_[0, np.cumsum(counts)].tolist()
    return ["".join(out[s:e].tolist())[:-1] for s, e in zip(edges[:-1], edges[1:])]


def _aligned(files: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = map(tokenizer, files.value)
        sizes = len(a.entries), len(b.entries)
        for batch in pieces(batches, size=TOGETHER):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = a.encode(texts), b.encode(texts)
            for k, text in enumerate(texts):
                whole = (" " + text).encode()
                if not text or any(b"".join(map(side.entries.__getitem__, own[k])) != whole for side, own in zip((a, b), ids)):
                    ids[0][k] = ids[1][k] = []
            first, second = tokens(ids[0], a.entries), tokens(ids[1], b.entries)
            at, over = overlaps(first, second)
            linked = first["end"].to_numpy()[at] == second["end"].to_numpy()[over]
            at, over = np.sort(at[linked]), np.sort(over[linked])
            doc, n = first["doc"].to_numpy()[at], len(texts)
            pairs = (doc * sizes[0] + first["id"].to_numpy()[at]) * sizes[1] + second["id"].to_numpy()[over]
            pairs, times = np.unique(pairs, return_counts=True)
            owner, pair = np.divmod(pairs, sizes[0] * sizes[1])
            links = pa.StructArray.from_arrays(
                [pa.array(x.astype(np.int32)) for x in (*np.divmod(pair, sizes[1]), times)], ["a", "b", "times"])
            offsets = np.r_[0, np.cumsum(np.bincount(owner, minlength=n))].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(np.bincount(x, minlength=n)) for x in (first["doc"], second["doc"], doc)),
                 pa.array(groups_text(first, second, at, over, sizes, n), pa.large_string()).cast(pa.string()),
                 pa.ListArray.from_arrays(pa.array(offsets), links)],
                ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])
    return run


def align_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Token groups and links of documents (doc_id, text), one row for each row.

    The paths name a byte-level BPE's JSON file and a SentencePiece model, in
    either order; both are read here and go to every task. A space is put before
    each text. Returns doc_id, n_a and n_b (tokens), n_groups, ``groups``
    (ids as ``a1,a2|b1;a3|b2,b3``) and ``links``: the id pairs that end together,
    with how many times they do. A text that is null or empty, or whose bytes a
    tokenizer does not give back, has no tokens. Special tokens in a text are
    plain text. Other columns are ignored. A task holds the tokens of about a
    megabyte of text, or of one longer text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    files = docs.sparkSession.sparkContext.broadcast([Path(p).read_bytes() for p in (path_a, path_b)])
    return docs.select("doc_id", "text").mapInArrow(
        _aligned(files), f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, "
                                  "links array<struct<a: int, b: int, times: int>>")


def count_links(aligned: DataFrame) -> DataFrame:
    """Add what a whole corpus says about each document's links, in place of ``links``.

    n_links is their number. A pair's count is how many links of all documents
    hold it. ``n_best`` is how many of the document's links are the most counted
    ones of their b id, ties included; ``count_sum`` adds up the counts.
    """
    rows = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("row", F.explode("links").alias("link")).select("row", "link.*")
    counts = saved(links.groupBy("a", "b").agg(F.sum("times").alias("count")), "link-counts")
    top = counts.groupBy("b").agg(F.max("count").alias("top"))
    rated = saved(counts.join(top, "b").select("a", "b", "count", (F.col("count") == F.col("top")).alias("best")), "rated-links")
    everything = counts.agg(F.sum("count")).first()[0] or 0
    # Common pairs meet their counts in every task; only links of the others are dealt by pair.
    common = F.broadcast(rated.where(F.col("count") >= COMMON_SHARE * everything))
    rare = rated.where(F.col("count") < COMMON_SHARE * everything)
    sums = None
    for part in (links.join(common, ["a", "b"]), links.join(common, ["a", "b"], "left_anti").join(rare, ["a", "b"])):
        part = part.groupBy("row").agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                                       F.sum(F.col("times") * F.col("count")).alias("count_sum"))
        sums = part if sums is None else sums.unionByName(part)
    names = ["n_links", "n_best", "count_sum"]
    sums = sums.groupBy("row").agg(*(F.sum(n).alias(n) for n in names))
    return (rows.drop("links", *names).join(sums, "row", "left").drop("row")
            .withColumns({n: F.coalesce(n, F.lit(0)) for n in names}))
