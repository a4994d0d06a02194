"""Repeated passages, token alignment and ranked search, compared with plain Python on small rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer
import sentencepiece

from chorus.llm import ranked_search, repeated_spans, token_alignment

from conftest import data_dir

BLANK = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def table(spark, texts, **more):
    """Documents 0, 1, ... with columns whose names clash with those that operators make."""
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, start int").repartition(3)


def sample_texts(spark, n=200):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").orderBy("doc_id").limit(n)
    return [r.text for r in docs.select("text").collect()]


def plain_repeats(texts, width):
    """Kept words of each text, by counting every window."""
    words = [BLANK.findall(t or "") for t in texts]
    windows = Counter(tuple(w[k:k + width]) for w in words for k in range(len(w) - width + 1))
    out = []
    for w in words:
        gone = {k + j for k in range(len(w) - width + 1) if windows[tuple(w[k:k + width])] > 1 for j in range(width)}
        out.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def assert_repeats(spark, texts, width):
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_spans.remove_repeats(table(spark, texts), width).collect()}
    assert got == dict(enumerate(plain_repeats(texts, width)))


def test_repeated_passages_on_documents(spark):
    assert_repeats(spark, sample_texts(spark), 35)


def test_repeated_passages_with_edits_loops_and_odd_texts(spark):
    """Made-up texts: passages shared with edits, words said over and over, texts that are one window long."""
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefghijklmnop") * rng.randint(1, 3)
    passage = [word() for _ in range(120)]
    texts = [None, "", " \t\n", "a", "ha " * 100, "ha " * 20, "Ha " * 21, "one two three " * 30, "x\x0by\x0cz w " * 15]
    for _ in range(40):
        part = passage[rng.randrange(60):][:rng.randint(10, 90)]
        for _ in range(rng.randint(0, 3)):
            part[rng.randrange(len(part))] = word()
        texts.append("  ".join([*(word() for _ in range(rng.randint(0, 30))), *part, *(word() for _ in range(rng.randint(0, 30)))]))
    texts += [" ".join(passage[:20]), " ".join(passage[:20]), " ".join(passage[:21]), " ".join(passage)]
    assert_repeats(spark, texts, 20)
    assert_repeats(spark, texts, 13)


def test_repeated_rows_repeat_each_other(spark):
    text = " ".join(f"w{k}" for k in range(20))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text + " end"), (None, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_words, r.text) for r in repeated_spans.remove_repeats(docs, 15).collect()), key=str)
    assert got == sorted([(1, 20, ""), (1, 20, ""), (None, 21, "end"), (None, 0, "")], key=str)
    assert repeated_spans.remove_repeats(docs.limit(0), 15).count() == 0
    with pytest.raises(ValueError):
        repeated_spans.remove_repeats(docs, repeated_spans.NODE)


def plain_search(texts, items, most):
    terms = [Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for t in texts]
    filled, total = sum(map(bool, terms)), sum(t.total() for t in terms)
    held = Counter(x for t in terms for x in t)
    out = []
    for item, text in items:
        wanted = set(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        found = []
        for doc, own in enumerate(terms):
            length = 50 + 50 * own.total() * filled // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * held[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 20 * length)) for t in wanted if own[t])
            found.append((-score, doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(found)[:most]) if score < 0]
    return out


@pytest.mark.parametrize("most", [1, 3, 50])
def test_search_equals_scoring_every_document(spark, most):
    texts = [None, "", "?! -", *sample_texts(spark), *["same words here"] * 70, "Café CAFÉ 12 café"]
    items = [(1, "same HERE"), (2, "café; 12"), (3, None), (4, "nowhere-to-be-found"),
             *((10 + k, texts[20 + k]) for k in range(15))]
    found = ranked_search.search(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"), most)
    assert sorted(tuple(r) for r in found.collect()) == sorted(plain_search(texts, items, most))


def test_search_without_ids_or_rows(spark):
    docs = spark.createDataFrame([(None, "rare word"), (1, "rare thing"), (2, "other"), (2, "other")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "rare"), (5, "rare"), (5, "other"), (5, "other")], "item_id long, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in ranked_search.search(docs, items).orderBy("rank").collect()] == [
        (5, 1, 2), (5, 2, 2), (5, 3, 1)]
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts, files):
    """Ids, groups and links by walking both sides of each text byte by byte."""
    bpe, model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    bpe.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    out, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(k, bytes(letters[c] for c in bpe.id_to_token(k))) for k in bpe.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(k, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode())
             for k in model.encode(text or "") for p in [model.id_to_piece(k)]]
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a, b = [], []
        ends = [{}, {}]
        for side, tokens in zip(ends, (a, b)):
            at = 0
            for k, piece in tokens:
                at += len(piece)
                side[at] = k
        common, links, groups = sorted(ends[0].keys() & ends[1].keys()), [], []
        for low, high in zip([0, *common], common):
            parts = []
            for side in ends:
                parts.append(",".join(str(k) for at, k in side.items() if low < at <= high))
            groups.append("|".join(parts))
            links.append((ends[0][high], ends[1][high]))
        counts.update(links)
        out.append((len(a), len(b), ";".join(groups), links))
    best = {}
    for (a, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(a, b, len(links), groups, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
            for a, b, groups, links in out]


@pytest.mark.parametrize("share", [0, 1e-3, 2])
def test_alignment_equals_walking_both_sides(spark, files, monkeypatch, share):
    """All links common, some, or none: the counts are the same."""
    monkeypatch.setattr(token_alignment, "COMMON_SHARE", share)
    texts = [None, "", " ", "a", "\n", "two  spaces ", "▁ is a space to one side", "<|endoftext|></s> is text", "naïve café 日本語 😀 \x00",
             "don't " * 50, *sample_texts(spark, 60)]
    aligned = token_alignment.align_documents(table(spark, texts), *files)
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.count_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum").collect()}
    assert got == dict(enumerate(plain_alignment(texts, files)))


def test_alignment_of_no_and_repeated_rows(spark, files):
    docs = spark.createDataFrame([(None, "word"), (3, "word"), (3, "word")], "doc_id long, text string")
    counted = token_alignment.count_links(token_alignment.align_documents(docs, *files))
    assert {r.count_sum // r.n_links for r in counted.collect()} == {3} and counted.count() == 3
    assert token_alignment.count_links(token_alignment.align_documents(docs.limit(0), *files)).count() == 0


def test_byte_level_ids_equal_those_of_the_tokenizer_file(files):
    """Made-up words of random vocabulary entries are cut as the file's own merges cut them."""
    own = Tokenizer.from_file(files[0])
    own.encode_special_tokens = True
    with open(files[0], "rb") as f:
        ours = token_alignment.tokenizer(f.read())
    rng, entries = random.Random(1), [e for e in ours.entries if e]
    texts = [b"".join(rng.choices(entries, k=rng.randint(1, 5))).decode("utf-8", "ignore") for _ in range(20_000)]
    assert ours.encode(texts) == [x.ids for x in own.encode_batch([" " + t for t in texts], add_special_tokens=False)]
