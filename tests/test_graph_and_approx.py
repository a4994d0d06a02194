"""Mention graph, approximate answers and writing systems against brute force."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np

from chorus import queries as q
from chorus.functions.text import STOP_WORDS
from conftest import data_dir

MENTION = re.compile(r"@(\w+)")


def _comments(root):
    import pandas as pd
    return pd.read_parquet(os.path.join(root, "chat_comments.parquet"))


def _edges(root):
    df = _comments(root)
    edges = set()
    for user, text in zip(df["username"], df["comment"]):
        if user is None or text is None:
            continue
        for h in re.findall(r"@([^\W]+)", text):
            edges.add((user, h))
    return edges


def test_components_match_union_find(spark):
    root = data_dir("sf0.01")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in _edges(root):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    got = {r.node: r.component for r in q.mention_graph_components(spark, root).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark):
    root = data_dir("sf0.001")
    edges = {(a, b) for a, b in _edges(root) if a != b}
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = Counter(a for a, _ in edges)
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        new = np.zeros(n)
        for a, b in edges:
            new[idx[b]] += rank[idx[a]] / out[a]
        dangling = sum(rank[idx[v]] for v in nodes if out[v] == 0)
        new = 0.15 / n + 0.85 * (new + dangling / n)
        if np.abs(new - rank).sum() < 1e-14:
            rank = new
            break
        rank = new
    got = {r.node: r for r in q.mention_rank(spark, root).collect()}
    assert set(got) == set(nodes)
    for v in nodes:
        assert abs(got[v].rank - rank[idx[v]]) <= 1e-3 * rank[idx[v]]
        assert got[v].out_degree == out[v]
    assert abs(sum(r.rank for r in got.values()) - 1.0) < 1e-6


def test_approx_top_words_within_bounds(spark):
    root = data_dir("sf0.01")
    df = _comments(root)
    exact = Counter(w for t in df["comment"].dropna() for w in t.split(" ")
                    if len(w) > 2 and w not in STOP_WORDS)
    total = sum(exact.values())
    got = q.approx_top_words(spark, root).collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    for r in got:
        assert abs(r.est_count - exact[r.word]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[19]
    must = {w for w, c in exact.items() if c > kth + 0.002 * total}
    assert must <= {r.word for r in got}


def test_approx_vocabulary_and_quantiles(spark):
    root = data_dir("sf0.01")
    df = _comments(root)
    vocab = {w for t in df["comment"].dropna() for w in t.split(" ")
             if len(w) > 2 and w not in STOP_WORDS}
    est = q.approx_vocabulary_size(spark, root).first().distinct_words
    assert abs(est - len(vocab)) <= 0.05 * len(vocab)
    lengths = sorted(len(t) for t in df["comment"].dropna())
    r = q.approx_length_quantiles(spark, root).first()
    n = len(lengths)
    for qv, val in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        ranks = [i for i, x in enumerate(lengths, 1) if x == val]
        assert ranks and min(abs(k - qv * n) for k in ranks) <= 0.01 * n + 1
    assert r.p50 <= r.p90 <= r.p99


def test_comment_scripts_on_known_letters(spark):
    from chorus.operators.scripts import comment_scripts
    from chorus import schemas
    # Texts in several writing systems, made up for the test.
    texts = ["hello", "שלום עולם", "привет", "漢字テスト", "ab αβ", ":fire: 123", "", None]
    df = spark.createDataFrame([("u", t, None) for t in texts], schemas.PROCESSED)
    got = {r.script: (r.comments, r.letters) for r in comment_scripts(df).collect()}
    assert got["Latin"] == (2, 11)
    assert got["Hebrew"] == (1, 8)
    assert got["Cyrillic"] == (1, 6)
    assert got["Greek"] == (1, 2)
    assert got["Han"] == (0, 2)
    assert got["Katakana"] == (1, 3)
    assert got["None"] == (2, 0)


def test_sampled_metrics_estimate(spark):
    r = q.sampled_hate_speech_metrics(spark, data_dir("sf0.1")).first()
    assert r.sampled_rows > 0
    assert abs(r.est_total - 200_000) < 0.15 * 200_000
