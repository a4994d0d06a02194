"""Near-duplicate groups against a comparison of every pair."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from chorus.functions.keys import possibly_in
from chorus.llm import similar_sets
from chorus.llm.similar_sets import similar_documents


def brute_force(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        w = "".join(c.lower() if c.isascii() else c for c in (text or "")).split()
        sets[doc_id] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    label = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if both and 100 * both >= percent * either and label[a] > label[b]:
                    label[a], changed = label[b], True
    return {d: (len(sets[d]), label[d]) for d in sets}


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, words, percent):
    rng = random.Random(words)
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "One"), (5, "one two"), (6, "é " * 9)]
    for _ in range(45):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 7, 12, 30, 80, 300]))]
        for _ in range(rng.choice([1, 2, 5])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9)}"
            rows.append((len(rows), "  ".join(copy)))
    df = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, class string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(df, words, percent).collect()}
    assert got == brute_force(rows, words, percent)
    assert len({c for _, c in got.values()}) < len(rows) - 10


def test_stock_phrases_alone_make_no_candidates(spark, monkeypatch):
    """Made-up texts, half of each stock phrases that many others hold too: none is worth a comparison but the one near-copy."""
    rng = random.Random(3)
    phrases = [" ".join(f"p{k}_{i}" for i in range(9)) for k in range(8)]
    rows = [(d, " ".join(x for k in rng.sample(range(8), 5) for x in (phrases[k], *(f"own{d}_{k}_{i}" for i in range(9)))))
            for d in range(150)]
    rows.append((150, rows[7][1] + " more"))
    found, saved = [], similar_sets.saved

    def noted(table, name):
        written = saved(table, name)
        if name == "candidates":
            found.extend(r.doc_id for r in written.collect())
        return written

    monkeypatch.setattr(similar_sets, "saved", noted)
    groups = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert groups == {d: 7 if d == 150 else d for d, _ in rows}
    assert set(found) == {7, 150}


def test_few_rows_without_a_match_reach_a_join(spark):
    """All rows whose key is in the table pass, and hardly any others; a table without rows lets none pass."""
    rows, keys = spark.range(20_000), spark.range(0, 20_000, 50)
    passed = {r.id for r in rows.where(possibly_in(F.col("id"), keys)).collect()}
    assert passed >= set(range(0, 20_000, 50)) and len(passed) < 1_000
    assert rows.where(possibly_in(F.col("id"), keys.where("id < 0"))).count() == 0


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
