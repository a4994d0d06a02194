"""The stored word index holds each term of a comment once, with its repeats counted."""

from __future__ import annotations

from collections import Counter

from chorus import schemas
from chorus.plans import search


def test_repeats_are_counted_a_few_texts_at_a_time(spark, tmp_path, monkeypatch):
    """Made-up comments; those without a term or a text leave no row."""
    monkeypatch.setattr(search, "TOGETHER", 2)
    comments = ["goal goal GOAL ref", "ref", "!!!", "", None, "what a goal", "a b a b a", "Café café"]
    search.build_index(spark.createDataFrame([("u", c, None) for c in comments], schemas.PROCESSED).coalesce(1), str(tmp_path))
    texts = {r.id: r.comment for r in spark.read.parquet(f"{tmp_path}/texts").collect()}
    found = {(texts[r.id], r.length, r.term): r["count"] for r in spark.read.parquet(f"{tmp_path}/postings").collect()}
    expected = {}
    for comment in filter(None, comments):
        words = [w for w in comment.lower().split(" ") if w.isalnum()]
        expected |= {(comment, len(words), w): n for w, n in Counter(words).items()}
    assert found == expected
