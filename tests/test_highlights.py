"""Busy stretches of chat on a few made-up minutes."""

from __future__ import annotations

from datetime import datetime, timedelta

from chorus.operators.highlights import highlights
from chorus.session import use_utc


def test_busy_minutes_join_into_runs(spark):
    use_utc(spark)
    start = datetime(2026, 1, 1, 12)
    sizes = {0: 9, 5: 10, 6: 20, 7: 9, 40: 100, 41: 30, 80: 10}
    rows = [(start + timedelta(minutes=m, seconds=i % 60), f"goal minute{m}" if i % 2 else "goal") for m, n in sizes.items()
            for i in range(n)] + [(None, "goal")]
    df = spark.createDataFrame(rows, "timestamp timestamp, comment string")
    got = {(r.comments, r.peak_comments): r for r in highlights(df).collect()}
    # Minute 41 has 30 comments and a mean of 100 / 30 before it, as 40 has left minute 7 behind.
    assert set(got) == {(30, 20), (130, 100), (10, 10)}
    words = [tuple(w) for w in got[130, 100].top_words]
    assert words == [("goal", 130), ("minute40", 50), ("minute41", 15)]
    run = got[30, 20]
    assert (run.end_at - run.start_at, run.peak_minute - run.start_at) == (timedelta(minutes=2), timedelta(minutes=1))


def test_no_comments(spark):
    assert highlights(spark.createDataFrame([], "timestamp timestamp, comment string")).collect() == []
