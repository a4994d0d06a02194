"""Streaming jobs: restarts lose and repeat nothing; windows close on the watermark."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from chorus import schemas
from chorus.sources.topics import Topics
from chorus.streaming import jobs, upsert

ARROW_TOPIC_ROW = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])


def write_topic_file(folder: str, index: int, records: list[tuple]) -> None:
    """One Parquet file of raw-topic rows; its modification time orders the stream."""
    rows = {name: [] for name in ARROW_TOPIC_ROW.names}
    for offset, payload in records:
        rows["key"].append(None)
        rows["value"].append(None if payload is None else payload.encode("utf-8"))
        rows["topic"].append(schemas.RAW_TOPIC)
        rows["partition"].append(0)
        rows["offset"].append(offset)
        rows["timestamp"].append(dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc))
        rows["timestampType"].append(0)
    path = os.path.join(folder, f"part-{index:03d}.parquet")
    pq.write_table(pa.table(rows, schema=ARROW_TOPIC_ROW), path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))


def payload(time: str | None, author: str | None, message: str | None) -> str:
    return json.dumps({"datetime": time, "author": author, "message": message})


def run(spark, folder: str, sink: str, ckpt: str) -> None:
    stream = jobs.processed_stream(spark, Topics(path=folder), max_files_per_trigger=1)
    q = jobs.ingest(stream, sink, ckpt)
    q.awaitTermination()
    assert q.exception() is None


def test_ingest_restart_neither_loses_nor_repeats(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    folder, sink, ckpt = (os.path.join(base, d) for d in ("in", "out", "ckpt"))
    os.makedirs(folder)
    # Chat records made up for the test, with a repeat and a broken payload.
    batches = [
        [(0, payload("2026-03-02 12:00:00", "ann", "goal goal")), (1, "{oops")],
        [(2, payload("2026-03-02 12:00:05", "bob", "save")), (3, None)],
        [(4, payload("2026-03-02 12:00:05", "bob", "save"))],
        [(5, payload("2026-03-02 12:01:00", "cid", "corner kick"))],
    ]
    for i, b in enumerate(batches[:2]):
        write_topic_file(folder, i, b)
    run(spark, folder, sink, ckpt)
    first = spark.read.parquet(sink).count()
    assert first == 4
    for i, b in enumerate(batches[2:], start=2):
        write_topic_file(folder, i, b)
    run(spark, folder, sink, ckpt)
    run(spark, folder, sink, ckpt)  # a rerun with nothing new adds nothing
    got = sorted((r.offset, r.username, r.comment) for r in spark.read.parquet(sink).collect())
    assert got == [(0, "ann", "goal goal"), (1, None, None), (2, "bob", "save"), (3, None, None),
                   (4, "bob", "save"), (5, "cid", "corner kick")]


def test_trending_words_close_on_watermark(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    folder, sink, ckpt = (os.path.join(base, d) for d in ("in", "out", "ckpt"))
    os.makedirs(folder)
    # Micro-batches made up for the test: on-time, out-of-order, late and a sentinel.
    files = [
        [(0, payload("2026-03-02 12:00:05", "a", "goal goal")),
         (1, payload("2026-03-02 12:00:40", "b", "goal save")),
         (2, json.dumps({"test": "connection", "timestamp": "2026-03-02 12:00:00.000001"}))],
        [(3, payload("2026-03-02 12:02:10", "c", "corner"))],
        [(4, payload("2026-03-02 12:01:50", "d", "save"))],
        [(5, payload("2026-03-02 12:00:20", "e", "goal")), (6, payload("2026-03-02 12:10:00", "f", ""))],
    ]
    for i, f in enumerate(files):
        write_topic_file(folder, i, f)
    stream = jobs.processed_stream(spark, Topics(path=folder), max_files_per_trigger=1)
    q = jobs.trending_words(stream, sink, ckpt, k=5)
    q.awaitTermination()
    got = sorted((r.window_start.strftime("%H:%M"), r.word, r["count"], r["rank"])
                 for r in spark.read.parquet(sink).collect())
    assert got == [("12:00", "goal", 3, 1), ("12:00", "save", 1, 2), ("12:01", "save", 1, 1),
                   ("12:02", "corner", 1, 1)]


def test_upsert_table_keeps_latest_count(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    folder, table, ckpt = (os.path.join(base, d) for d in ("in", "out", "ckpt"))
    os.makedirs(folder)
    # Records made up for the test; the word "goal" is updated by later batches.
    write_topic_file(folder, 0, [(0, payload("2026-03-02 12:00:05", "a", "goal"))])
    write_topic_file(folder, 1, [(1, payload("2026-03-02 12:00:50", "b", "goal save"))])
    write_topic_file(folder, 2, [(2, payload("2026-03-02 11:00:00", "c", "goal"))])
    stream = jobs.processed_stream(spark, Topics(path=folder), max_files_per_trigger=1)
    counts = jobs.window_word_counts(stream, watermark=None)
    q = jobs.upsert_counts(counts, table, ckpt)
    q.awaitTermination()
    got = sorted((r.window_start.strftime("%H:%M"), r.word, r["count"])
                 for r in upsert.current(spark, table, ["window_start", "word"]).collect())
    assert got == [("11:00", "goal", 1), ("12:00", "goal", 2), ("12:00", "save", 1)]
