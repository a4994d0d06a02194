"""Each streaming query's final table equals the batch answer over the same topic."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from chorus import queries as q
from chorus import schemas
from chorus.operators import moderation, records, sentiment, words
from chorus.sources.topics import read_topic
from conftest import data_dir

ROOT = "sf0.01"


def raw_processed(spark, root):
    rows = read_topic(spark, q._topics(root), schemas.RAW_TOPIC)
    return records.processed_from_topic(rows)


def bag(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_stream_ingest_equals_batch(spark):
    root = data_dir(ROOT)
    cols = ["partition", "offset", "username", "comment", "timestamp"]
    assert bag(q.stream_ingest(spark, root), cols) == bag(raw_processed(spark, root), cols)


def test_stream_sentiment_equals_batch(spark):
    root = data_dir(ROOT)
    cols = ["partition", "offset", "sentiment_score", "sentiment"]
    batch = sentiment.score_comments(raw_processed(spark, root), q._lexicon(spark, root))
    assert bag(q.stream_sentiment(spark, root), cols) == bag(batch, cols)


def test_stream_flagged_equals_batch(spark):
    root = data_dir(ROOT)
    cols = ["partition", "offset", "comment"]
    batch = moderation.flag_comments(raw_processed(spark, root)).where("is_hate_speech")
    assert bag(q.stream_flagged_comments(spark, root), cols) == bag(batch, cols)


def test_stream_word_counts_equal_batch(spark):
    root = data_dir(ROOT)
    got = {r.word: r["count"] for r in q.stream_word_counts(spark, root).collect()}
    want = {r.word: r["count"] for r in words.word_counts(raw_processed(spark, root)).collect()}
    assert got == want


def test_serving_table_equals_batch_minute_counts(spark):
    root = data_dir(ROOT)
    timed = raw_processed(spark, root).where(F.col("timestamp").isNotNull())
    want = (words.word_rows(timed, keep=("timestamp",))
            .groupBy(F.date_trunc("minute", "timestamp").alias("window_start"), "word")
            .agg(F.count("*").alias("count")))
    cols = ["window_start", "word", "count"]
    assert bag(q.serving_upsert(spark, root), cols) == bag(want, cols)


def test_dedup_ingest_has_one_row_per_distinct_payload(spark):
    root = data_dir(ROOT)
    got = q.dedup_stream_ingest(spark, root)
    rows = read_topic(spark, q._topics(root), schemas.RAW_TOPIC).where(F.col("value").isNotNull())
    distinct = {r.p for r in rows.select(F.col("value").cast("string").alias("p")).distinct().collect()}
    payloads = [r.payload for r in got.select("payload").collect()]
    assert len(payloads) == len(set(payloads)) and set(payloads) == distinct


def test_stream_window_counts_within_bounds(spark):
    root = data_dir(ROOT)
    timed = raw_processed(spark, root).where(F.col("timestamp").isNotNull())
    per_minute = {r.w: r.n for r in timed.groupBy(F.date_trunc("minute", "timestamp").alias("w"))
                  .agg(F.count("*").alias("n")).collect()}
    rate = q.stream_comment_rate(spark, root).collect()
    assert rate and all(0 < r.comments <= per_minute[r.window_start] for r in rate)
    assert len({r.window_start for r in rate}) == len(rate)
    mood = q.stream_sentiment_by_window(spark, root).collect()
    assert all(r.positive + r.neutral + r.negative == r.comments for r in mood)
