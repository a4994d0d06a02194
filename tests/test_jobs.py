"""Jobs that write: batch job, publishing, chat log, day tables, quarantine, validation."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from chorus import queries as q
from chorus import schemas
from chorus.functions import records as rec
from chorus.operators import records, report
from chorus.plans import daily
from chorus.plans.batch import batch_job, summary_from_report
from chorus.plans.chat_log import chat_log_job, log_lines
from chorus.plans.publish import fan_out, publish_job
from chorus.sources.topics import Topics
from conftest import data_dir


def test_batch_job_writes_outputs_and_report(spark):
    root = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="batch-")
    lexicon = spark.read.parquet(os.path.join(root, "lexicon.parquet"))
    topics = Topics(path=os.path.join(root, "topic_records.parquet"))
    doc = batch_job(spark, topics, lexicon, out).first()
    processed = spark.read.parquet(f"{out}/processed")
    expected = q.normalize_comments(spark, root).select("username", "comment", "timestamp")
    assert sorted(map(tuple, processed.collect()), key=repr) == \
        sorted(map(tuple, expected.collect()), key=repr)
    direct = report.batch_report(expected, lexicon).first()
    for field in ("sentiment_distribution", "top_words", "hate_speech_metrics"):
        assert doc[field] == direct[field], field
    assert abs(doc.comment_length_stats.mean - direct.comment_length_stats.mean) < 1e-9
    counts = spark.read.parquet(f"{out}/word_counts").collect()
    assert [r["count"] for r in counts] == sorted((r["count"] for r in counts), reverse=True)
    assert len(spark.read.json(f"{out}/raw").columns) == 3
    with open(next(p for p in (os.path.join(f"{out}/results", f) for f in os.listdir(f"{out}/results"))
                   if p.endswith(".json")), encoding="utf-8") as fh:
        text = fh.read()
    assert '"hate_speech_percentage"' in text
    # A rerun replaces the outputs instead of adding to them.
    n = processed.count()
    batch_job(spark, topics, lexicon, out)
    assert spark.read.parquet(f"{out}/processed").count() == n
    digest = summary_from_report(spark.read.schema(schemas.REPORT).json(f"{out}/results")).first()
    assert digest.total_comments == n and len(digest.top5) == 5


def test_report_of_empty_input(spark):
    empty = spark.createDataFrame([], schemas.PROCESSED)
    doc = report.batch_report(empty, {"good": 60}).first()
    assert doc.processed_comments == [] and doc.sentiment_samples == [] and doc.top_words == []
    assert doc.sentiment_distribution == {}
    assert tuple(doc.hate_speech_metrics) == (0, 0, None)
    assert tuple(doc.comment_length_stats) == (0, None, None, None, None)


def test_publish_sends_probe_then_both_topics(spark):
    root = data_dir("sf0.001")
    items = q._items(spark, root)
    target = Topics(path=tempfile.mkdtemp(prefix="topics-") + "/log")
    publish_job(spark, items, target)
    sent = spark.read.parquet(target.path)
    n = items.count()
    assert sent.count() == 2 * n + 1
    probes = sent.where(F.col("value").cast("string").contains('"test"')).collect()
    assert len(probes) == 1 and probes[0].topic == schemas.RAW_TOPIC
    assert json.loads(bytes(probes[0].value).decode())["test"] == "connection"
    per_topic = Counter(r.topic for r in sent.select("topic").collect())
    assert per_topic[schemas.BATCH_TOPIC] == n and per_topic[schemas.RAW_TOPIC] == n + 1
    back = fan_out(items).where(F.col("topic") == schemas.BATCH_TOPIC).select(
        rec.parse_record(rec.decode_payload(F.col("value"))).alias("p")).select("p.*")
    assert Counter(map(tuple, back.collect())) == \
        Counter(map(tuple, records.flatten_items(items).collect()))


def test_chat_log_appends_and_returns_this_runs_lines(spark):
    root = data_dir("sf0.001")
    items = q._items(spark, root)
    folder = tempfile.mkdtemp(prefix="log-") + "/log"
    expected = Counter(r.value for r in log_lines(items).collect())
    first = Counter(r.value for r in chat_log_job(spark, items, folder).collect())
    second = Counter(r.value for r in chat_log_job(spark, items, folder).collect())
    assert first == expected and second == expected
    assert any("\n" in v for v in expected)
    files = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(files) >= 2


def test_daily_tables_rewrite_only_chosen_days(spark):
    root = data_dir("sf0.01")
    comments = q._comments(spark, root)
    table = tempfile.mkdtemp(prefix="daily-") + "/processed"
    daily.backfill_processed(comments, table)
    days = [r.day for r in comments.select(F.to_date("timestamp").alias("day")).distinct()
            .where("day IS NOT NULL").orderBy("day").limit(2).collect()]
    daily.backfill_processed(comments, table, days=days)
    daily.backfill_processed(comments, table, days=days)
    got = Counter(r.day for r in daily.read_processed(spark, table).select("day").collect())
    want = Counter(r.day for r in comments.select(F.to_date("timestamp").alias("day")).collect())
    assert got == want

    counts_table = tempfile.mkdtemp(prefix="daily-") + "/words"
    daily.merge_daily_word_counts(comments, counts_table, days=days, include_null=False)
    daily.merge_daily_word_counts(comments, counts_table)
    daily.merge_daily_word_counts(comments, counts_table, days=days[:1], include_null=True)
    merged = {r.word: r["count"] for r in daily.publish_word_counts(
        spark, counts_table, tempfile.mkdtemp(prefix="counts-")).collect()}
    exact = {r.word: r["count"] for r in q.word_counts(spark, root).collect()}
    assert merged == exact


def test_quarantine_and_validation_jobs(spark):
    root = data_dir("odd")
    quarantined = q.malformed_payload_quarantine(spark, root)
    assert quarantined.columns == ["topic", "partition", "offset", "payload"]
    keys = {(r.topic, r.partition, r.offset) for r in quarantined.collect()}
    rows = q._topic_rows(spark, root)
    usable = records.parse_payloads(rows).join(
        rows.select(*records.POSITION, rec.is_comment_record(
            rec.decode_payload(F.col("value"))).alias("ok")), list(records.POSITION))
    assert keys == {(r.topic, r.partition, r.offset) for r in usable.where("NOT ok").collect()}
    checked = q.chat_item_validation(spark, root)
    assert checked.count() == q._items(spark, root).count()
    valid = checked.where(F.col("reason").isNull())
    assert valid.where(rec_time_missing()).count() == 0


def rec_time_missing():
    from chorus.functions.times import parse_timestamp
    return parse_timestamp(F.col("datetime")).isNull()
