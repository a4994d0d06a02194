"""Tables that jobs keep between runs: late records, repeated runs, restarts, compaction and erasure."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chorus import queries, schemas
from chorus.operators import hate_model, moderation, sentiment
from chorus.plans import erasure, incremental, live_counts
from chorus.plans.batch import batch_job
from chorus.sources.topics import Topics, read_topic_rows
from chorus.streaming import jobs, offenders
from chorus.streaming.serving import ServingTable
from conftest import data_dir
from test_streaming import ARROW_TOPIC_ROW

UTC = dt.timezone.utc


def land(folder: str, index: int, rows: list[tuple], topic: str = schemas.RAW_TOPIC) -> None:
    """A topic file of (payload, create time) rows; files are streamed in the order of ``index``."""
    os.makedirs(folder, exist_ok=True)
    table = [{"key": None, "value": p.encode(), "topic": topic, "partition": 0, "offset": index * 1000 + k, "timestamp": t,
              "timestampType": 0} for k, (p, t) in enumerate(rows)]
    path = os.path.join(folder, f"part-{index:03d}.parquet")
    pq.write_table(pa.Table.from_pylist(table, schema=ARROW_TOPIC_ROW), path)
    os.utime(path, (1_700_000_000 + index * 10,) * 2)


def payload(time: dt.datetime | None, author: str | None, message: str | None) -> str:
    return json.dumps({"datetime": time and time.strftime("%Y-%m-%d %H:%M:%S"), "author": author, "message": message})


def done(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


# --- repeat offenders -----------------------------------------------------------

def plain_alerts(rows):
    """Alerts by comparing every two messages of an author."""
    sent = {}
    for p, t in rows:
        sent[p] = min(t, sent.get(p, t))
    messages = [(json.loads(p)["author"], t, p) for p, t in sent.items()
                if json.loads(p)["author"] is not None and "kill" in (json.loads(p)["message"] or "").lower()]
    out = set()
    for author, t, p in messages:
        n = sum(a == author and t - dt.timedelta(minutes=10) < u <= t for a, u, _ in messages)
        if n >= 3:
            out.add((p, t, n))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_do_not_depend_on_the_order_of_records(spark, seed):
    """Made-up chat around midnight: records come late, again, and with earlier times than before."""
    rng = random.Random(seed)
    midnight, rows = dt.datetime(2026, 3, 3, tzinfo=UTC), []
    for k in range(60):
        at = midnight + dt.timedelta(seconds=rng.choice([0, 300, 600, rng.randint(-2000, 2000)]))
        text = payload(at, rng.choice(["ann", "bob", None]), rng.choice([f"kill {k}", f"Skill {k}", f"SKILL {k}", f"fine {k}", None]))
        rows += [(text, at + dt.timedelta(seconds=rng.choice([0, 1, 1500, 90_000]))) for _ in range(rng.choice([1, 1, 2, 3]))]
    rows += [(payload(midnight, "cid", f"fine {k}"), midnight) for k in range(5)]
    rng.shuffle(rows)
    base = tempfile.mkdtemp(prefix="offenders-")
    topic, table, ckpt = (f"{base}/{d}" for d in ("topic", "table", "checkpoint"))
    for part in (rows[:50], rows[50:]):  # a restart in between
        for k in range(0, len(part), 25):
            land(topic, len(os.listdir(topic)) if os.path.exists(topic) else 0, part[k:k + 25])
        done(offenders.watch(offenders.flagged_messages(spark, Topics(path=topic), max_files_per_trigger=1), table, ckpt))
    got = {(r.payload, r.sent_at.replace(tzinfo=UTC), r.flagged_count) for r in offenders.alerts(spark, table).collect()}
    assert got == plain_alerts(rows) and got


# --- incremental totals --------------------------------------------------------------

@pytest.fixture(scope="module")
def three_days(spark):
    """The batch topic's records of three days, as a topic of its own."""
    rows = read_topic_rows(spark, f"{data_dir('sf0.01')}/topic_records.parquet").where(F.col("topic") == schemas.BATCH_TOPIC)
    path = tempfile.mkdtemp(prefix="topic-") + "/rows"
    rows.where(F.to_date("timestamp").between("2026-03-04", "2026-03-06")).write.parquet(path)
    return Topics(path=path)


def test_totals_equal_the_full_job_and_repeated_runs_change_nothing(spark, three_days):
    lexicon = sentiment.lexicon_mapping(spark.read.parquet(f"{data_dir('sf0.01')}/lexicon.parquet"))
    root = tempfile.mkdtemp(prefix="incremental-")
    days = [dt.date(2026, 3, d) for d in (4, 5, 6)]
    for day in days[:2]:
        incremental.run_day(spark, three_days, lexicon, root, day)
    first = sorted(incremental.history(spark, root).collect())
    incremental.run_day(spark, three_days, lexicon, root, days[0])
    assert sorted(incremental.history(spark, root).collect()) == first
    incremental.run_day(spark, three_days, lexicon, root, days[2])
    last = incremental.history(spark, root).orderBy(F.desc("run_day")).first()
    report = batch_job(spark, three_days, spark.read.parquet(f"{data_dir('sf0.01')}/lexicon.parquet"), f"{root}/full").first()
    metrics, lengths, labels = report.hate_speech_metrics, report.comment_length_stats, report.sentiment_distribution
    assert last[2:8] == (metrics.total_comments, *(labels.get(x, 0) for x in ("positive", "neutral", "negative")),
                         metrics.hate_speech_count, metrics.hate_speech_percentage)
    assert last[8:10] == pytest.approx((lengths.mean, lengths.stddev))
    assert last.top_words == report.top_words


def test_a_day_run_again_replaces_its_share_in_later_totals(spark):
    """Made-up records: one comes after its day was counted."""
    base = tempfile.mkdtemp(prefix="incremental-")
    days = [dt.datetime(2026, 3, d, 12, tzinfo=UTC) for d in (4, 5)]
    for k, day in enumerate(days):
        land(f"{base}/topic", k, [(payload(day, "ann", "goal goal"), day)], schemas.BATCH_TOPIC)
        incremental.run_day(spark, Topics(path=f"{base}/topic"), {}, base, day.date())
    land(f"{base}/topic", 7, [(payload(days[0], "bob", "kill"), days[0]), ("{broken", days[0])], schemas.BATCH_TOPIC)
    incremental.run_day(spark, Topics(path=f"{base}/topic"), {}, base, days[0].date())
    got = [(r.new_comments, r.total_comments, r.hate_speech_count, r.mean_length, [tuple(w) for w in r.top_words])
           for r in incremental.history(spark, base).orderBy("run_day").collect()]
    assert got == [(3, 3, 1, 6.5, [("goal", 2), ("kill", 1)]), (1, 4, 1, 22 / 3, [("goal", 4), ("kill", 1)])]


# --- batch and live counts ------------------------------------------------------------

def test_no_comment_counts_twice_when_a_later_batch_takes_days_over(spark):
    """Made-up comments of three days in both topics; the stream restarts between them."""
    base = tempfile.mkdtemp(prefix="live-")
    topic, batch, table, ckpt = (f"{base}/{d}" for d in ("topic", "batch", "table", "checkpoint"))
    said = [(dt.datetime(2026, 3, d, h, tzinfo=UTC), w) for d, h, w in
            ((1, 3, "goal"), (1, 23, "save goal"), (2, 0, "goal"), (2, 9, "ref"), (3, 0, "late goal"), (3, 1, "goal"))]
    comments = spark.createDataFrame([("a", w, t) for t, w in said] + [("a", "untimed", None)], schemas.PROCESSED)
    whole = Counter(w for _, text in said for w in text.split())

    def stream():
        done(jobs.upsert_counts(live_counts.live_part(jobs.processed_stream(spark, Topics(path=topic), max_files_per_trigger=1)), table, ckpt))

    def served():
        return {r.word: (r.batch_count, r["count"]) for r in live_counts.served_counts(spark, batch, table).collect()}

    land(topic, 0, [(payload(t, "a", w), t) for t, w in said[:3]] + [(payload(None, "a", "untimed"), said[0][0])])
    stream()
    assert served() == {"goal": (0, 3), "save": (0, 1)}  # no batch part yet: all is live
    land(topic, 1, [(payload(t, "a", w), t) for t, w in reversed(said[3:])])
    stream()
    seen = []
    for upto in (2, 4, 6):
        live_counts.write_batch_part(comments.where(F.col("timestamp").isNull() | (F.col("timestamp") <= F.lit(said[upto - 1][0]))), batch)
        seen.append(served())
        assert {w: n for w, (_, n) in seen[-1].items()} == whole
    assert [s["goal"][0] for s in seen] == [0, 2, 3]


# --- serving table ----------------------------------------------------------------------

def test_compaction_keeps_what_readers_see(spark):
    """Made-up updates of one key after another, with a replay and an interrupted compaction."""
    root = tempfile.mkdtemp(prefix="serving-")
    table = ServingTable(spark, root, "key STRING, n BIGINT", ["key"])

    def update(batch_id, **values):
        table.update(spark.createDataFrame(list(values.items()), table.schema), batch_id)

    def seen(rows):
        return sorted((r.key, r.n) for r in rows.collect())

    assert seen(table.current()) == []
    update(0, a=1, b=1)
    update(1, a=2)
    before = seen(table.current())
    assert before == [("a", 2), ("b", 1)] and table.stored().count() == 3
    os.makedirs(f"{root}/compacted/upto=9")  # a compaction that never ended
    assert seen(table.current()) == before
    table.compact()
    assert seen(table.current()) == before
    assert table.expire() == [] and sorted(os.listdir(f"{root}/updates")) == []
    assert seen(table.stored()) == before
    update(1, a=2)  # replayed after its compaction
    assert seen(table.stored()) == before
    table.compact()
    assert seen(table.stored()) == before and table.expire() == []
    update(2, b=5, c=1)
    assert seen(table.current()) == [("a", 2), ("b", 5), ("c", 1)]
    later = ServingTable(spark, root, table.schema, ["key"])
    later.compact()
    assert len(later.expire()) == 2  # folders of an earlier run are left to their owner
    assert seen(later.stored()) == [("a", 2), ("b", 5), ("c", 1)]


def test_stream_goes_on_after_compactions(spark):
    root = data_dir("sf0.001")
    key = lambda r: (r.window_start, r.word)
    assert sorted(queries.serving_compaction(spark, root).collect(), key=key) == sorted(queries.serving_upsert(spark, root).collect(), key=key)


def test_every_micro_batch_keeps_all_cores_busy(spark, monkeypatch, tmp_path):
    """Made-up records of one topic, stored in a single file."""
    rows = [(None, b'{"datetime": "2026-03-02 01:20:45", "author": "ann", "message": "goal"}', schemas.RAW_TOPIC, 0, n, None, 0)
            for n in range(2000)]
    spark.createDataFrame(rows, schemas.TOPIC_ROW).coalesce(1).write.parquet(str(tmp_path / "topic_records.parquet"))
    streams, batches, stream, update = [], [], jobs.processed_stream, ServingTable.update

    def reading(spark, topics, **options):
        streams.append((len(spark.read.parquet(topics.path).inputFiles()), options["max_files_per_trigger"]))
        return stream(spark, topics, **options)

    monkeypatch.setattr(jobs, "processed_stream", reading)
    monkeypatch.setattr(ServingTable, "update", lambda self, batch, n: (batches.append(n), update(self, batch, n)))
    assert [(r.word, r["count"]) for r in queries.serving_compaction(spark, str(tmp_path)).collect()] == [("goal", 2000)]
    (stored, together), = streams
    assert together >= spark.sparkContext.defaultParallelism and stored > 3 * together and batches == [0, 1, 2, 3]


# --- erasure ---------------------------------------------------------------------------------

def test_erased_datasets_equal_those_of_the_remaining_comments(spark):
    """Made-up comments: one day is only the erased author's, one has none of theirs."""
    at = lambda d: dt.datetime(2026, 3, d, 8)
    rows = [("bot", "secretword goal", at(1)), ("bot", "secretword", None), ("ann", "goal goal", None), ("bot", "secretword only", at(2)),
            ("ann", "hey @bot goal", at(1)), ("Bot", "other case", at(3)), ("bot ", "edge space", at(3)), (None, "nobody", at(1))]
    comments = spark.createDataFrame(rows, schemas.PROCESSED)
    left = [r for r in rows if r[0] != "bot"]
    root, fresh = (tempfile.mkdtemp(prefix="erase-") for _ in range(2))
    erasure.store_datasets(comments, {"goal": 50}, root)
    untouched = os.listdir(f"{root}/processed/day=2026-03-03")
    got = {r.day and r.day.day: tuple(r)[1:] for r in erasure.erase_authors(spark, root, ["bot"]).collect()}
    assert got == {1: (1, 2, 4), 2: (1, 0, 0), 3: (0, 2, 4), None: (1, 1, 2)}
    assert sorted(os.listdir(f"{root}/processed/day=2026-03-03")) == sorted(untouched)
    erasure.store_datasets(spark.createDataFrame(left, schemas.PROCESSED), {"goal": 50}, fresh)
    for name in ("processed", "scored", "word_counts"):
        have, want = (spark.read.parquet(f"{r}/{name}") for r in (root, fresh))
        assert sorted(map(str, have.select(want.columns).collect())) == sorted(map(str, want.collect()))
        stored = b"".join(open(os.path.join(d, f), "rb").read() for d, _, fs in os.walk(f"{root}/{name}") for f in fs)
        assert b"secretword" not in stored
    assert all(r.erased == 0 for r in erasure.erase_authors(spark, root, ["bot"]).collect())


# --- hate-speech detector ----------------------------------------------------------------------

def test_detector_ranks_held_out_texts(spark):
    tables = [spark.read.parquet(f"{data_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels")]
    train, held = hate_model.split_labelled(*tables)
    assert not train.join(held.select("text"), "text", "left_semi").count()
    model = hate_model.train(train)
    rows = hate_model.score(held, model, "text").collect()
    toxic, fine = (np.array([r.score for r in rows if r.toxic == label]) for label in (1, 0))
    assert ((toxic[:, None] > fine) + 0.5 * (toxic[:, None] == fine)).mean() > 0.9
    odd = spark.createDataFrame([(None, 1.0), ("", 2.0), ("", 3.0)], "text string, score double")
    scores = [r[-1] for r in hate_model.score(odd, model, "text").collect()]
    assert scores[0] is None and 0 <= scores[1] == scores[2] <= 1


def test_detector_without_labelled_texts(spark):
    model = hate_model.train(spark.createDataFrame([], "text string, toxic int"))
    texts = spark.createDataFrame([("any",)], "text string")
    assert hate_model.score(texts, model, "text").first().score == pytest.approx(0.5)


def test_percentages_follow_the_stored_double(spark):
    pairs = [(1, 32), (1, 4000), (23, 160), (3, 32), (0, 7), (7, 7), (1, 3), (5, 0)] + [(a, b) for b in (800, 1600) for a in range(0, b, 7)]
    rows = spark.createDataFrame(pairs, "a long, b long").select("a", "b", moderation.nearest_percentage(F.col("a"), F.col("b")).alias("p"))
    for r in rows.collect():
        assert r.p == (round(r.a / r.b * 100, 2) if r.b else None)
