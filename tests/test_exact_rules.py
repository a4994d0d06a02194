"""Known values, written by hand, for rules where a near miss is easy to overlook."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from chorus import queries as q
from chorus import schemas
from chorus.functions.records import is_comment_record, parse_record
from chorus.operators import approx, report, words
from chorus.operators.moderation import percentage
from chorus.operators.sentiment import register_sql_functions, score_comments
from chorus.plans import daily
from chorus.plans.chat_log import chat_log_job
from chorus.streaming import jobs, upsert
from conftest import data_dir


# Deliberately broken payloads, made up for the test.
@pytest.mark.parametrize("payload", ['{"author":"a"} junk', '{"author":"a"}{"author":"b"}', "{'author':'a'}", "", "{oops"])
def test_payloads_that_are_not_one_json_value(spark, payload):
    row = spark.createDataFrame([(payload,)], "p string").select(
        parse_record(F.col("p")).alias("r"), is_comment_record(F.col("p")).alias("ok")).first()
    assert row.r is None or tuple(row.r) == (None, None, None)
    assert not row.ok


@pytest.mark.parametrize("part,whole,want", [(23, 160, 14.38), (49, 160, 30.62), (1, 32, 3.12), (1, 4000, 0.02), (0, 0, None)])
def test_percentages_round_exact_halves_to_even(spark, part, whole, want):
    df = spark.createDataFrame([(part, whole)], "p long, w long")
    assert df.select(percentage(F.col("p"), F.col("w"))).first()[0] == want


def test_log_entry_that_holds_what_looks_like_another(spark):
    items = spark.createDataFrame([("t", ("a",), "x\n[y] z"), (None, None, "\n\n")], schemas.CHAT_ITEM)
    folder = tempfile.mkdtemp(prefix="log-") + "/log"
    for _ in range(2):
        assert sorted(r.value for r in chat_log_job(spark, items, folder).collect()) == ["[] : \n\n", "[t] a: x\n[y] z"]
    assert spark.read.text(folder).count() == 10


def test_day_without_words_loses_its_share(spark):
    def rows(*texts):
        return spark.createDataFrame([("a", t, dt.datetime(2026, 3, d, 12)) for d, t in texts], schemas.PROCESSED)

    base = tempfile.mkdtemp(prefix="days-")
    daily.merge_daily_word_counts(rows((2, "goal goal"), (3, "goal save")), f"{base}/kept")
    daily.merge_daily_word_counts(rows((2, "a")), f"{base}/kept", days=[dt.date(2026, 3, 2)], include_null=False)
    got = daily.publish_word_counts(spark, f"{base}/kept", f"{base}/counts")
    assert {tuple(r) for r in got.collect()} == {("goal", 1), ("save", 1)}


def test_frequent_words_of_a_flat_vocabulary(spark):
    texts = spark.range(20_000).select(F.lit("a").alias("username"), F.concat(F.lit("word"), "id").alias("comment"),
                                       F.lit(None).cast("timestamp").alias("timestamp"))
    got = approx.top_words(texts).collect()
    assert len(got) == 20 and all(0 <= r.est_count <= 20 for r in got)


def test_large_lexicon_scores_in_tables_and_sql(spark):
    lexicon = spark.range(20_500).select(F.concat(F.lit("w"), F.translate("id", "0123456789", "abcdefghij")).alias("word"),
                                         F.lit(50).alias("weight"))
    df = spark.createDataFrame([("wcab",), ("none",)], "comment string")
    assert [r.sentiment_score for r in score_comments(df, lexicon).collect()] == [0.5, 0.0]
    register_sql_functions(spark, lexicon)
    assert spark.sql("SELECT sentiment_udf('wcab')").first()[0] == 0.5


def test_word_pairs_of_a_long_comment(spark):
    text = " ".join(f"w{n:04d}" for n in range(1200))
    df = spark.createDataFrame([("a", text, None)], schemas.PROCESSED)
    assert words.cooccurrence(df, 1).count() == 1200 * 1199 // 2


def test_snapshot_of_an_upsert_table_reads_as_the_table(spark):
    base = tempfile.mkdtemp(prefix="upsert-")

    def batch(n, *rows):
        spark.createDataFrame(rows, "word string, count long").write.parquet(f"{base}/table/batch_id={n}")

    def read(snapshot=None):
        return {tuple(r) for r in upsert.current(spark, f"{base}/table", ["word"], snapshot).collect()}

    batch(0, ("goal", 1), ("save", 1))
    batch(1, ("goal", 2))
    upsert.compact(spark, f"{base}/table", ["word"], f"{base}/one")
    assert spark.read.parquet(f"{base}/one").count() == 2
    assert read() == read(f"{base}/one") == {("goal", 2), ("save", 1)}
    batch(2, ("save", 5))
    upsert.compact(spark, f"{base}/table", ["word"], f"{base}/two", earlier=f"{base}/one")
    assert read() == read(f"{base}/one") == read(f"{base}/two") == {("goal", 2), ("save", 5)}


def test_ingest_goes_on_after_a_stop(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    for n in range(2):
        spark.createDataFrame([("2026-03-02 00:00:00", (f"a{n}",), "hi")], schemas.CHAT_ITEM).write.mode("append").parquet(f"{base}/in")
        jobs.ingest(jobs.processed_items_stream(spark, f"{base}/in"), f"{base}/out", f"{base}/checkpoint").awaitTermination()
        assert sorted(r.username for r in spark.read.parquet(f"{base}/out").collect()) == [f"a{k}" for k in range(n + 1)]


def test_digests_by_hand(spark):
    noon = dt.datetime(2026, 3, 2, 12)
    df = spark.createDataFrame([("a", "good goal", noon), ("b", "bad goal", noon), ("b", "I hate this", noon.replace(hour=13)),
                                ("c", None, None)], schemas.PROCESSED)
    lexicon = {"good": 60, "bad": -60}
    total = report.summary_digest(df, lexicon).first()
    assert tuple(total)[:4] == (4, 1, 1, 25.0) and total.top5[0] == ("goal", 2)
    hours = {r.hour_start.hour: r for r in report.hourly_digest(df, lexicon).collect()}
    assert tuple(hours[12])[1:6] == (2, 1, 1, 0, 0.0) and tuple(hours[13])[1:6] == (1, 0, 0, 1, 100.0)


def test_samples_and_sinks_hold_rows_of_their_input(spark):
    root = data_dir("sf0.001")

    def rows(df):
        return {str(tuple(r)) for r in df.collect()}

    assert rows(q.comment_sample(spark, root).select("username", "comment")) <= rows(q._comments(spark, root).select("username", "comment"))
    scored = q.sentiment_score(spark, root)
    sample = q.sentiment_sample(spark, root)
    assert sample.count() == 10 and rows(sample) <= rows(scored.select(*sample.columns))
    assert rows(q.sentiment_parquet_sink(spark, root)) == rows(scored)
    assert rows(q.word_counts_parquet_sink(spark, root)) == rows(q.word_counts(spark, root))
    normalized = q.normalize_comments(spark, root)
    assert rows(q.processed_parquet_sink(spark, root)) == rows(normalized.select("username", "comment", "timestamp"))
    assert q.raw_json_sink(spark, root).count() == normalized.count()
    assert q.report_json_sink(spark, root).first().hate_speech_metrics == q.hate_speech_metrics(spark, root).first()
