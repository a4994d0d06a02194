"""Edge cases of the column functions and small operators, on rows built here."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from chorus import schemas
from chorus.functions import records as rec
from chorus.functions.times import iso_timestamp, parse_timestamp
from chorus.operators import moderation, records, sentiment, stats, words

# A small lexicon for the scorer tests (weights chosen for the examples below).
TEST_LEXICON = {
    "best": 100, "great": 80, "good": 60, "love": 50, "nice": 50, "fine": 20, "slow": -20,
    "boring": -50, "bad": -60, "hate": -80, "idiot": -80, "stupid": -80, "awful": -90,
    "worst": -100,
}


def comments_df(spark, texts):
    rows = [("u", t, None) for t in texts]
    return spark.createDataFrame(rows, schemas.PROCESSED)


def topic_df(spark, payloads):
    rows = [(None, None if p is None else p.encode("utf-8"), schemas.BATCH_TOPIC, 0, i,
             dt.datetime(2026, 3, 2, 12, 0, 0), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.TOPIC_ROW)


def test_parse_payloads_bad_input_gives_null_rows(spark):
    # Broken and odd payloads, made up for the test.
    payloads = ["{oops", "", None, '{"x":1}', '{"test": "connection", "timestamp": "t"}',
                '[{"author":"a"}]', '{"Author":"a"}', '{"author":7,"message":{"a":1}}', "null",
                '"text"']
    out = records.parse_payloads(topic_df(spark, payloads)).orderBy("offset").collect()
    triples = [(r.datetime, r.author, r.message) for r in out]
    assert triples[:7] == [(None, None, None)] * 7
    assert triples[7][0] is None and triples[7][1] == "7"
    assert json.loads(triples[7][2]) == {"a": 1}
    assert triples[8:] == [(None, None, None)] * 2


def test_parse_timestamp_is_strict(spark):
    texts = ["2025-01-02 03:04:05", "x", "2025-02-30 00:00:00", "2025-1-2 3:04:05",
             "2025-01-02 03:04:05.1", "2025-01-02T03:04:05", "2025-01-02 03:04:05Z", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r.ts for r in df.select(parse_timestamp(F.col("d")).alias("ts")).collect()]
    assert got[0] == dt.datetime(2025, 1, 2, 3, 4, 5)
    assert got[1:] == [None] * (len(texts) - 1)


def test_iso_timestamp(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 1, 2, 3),), (None,)], "t timestamp")
    assert [r.i for r in df.select(iso_timestamp(F.col("t")).alias("i")).collect()] == \
        ["2026-03-02T01:02:03", None]


def test_sentiment_examples(spark):
    cases = {
        None: (0.0, "neutral"), "": (0.0, "neutral"), "what a skill": (0.0, "neutral"),
        "good game": (0.6, "positive"), "this is very bad": (-0.78, "negative"),
        "not good": (-0.3, "negative"), "not very nice": (-0.325, "negative"),
        "GREAT goal, awful defence": (-0.05, "neutral"),
        "so boring: worst stream": (-0.825, "negative"), "very best": (1.0, "positive"),
        "fine": (0.2, "positive"), "slow": (-0.2, "negative"),
    }
    df = comments_df(spark, list(cases))
    for r in sentiment.score_comments(df, TEST_LEXICON).collect():
        score, lab = cases[r.comment]
        assert abs(r.sentiment_score - score) < 1e-6, (r.comment, r.sentiment_score)
        assert r.sentiment == lab, (r.comment, r.sentiment)


def test_sql_functions_match_columns(spark):
    sentiment.register_sql_functions(spark, TEST_LEXICON)
    got = spark.sql("SELECT sentiment_udf('not very nice') AS s, hate_speech_udf('what a skill') AS h, "
                    "sentiment_udf(NULL) AS n, hate_speech_udf(NULL) AS hn").first()
    assert abs(got.s + 0.325) < 1e-6 and got.h is True and got.n == 0.0 and got.hn is False


def test_keyword_flag(spark):
    flagged = ["STUPID", "what a skill", "whatever", "die Katze"]
    clean = [None, "", "good game", "k i l l", "DİE"]
    df = comments_df(spark, flagged + clean)
    got = {r.comment: r.is_hate_speech for r in moderation.flag_comments(df).collect()}
    assert all(got[t] for t in flagged)
    assert not any(got[t] for t in clean)


def test_author_name_is_not_flagged(spark):
    df = spark.createDataFrame([("killer_7", "hello", None)], schemas.PROCESSED)
    assert moderation.flag_comments(df).first().is_hate_speech is False


def test_tokens_keep_empty_pieces(spark):
    df = comments_df(spark, ["a  b ", None, ""])
    got = sorted(r.word for r in words.tokens(df).collect())
    assert got == ["", "", "", "a", "b"]


def test_word_counts_example(spark):
    df = comments_df(spark, ["the The and goal goal Goal goal! ok"])
    got = {r.word: r["count"] for r in words.word_counts(df).collect()}
    assert got == {"goal": 2, "Goal": 1, "The": 1, "goal!": 1}


def test_word_ranking_order_and_ranks(spark):
    df = comments_df(spark, ["bbb aaa ccc", "bbb aaa", "bbb ddd"] * 3)
    ranked = words.word_ranking(words.word_counts(df)).collect()
    assert [(r.word, r["count"], r["rank"]) for r in ranked] == [
        ("bbb", 9, 1), ("aaa", 6, 2), ("ccc", 3, 3), ("ddd", 3, 4)]


def test_lengths_count_code_points(spark):
    df = comments_df(spark, ["🇮🇹", "𝓕", "", None])
    got = [r.length for r in stats.comment_lengths(df).collect()]
    assert got == [2, 1, 0, None]


def test_length_stats(spark):
    df = comments_df(spark, [None, "", "ab", "abcd"])
    r = stats.length_stats(df).first()
    assert (r["count"], r.mean, r.stddev, r.min, r.max) == (4, 2.0, 2.0, 0, 4)
    one = stats.length_stats(comments_df(spark, ["abc"])).first()
    assert one.stddev is None


def test_metrics_rounding_and_empty(spark):
    df = comments_df(spark, ["idiot"] + ["fine"] * 31)
    r = moderation.hate_speech_metrics(df).first()
    assert (r.total_comments, r.hate_speech_count, r.hate_speech_percentage) == (32, 1, 3.12)
    empty = spark.createDataFrame([], schemas.PROCESSED)
    e = moderation.hate_speech_metrics(empty).first()
    assert (e.total_comments, e.hate_speech_count, e.hate_speech_percentage) == (0, 0, None)


def test_chat_line_round_trip(spark):
    # Log lines made up for the test, including odd authors and messages.
    lines = ["[2026-03-02 12:00:00] anna : hi: there", "[2026-03-02 12:00:01] : empty author",
             "[2026-03-02 12:00:02] bob: ", "continuation line", "",
             "[2026-03-02 12:00:03] carl: done\r", "[2026-3-2 12:00:03] x: bad time"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [tuple(r) for r in records.chat_log_records(df).collect()]
    assert got == [("2026-03-02 12:00:00", "anna ", "hi: there"),
                   ("2026-03-02 12:00:01", "", "empty author"),
                   ("2026-03-02 12:00:02", "bob", ""),
                   ("2026-03-02 12:00:03", "carl", "done")]


def test_format_chat_line_writes_nulls_empty(spark):
    df = spark.createDataFrame([("2026-03-02 12:00:00", None, "x\ny")], "d string, a string, m string")
    line = df.select(rec.format_chat_line(F.col("d"), F.col("a"), F.col("m")).alias("l")).first().l
    assert line == "[2026-03-02 12:00:00] : x\ny"


def test_encode_then_parse_is_identity(spark):
    # Chat items made up for the test.
    items = spark.createDataFrame(
        [("2026-03-02 12:00:00", ("é 😀 \"q\"",), "a\nb"), (None, None, None), ("t", (None,), "")],
        schemas.CHAT_ITEM)
    enc = records.encode_items(items)
    back = enc.select("datetime", "author", "message",
                      rec.parse_record(rec.decode_payload(F.col("payload"))).alias("p"))
    for r in back.collect():
        assert (r.p.datetime, r.p.author, r.p.message) == (r.datetime, r.author, r.message)
        assert "\\u" not in r.p.author if r.p.author else True


def test_quarantine_rules(spark):
    payloads = [None, "{oops", "[1]", '{"test": "connection"}', '{"Author": "a"}',
                '{"author": null}', '{"message": "hi"}']
    out = {r.offset for r in records.quarantined_payloads(topic_df(spark, payloads)).collect()}
    assert out == {0, 1, 2, 3, 4}


def test_validation_reasons(spark):
    items = spark.createDataFrame(
        [("2026-03-02 12:00:00", ("a",), "m"), ("bad", ("a",), "m"), ("2026-03-02 12:00:00", None, "m"),
         ("2026-03-02 12:00:00", (None,), "m"), ("2026-03-02 12:00:00", ("a",), None),
         ("2026-03-02 12:00:00", (" ",), "")],
        schemas.CHAT_ITEM)
    got = [r.reason for r in records.validate_items(items).collect()]
    assert got == [None, "no_time", "no_author", "no_author", "no_message", None]


def _brute_cooccurrence(texts, min_comments):
    stop = {"the", "and", "a", "an", "to", "in", "it", "is", "that", "of", "for"}
    counts = {}
    for t in texts:
        if t is None:
            continue
        ws = sorted({w for w in t.split(" ") if len(w) > 2 and w not in stop})
        for i, a in enumerate(ws):
            for b in ws[i + 1:]:
                counts[(a, b)] = counts.get((a, b), 0) + 1
    return {k: v for k, v in counts.items() if v >= min_comments}


def test_cooccurrence_equals_brute_force(spark):
    texts = ["red blue green", "red blue", "blue red red", "Red blue", "green red", None, "",
             "red", "blue green red yellow", "the and for", "émoji ñandú red", "ñandú red émoji",
             "blue  red", "red blue green", "yellow yellow"]
    df = comments_df(spark, texts)
    for k in (1, 2, 3, 4):
        got = {(r.word_a, r.word_b): r.comments for r in words.cooccurrence(df, k).collect()}
        assert got == _brute_cooccurrence(texts, k), k
