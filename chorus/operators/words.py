"""Tokens, words and their counts, ranks and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus import sql_fragments as sq
from chorus.functions import text as ft
from chorus.operators.ranking import rank_globally, top_k, top_k_per_group

def rank_order():
    """Word rank order: count descending, then word ascending (code-point order)."""
    return [F.col("count").desc(), F.col("word").asc()]


def tokens(comments: DataFrame, comment: str = "comment") -> DataFrame:
    """One row per piece of each comment split at single spaces (null gives none)."""
    return comments.select(F.explode(ft.split_tokens(F.col(comment))).alias("word"))


def keep_words(toks: DataFrame) -> DataFrame:
    """Only tokens longer than two code points that are not stop words."""
    return toks.where(ft.is_word(F.col("word")))


def word_rows(comments: DataFrame, comment: str = "comment", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence, with the ``keep`` columns of its comment.

    Tokens are exploded first and tested by a plain filter, which stays in
    generated code (a lambda over the token array would be interpreted).
    """
    toks = comments.select(*keep, F.explode(ft.split_tokens(F.col(comment))).alias("word"))
    return toks.where(ft.is_word(F.col("word")))


def word_counts(comments: DataFrame, comment: str = "comment") -> DataFrame:
    """Occurrences of each exact word over all comments.

    The aggregate is partial per task before the shuffle, so a very frequent
    word costs one row per task, not one per occurrence.
    """
    return word_rows(comments, comment).groupBy("word").agg(F.count("*").alias("count"))


def case_folded_word_counts(comments: DataFrame, comment: str = "comment") -> DataFrame:
    """Word counts after lower-casing each token (then the length and stop-word test)."""
    folded = tokens(comments, comment).select(F.lower("word").alias("word"))
    return keep_words(folded).groupBy("word").agg(F.count("*").alias("count"))


def word_ranking(counts: DataFrame) -> DataFrame:
    """The whole vocabulary in rank order: count descending, then word."""
    return rank_globally(counts, rank_order()).select("word", "count", "rank")


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words with rank 1..k."""
    return top_k(counts, rank_order(), k).select("rank", "word", "count")


def trending_words(comments: DataFrame, k: int = 5, minutes: int = 1) -> DataFrame:
    """Top ``k`` words of each tumbling window of ``minutes`` minutes (whole UTC minutes)."""
    size = f"{minutes} minutes"
    rows = word_rows(comments.where(F.col("timestamp").isNotNull()), keep=("timestamp",))
    counts = (rows.groupBy(F.window("timestamp", size).alias("w"), "word")
              .agg(F.count("*").alias("count"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "word", "count"))
    ranked = top_k_per_group(counts, ["window_start"], rank_order(), k)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "word", "count")


def sliding_trending_words(comments: DataFrame, k: int = 5, size_minutes: int = 5,
                           slide_minutes: int = 1) -> DataFrame:
    """Top ``k`` words of windows of ``size_minutes`` starting every ``slide_minutes``.

    Words are first counted per slide-sized bucket, and only those partial
    counts are copied into the windows that cover them, so the data is not
    multiplied by the overlap before the shuffle.
    """
    if size_minutes % slide_minutes:
        raise ValueError("window size must be a multiple of the slide")
    slide_s = slide_minutes * 60
    per = size_minutes // slide_minutes
    rows = word_rows(comments.where(F.col("timestamp").isNotNull()), keep=("timestamp",))
    bucket = F.timestamp_seconds(
        F.floor(F.unix_seconds(F.col("timestamp")) / slide_s) * slide_s)
    buckets = rows.groupBy(bucket.alias("bucket"), "word").agg(F.count("*").alias("n"))
    spread = buckets.select(
        "word", "n",
        F.explode(F.sequence(F.lit(0), F.lit(per - 1))).alias("back"), "bucket")
    start = F.timestamp_seconds(F.unix_seconds(F.col("bucket")) - F.col("back") * slide_s)
    counts = (spread.groupBy(start.alias("window_start"), "word")
              .agg(F.sum("n").alias("count")))
    ranked = top_k_per_group(counts, ["window_start"], rank_order(), k)
    end = F.timestamp_seconds(F.unix_seconds(F.col("window_start")) + size_minutes * 60)
    return ranked.select("window_start", end.alias("window_end"), F.col("rank").cast("int"),
                         "word", "count")


def cooccurrence(comments: DataFrame, min_comments: int = 5) -> DataFrame:
    """Pairs of different words found together in at least ``min_comments`` comments.

    Each comment contributes each unordered pair of its distinct words once;
    pair counts are aggregated partially per task before the shuffle.
    """
    sets = comments.select(F.array_sort(F.array_distinct(ft.words(F.col("comment")))).alias("ws"))
    sets = sets.where(F.size("ws") >= 2)
    firsts = sets.select("ws", F.posexplode("ws").alias("i", "word_a"))
    later = F.slice(F.col("ws"), F.col("i") + 2, F.size("ws"))
    pairs = firsts.select("word_a", F.explode(later).alias("word_b"))
    return (pairs.groupBy("word_a", "word_b")
            .agg(F.count("*").alias("comments"))
            .where(F.col("comments") >= min_comments))


def new_words_by_day(comments: DataFrame) -> DataFrame:
    """Per word: first UTC day used, uses on that day, total uses and days used."""
    rows = word_rows(comments.where(F.col("timestamp").isNotNull() & F.col("comment").isNotNull()),
                     keep=("timestamp",))
    per_day = (rows.groupBy("word", F.to_date("timestamp").alias("day"))
               .agg(F.count("*").alias("n")))
    return per_day.groupBy("word").agg(
        F.min("day").alias("first_day"),
        F.min_by("n", "day").alias("first_day_count"),
        F.sum("n").alias("total_count"),
        F.count("*").alias("days_used"))


def mention_counts(comments: DataFrame) -> DataFrame:
    """How often each handle is @mentioned."""
    return (comments.select(F.explode(ft.mentions(F.col("comment"))).alias("handle"))
            .groupBy("handle").agg(F.count("*").alias("mentions")))


def shortcode_counts(comments: DataFrame) -> DataFrame:
    """Uses of each :short_code: emoji."""
    return (comments.select(F.explode(ft.shortcodes(F.col("comment"))).alias("shortcode"))
            .groupBy("shortcode").agg(F.count("*").alias("uses")))


# Reference SQL (DuckDB) of the word queries over the chat_comments table.
TOKENS_SQL = "SELECT unnest(string_split(comment, ' ')) AS word FROM chat_comments WHERE comment IS NOT NULL"

WORDS_SQL = f"SELECT word FROM {sq.words_of('chat_comments')}"

WORD_COUNTS_SQL = f"SELECT word, count(*)::BIGINT AS count FROM {sq.words_of('chat_comments')} GROUP BY word"

WORD_RANKING_SQL = f"""
SELECT word, count, row_number() OVER (ORDER BY count DESC, word)::BIGINT AS rank
FROM ({WORD_COUNTS_SQL}) ORDER BY rank"""

TOP_WORDS_SQL = f"SELECT rank, word, count FROM ({WORD_RANKING_SQL}) WHERE rank <= 20"

CASE_FOLDED_WORD_COUNTS_SQL = f"""
SELECT w AS word, count(*)::BIGINT AS count FROM (
  SELECT {sq.lowered("t")} AS w FROM (
    SELECT unnest(string_split(comment, ' ')) AS t FROM chat_comments WHERE comment IS NOT NULL))
WHERE {sq.is_word('w')} GROUP BY w"""

MENTION_COUNTS_SQL = r"""
SELECT handle, count(*)::BIGINT AS mentions FROM (
  SELECT unnest(regexp_extract_all(comment, '@([\p{L}\p{Nd}_]+)', 1)) AS handle
  FROM chat_comments WHERE comment IS NOT NULL)
GROUP BY handle"""

SHORTCODE_COUNTS_SQL = r"""
SELECT shortcode, count(*)::BIGINT AS uses FROM (
  SELECT unnest(regexp_extract_all(comment, ':[a-z0-9_+\-]+:')) AS shortcode
  FROM chat_comments WHERE comment IS NOT NULL)
GROUP BY shortcode"""

TRENDING_WORDS_BATCH_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, rank::INT AS rank, word, count
FROM (
  SELECT window_start, word, count,
         row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS rank
  FROM (SELECT date_trunc('minute', timestamp) AS window_start, word, count(*)::BIGINT AS count
        FROM {sq.words_of('(SELECT * FROM chat_comments WHERE timestamp IS NOT NULL)', 'timestamp')}
        GROUP BY ALL))
WHERE rank <= 5"""

SLIDING_TRENDING_WORDS_SQL = f"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, rank::INT AS rank, word, count
FROM (
  SELECT window_start, word, count,
         row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS rank
  FROM (SELECT date_trunc('minute', timestamp) - to_minutes(back) AS window_start, word,
               count(*)::BIGINT AS count
        FROM {sq.words_of('(SELECT * FROM chat_comments WHERE timestamp IS NOT NULL)', 'timestamp')},
             range(0, 5) AS r(back)
        GROUP BY ALL))
WHERE rank <= 5"""

WORD_COOCCURRENCE_SQL = f"""
WITH c AS (SELECT row_number() OVER () AS rid, comment FROM chat_comments WHERE comment IS NOT NULL),
w AS (SELECT DISTINCT rid, word FROM {sq.words_of('c', 'rid')})
SELECT a.word AS word_a, b.word AS word_b, count(*)::BIGINT AS comments
FROM w a JOIN w b ON a.rid = b.rid AND a.word < b.word
GROUP BY ALL HAVING count(*) >= 5"""

NEW_WORDS_BY_DAY_SQL = f"""
WITH d AS (
  SELECT word, timestamp::DATE AS day, count(*) AS n
  FROM {sq.words_of('(SELECT * FROM chat_comments WHERE timestamp IS NOT NULL)', 'timestamp')}
  GROUP BY ALL)
SELECT word, min(day) AS first_day, arg_min(n, day)::BIGINT AS first_day_count,
       sum(n)::BIGINT AS total_count, count(*)::BIGINT AS days_used
FROM d GROUP BY word"""
