"""Moments when the chat erupts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus import sql_fragments as sq
from chorus.operators.ranking import top_k_per_group
from chorus.operators.words import rank_order, word_rows
from chorus.session import saved


def highlights(comments: DataFrame, least: int = 10, times: int = 3, history: int = 30, k: int = 5) -> DataFrame:
    """Runs of busy minutes with their peak and their ``k`` most used words.

    A minute is busy with ``least`` comments or more, if they are at least
    ``times`` the mean of the ``history`` minutes before it; minutes without
    comments count as 0. Only counts per minute are copied into the minutes
    that follow, and only busy minutes, at most one row for each minute of
    chat, meet in one place to form runs.
    """
    timed = comments.where(F.col("timestamp").isNotNull()).select(
        F.floor(F.unix_seconds("timestamp") / 60).alias("minute"), "comment")
    counts = saved(timed.groupBy("minute").agg(F.count("*").alias("n")), "minute-counts")
    later = F.explode(F.sequence(F.col("minute") + 1, F.col("minute") + history)).alias("minute")
    before = counts.select("n", later).groupBy("minute").agg(F.sum("n").alias("before"))
    busy = (counts.where(F.col("n") >= least).join(before, "minute", "left")
            .where(F.col("n") * history >= times * F.coalesce("before", F.lit(0))))
    # Starts of adjacent minutes lie 60 seconds apart.
    run = F.session_window(F.timestamp_seconds(F.col("minute") * 60), "61 seconds")
    runs = saved(busy.groupBy(run).agg(
        F.min("minute").alias("first"), F.max("minute").alias("last"), F.sum("n").alias("comments"),
        F.max(F.struct("n", (-F.col("minute")).alias("back"))).alias("peak")).drop("session_window"), "busy-runs")

    minutes = runs.select("first", F.explode(F.sequence("first", "last")).alias("minute"))
    used = (word_rows(timed.join(minutes, "minute"), keep=("first",))
            .groupBy("first", "word").agg(F.count("*").alias("count")))
    top = (top_k_per_group(used, ["first"], rank_order(), k).groupBy("first")
           .agg(F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("ranked")))
    words = F.transform(F.coalesce("ranked", F.array().cast("array<struct<rank: int, word: string, count: bigint>>")),
                        lambda w: F.struct(w["word"].alias("word"), w["count"].alias("count")))
    return runs.join(top, "first", "left").select(
        F.timestamp_seconds(F.col("first") * 60).alias("start_at"),
        F.timestamp_seconds((F.col("last") + 1) * 60).alias("end_at"), "comments",
        F.timestamp_seconds(-F.col("peak.back") * 60).alias("peak_minute"), F.col("peak.n").alias("peak_comments"),
        words.alias("top_words"))


# Reference SQL (DuckDB) over the chat_comments table.
HIGHLIGHTS_SQL = f"""
WITH c AS (SELECT date_trunc('minute', timestamp) AS t, comment FROM chat_comments WHERE timestamp IS NOT NULL),
m AS (SELECT t, count(*) AS n FROM c GROUP BY t),
h AS (SELECT a.t, a.n, coalesce(sum(b.n), 0) AS before
      FROM m a LEFT JOIN m b ON b.t < a.t AND b.t >= a.t - INTERVAL 30 MINUTE GROUP BY a.t, a.n),
r AS (SELECT t, n, t - to_minutes(row_number() OVER (ORDER BY t)) AS run FROM h WHERE n >= 10 AND n * 30 >= 3 * before),
w AS (SELECT run, word, count(*)::BIGINT AS count
      FROM {sq.words_of('(SELECT run, comment FROM c JOIN r USING (t))', 'run')} GROUP BY run, word),
k AS (SELECT run, list(row(word, count) ORDER BY count DESC, word)[1:5] AS top_words FROM w GROUP BY run)
SELECT min(t) AS start_at, max(t) + INTERVAL 1 MINUTE AS end_at, sum(n)::BIGINT AS comments,
       arg_max(t, n * 1000000000 - epoch(t) // 60) AS peak_minute, max(n)::BIGINT AS peak_comments,
       coalesce(any_value(top_words), []) AS top_words
FROM r LEFT JOIN k USING (run) GROUP BY run"""
