"""Who talks and when: author activity, sessions, chat volume and spam."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chorus import sql_fragments as sq
from chorus.functions import moderation as fm
from chorus.operators.ranking import top_k


def author_activity(comments: DataFrame) -> DataFrame:
    """Per author: rows, distinct texts, flagged rows, first and last time seen."""
    return (comments.where(F.col("username").isNotNull()).groupBy("username").agg(
        F.count("*").alias("comments"),
        F.count_distinct("comment").alias("distinct_comments"),
        F.count_if(fm.flag(F.col("comment"))).alias("flagged"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen")))


def top_authors(comments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` authors with the most rows, ties by name."""
    counts = (comments.where(F.col("username").isNotNull())
              .groupBy("username").agg(F.count("*").alias("comments")))
    return top_k(counts, [F.col("comments").desc(), F.col("username").asc()], k,
                 rank_type="int").select("rank", "username", "comments")


def viewer_retention(comments: DataFrame) -> DataFrame:
    """How many authors first seen on a day write again, by the number of days later.

    Rows without an author or a time are left out. Comments are first reduced
    to one row per author and day, so a busy author costs one row a day.
    """
    known = comments.where(F.col("username").isNotNull() & F.col("timestamp").isNotNull())
    days = known.select("username", F.to_date("timestamp").alias("day")).distinct()
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("username")))
    active = first.groupBy("first_day", F.datediff("day", "first_day").alias("days_later")).agg(
        F.count("*").alias("active_authors"))
    new = F.max(F.when(F.col("days_later") == 0, F.col("active_authors"))).over(Window.partitionBy("first_day"))
    return active.select("first_day", "days_later", new.alias("new_authors"), "active_authors",
                         (F.col("active_authors") / new).alias("retention"))


def comments_per_minute(comments: DataFrame) -> DataFrame:
    """Rows per 1-minute UTC window that holds any."""
    per = (comments.where(F.col("timestamp").isNotNull())
           .groupBy(F.date_trunc("minute", "timestamp").alias("window_start"))
           .agg(F.count("*").alias("comments")))
    return per.select("window_start",
                      (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
                      "comments")


def busiest_seconds(comments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` seconds with the most rows, ties by the earlier second."""
    per = (comments.where(F.col("timestamp").isNotNull())
           .groupBy(F.col("timestamp").alias("second")).agg(F.count("*").alias("comments")))
    return top_k(per, [F.col("comments").desc(), F.col("second").asc()], k,
                 rank_type="int").select("rank", "second", "comments")


def repeated_comments(comments: DataFrame) -> DataFrame:
    """(author, text) pairs posted two or more times."""
    return (comments.where(F.col("username").isNotNull() & F.col("comment").isNotNull())
            .groupBy("username", "comment").agg(
                F.count("*").alias("copies"),
                F.count_distinct("timestamp").alias("distinct_times"),
                F.min("timestamp").alias("first_seen"),
                F.max("timestamp").alias("last_seen"))
            .where(F.col("copies") >= 2))


def author_sessions(comments: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Sessions per author: runs of comments with no silence of ``gap_minutes`` or more.

    Built to survive one author writing a large share of all rows:

    1. rows are first counted per (author, second), so a busy author costs at
       most one row per second of chat, whatever the row count;
    2. session starts are found within (author, UTC day) partitions, with
       the previous day's last time carried in from a per-(author, day)
       summary table;
    3. each row's session start is the latest start before it, again per
       (author, day), with the latest start of earlier days carried in;
    4. sessions are summed per (author, session start).
    """
    gap_s = gap_minutes * 60
    per_second = (comments.where(F.col("username").isNotNull() & F.col("timestamp").isNotNull())
                  .groupBy("username", "timestamp").agg(F.count("*").alias("n"))
                  .withColumn("day", F.to_date("timestamp")))
    by_day = Window.partitionBy("username", "day").orderBy("timestamp")
    days = Window.partitionBy("username").orderBy("day")

    day_last = per_second.groupBy("username", "day").agg(F.max("timestamp").alias("last_ts"))
    carry_prev = day_last.select(
        "username", "day", F.lag("last_ts").over(days).alias("prev_day_last"))

    secs = per_second.join(carry_prev, ["username", "day"])
    prev = F.coalesce(F.lag("timestamp").over(by_day), F.col("prev_day_last"))
    starts = secs.withColumn(
        "is_start",
        prev.isNull() | (F.unix_seconds("timestamp") - F.unix_seconds(prev) >= gap_s))

    start_ts = F.when(F.col("is_start"), F.col("timestamp"))
    day_start = starts.groupBy("username", "day").agg(F.max(start_ts).alias("last_start"))
    carry_start = day_start.select(
        "username", "day",
        F.max("last_start").over(days.rowsBetween(Window.unboundedPreceding, -1))
        .alias("earlier_start"))
    running = F.max(start_ts).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    labelled = (starts.join(carry_start, ["username", "day"])
                .withColumn("session_start", F.coalesce(running, F.col("earlier_start"))))
    return (labelled.groupBy("username", "session_start").agg(
        (F.max("timestamp") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
        F.sum("n").alias("comments")))


def author_day_profile(scored: DataFrame) -> DataFrame:
    """Per (author, UTC day): rows, mean score, flagged rows, active hours, first and last time."""
    rows = scored.where(F.col("username").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy("username", F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("comments"),
        F.avg(F.col("sentiment_score").cast("double")).alias("mean_sentiment"),
        F.count_if(fm.flag(F.col("comment"))).alias("flagged"),
        F.count_distinct(F.date_trunc("hour", "timestamp")).alias("active_hours"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"))


def approx_authors_per_hour(comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per UTC hour (HyperLogLog++, relative error ``rsd``)."""
    return (comments.where(F.col("username").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"))
            .agg(F.approx_count_distinct("username", rsd).alias("authors")))


# Reference SQL (DuckDB) of the activity queries over the chat_comments table.
AUTHOR_ACTIVITY_SQL = f"""
SELECT username, count(*)::BIGINT AS comments, count(DISTINCT comment)::BIGINT AS distinct_comments,
       count_if({sq.flag('comment')})::BIGINT AS flagged,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM chat_comments WHERE username IS NOT NULL GROUP BY username"""

TOP_AUTHORS_SQL = """
SELECT rank::INT AS rank, username, comments FROM (
  SELECT username, count(*)::BIGINT AS comments,
         row_number() OVER (ORDER BY count(*) DESC, username) AS rank
  FROM chat_comments WHERE username IS NOT NULL GROUP BY username)
WHERE rank <= 20"""

COMMENTS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', timestamp) AS window_start,
       date_trunc('minute', timestamp) + INTERVAL 1 MINUTE AS window_end,
       count(*)::BIGINT AS comments
FROM chat_comments WHERE timestamp IS NOT NULL GROUP BY 1, 2"""

BUSIEST_SECONDS_SQL = """
SELECT rank::INT AS rank, second, comments FROM (
  SELECT timestamp AS second, count(*)::BIGINT AS comments,
         row_number() OVER (ORDER BY count(*) DESC, timestamp) AS rank
  FROM chat_comments WHERE timestamp IS NOT NULL GROUP BY timestamp)
WHERE rank <= 10"""

REPEATED_COMMENTS_SQL = """
SELECT username, comment, count(*)::BIGINT AS copies, count(DISTINCT timestamp)::BIGINT AS distinct_times,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM chat_comments WHERE username IS NOT NULL AND comment IS NOT NULL
GROUP BY username, comment HAVING count(*) >= 2"""

AUTHOR_SESSIONS_SQL = """
WITH r AS (
  SELECT username, timestamp,
         CASE WHEN lag(timestamp) OVER w IS NULL
                OR timestamp - lag(timestamp) OVER w >= INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS start
  FROM chat_comments WHERE username IS NOT NULL AND timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY username ORDER BY timestamp)),
s AS (SELECT *, sum(start) OVER (PARTITION BY username ORDER BY timestamp
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM r)
SELECT username, min(timestamp) AS session_start, max(timestamp) + INTERVAL 5 MINUTE AS session_end,
       count(*)::BIGINT AS comments
FROM s GROUP BY username, sid"""

AUTHOR_DAY_PROFILE_SQL = f"""
SELECT username, timestamp::DATE AS day, count(*)::BIGINT AS comments,
       avg(sentiment_score::DOUBLE) AS mean_sentiment,
       count_if({sq.flag('comment')})::BIGINT AS flagged,
       count(DISTINCT date_trunc('hour', timestamp))::BIGINT AS active_hours,
       min(timestamp) AS first_at, max(timestamp) AS last_at
FROM {sq.sentiment_scores()} WHERE username IS NOT NULL AND timestamp IS NOT NULL
GROUP BY username, timestamp::DATE"""

VIEWER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT username, timestamp::DATE AS day FROM chat_comments
           WHERE username IS NOT NULL AND timestamp IS NOT NULL),
     f AS (SELECT username, min(day) AS first_day FROM d GROUP BY username),
     n AS (SELECT first_day, count(*)::BIGINT AS new_authors FROM f GROUP BY first_day)
SELECT first_day, (day - first_day)::INTEGER AS days_later, new_authors, count(*)::BIGINT AS active_authors,
       count(*) / new_authors AS retention
FROM d JOIN f USING (username) JOIN n USING (first_day) GROUP BY first_day, day, new_authors"""
