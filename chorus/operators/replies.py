"""Conversations rebuilt from @mentions: which comment each mention most likely answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.text import mentions

#: How far back an answered comment may lie.
REACH_MINUTES = 10


def reply_pairs(comments: DataFrame, minutes: int = REACH_MINUTES) -> DataFrame:
    """Each @mention with the mentioned author's latest comment in the ``minutes`` before it.

    An as-of join without a join: the comments of an author and the mentions of
    them meet in time slots as long as the reach, and each takes the last
    comment before it. A comment also goes to the slot after its own, so a slot
    finds its answers alone, and an author who writes or is mentioned all the
    time is spread over as many tasks as there are slots. Comments of one author
    and time count as the least of them. Mentions of oneself answer nothing.
    """
    reach = minutes * 60_000_000
    known = comments.select("username", "timestamp", "comment").dropna().distinct()
    at = F.unix_micros("timestamp")
    said = (known.groupBy("username", "timestamp").agg(F.min("comment").alias("answered_comment"))
            .select(F.col("username").alias("handle"), at.alias("at"), F.col("timestamp").alias("answered_at"), "answered_comment"))
    slot = F.floor(F.col("at") / reach)
    said = said.select("handle", "at", F.struct("answered_at", "answered_comment").alias("said"),
                       F.explode(F.array(slot, slot + 1)).alias("slot"))
    asked = (known.select(F.struct("username", "timestamp", "comment").alias("asked"), at.alias("at"), "username",
                          F.explode(F.array_distinct(mentions(F.col("comment")))).alias("handle"))
             .where(F.col("handle") != F.col("username")).select("handle", "at", "asked", slot.alias("slot")))
    before = Window.partitionBy("handle", "slot").orderBy("at").rangeBetween(-reach, -1)
    met = said.unionByName(asked, allowMissingColumns=True).withColumn("found", F.last("said", ignorenulls=True).over(before))
    return (met.where(F.col("asked").isNotNull() & F.col("found").isNotNull())
            .select("asked.username", "asked.timestamp", "asked.comment", "handle", "found.answered_comment", "found.answered_at"))


# Reference SQL (DuckDB): every earlier comment of the mentioned author within reach is compared.
REPLY_PAIRS_SQL = """
WITH k AS (SELECT DISTINCT username, timestamp, comment FROM chat_comments
           WHERE username IS NOT NULL AND timestamp IS NOT NULL AND comment IS NOT NULL),
m AS (SELECT DISTINCT *, unnest(regexp_extract_all(comment, '@([\\p{L}\\p{N}_]+)', 1)) AS handle FROM k)
SELECT m.username, m.timestamp, m.comment, m.handle, a.comment AS answered_comment, a.timestamp AS answered_at
FROM m JOIN k a ON a.username = m.handle AND m.handle <> m.username
  AND a.timestamp < m.timestamp AND a.timestamp >= m.timestamp - INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY m.username, m.timestamp, m.comment, m.handle ORDER BY a.timestamp DESC, a.comment) = 1"""
