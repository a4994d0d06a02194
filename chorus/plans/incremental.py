"""The batch report kept up to date one day of records at a time.

A run reads only the records of its day. It writes the day's scored comments and
the day's share of every total: sums that can be added up, among them a sum of
squares for the deviation, and word counts. The totals of a run add the shares
up to its day, so they outlive the records in the topic. Running a day again
replaces its share and renews the totals from that day on.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus import schemas
from chorus.functions import moderation as fm
from chorus.functions.sentiment import LABELS
from chorus.functions.text import comment_length
from chorus.operators import records, sentiment, words
from chorus.operators.moderation import nearest_percentage
from chorus.sources import files
from chorus.sources.topics import Topics, read_topic_between

TOTALS = ("run_day DATE, new_comments BIGINT, total_comments BIGINT, positive BIGINT, neutral BIGINT, negative BIGINT, "
          "hate_speech_count BIGINT, hate_speech_percentage DOUBLE, mean_length DOUBLE, stddev_length DOUBLE, "
          "top_words ARRAY<STRUCT<word: STRING, count: BIGINT>>")
SUMS = ("comments", *LABELS, "flagged", "measured", "length", "squares")
#: One row a word with its count, and one row without a word that holds the sums.
SHARE = "word STRING, count BIGINT, " + ", ".join(f"{s} BIGINT" for s in SUMS)


def shares(scored: DataFrame) -> DataFrame:
    """What some scored comments add to the totals."""
    n = comment_length(F.col("comment")).cast("bigint")
    sums = scored.agg(F.count("*").alias("comments"), *(F.count_if(F.col("sentiment") == label).alias(label) for label in LABELS),
                      F.count_if(fm.flag(F.col("comment"))).alias("flagged"), F.count(n).alias("measured"),
                      F.coalesce(F.sum(n), F.lit(0)).alias("length"), F.coalesce(F.sum(n * n), F.lit(0)).alias("squares"))
    return words.word_counts(scored).unionByName(sums, allowMissingColumns=True)


def totals(spark: SparkSession, root: str, day: dt.date, k: int = 20) -> tuple:
    """The report figures over all kept days up to ``day``, as a row of ``TOTALS``."""
    kept = spark.read.schema(f"{SHARE}, run_day DATE").parquet(f"{root}/shares").where(F.col("run_day") <= day)
    summed = kept.groupBy("word").agg(
        F.sum("count").alias("count"), *(F.sum(s).alias(s) for s in SUMS),
        F.sum(F.when(F.col("run_day") == day, F.col("comments"))).alias("new_comments"))
    rated = summed.withColumn("percentage", nearest_percentage(F.col("flagged"), F.col("comments")))
    # The row without a word comes first, then the most used words.
    sums, *top = rated.orderBy(F.col("word").isNotNull(), *words.rank_order()).limit(k + 1).collect()
    n = sums.measured
    deviation = math.sqrt((n * sums.squares - sums.length ** 2) / (n * (n - 1))) if n > 1 else None
    return (day, sums.new_comments, sums.comments, *(sums[label] for label in ("positive", "neutral", "negative")), sums.flagged,
            sums.percentage, sums.length / n if n else None, deviation, [(r.word, r["count"]) for r in top])


def run_day(spark: SparkSession, topics: Topics, lexicon: Mapping[str, int], root: str, day: dt.date,
            topic: str = schemas.BATCH_TOPIC) -> None:
    """Add one UTC day of records, by the time that they were created, to the kept tables under ``root``."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    rows = read_topic_between(spark, topics, topic, start, start + dt.timedelta(days=1))
    folder = f"run_day={day.isoformat()}"
    comments = records.processed_from_topic(rows, keep=())
    files.write_parquet(sentiment.score_comments(comments, lexicon), f"{root}/scored/{folder}")
    files.write_parquet(shares(spark.read.parquet(f"{root}/scored/{folder}")), f"{root}/shares/{folder}")
    for name in files.finished_folders(spark, f"{root}/shares"):
        if name >= folder:
            row = totals(spark, root, dt.date.fromisoformat(name.partition("=")[2]))
            files.write_parquet(spark.createDataFrame([row], TOTALS).drop("run_day").coalesce(1), f"{root}/totals/{name}")


def history(spark: SparkSession, root: str) -> DataFrame:
    """The totals after each day's run."""
    kept = spark.read.schema(TOTALS).parquet(f"{root}/totals")
    return kept.select(*spark.createDataFrame([], TOTALS).columns)
