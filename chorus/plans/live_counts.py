"""Word counts over all chat: a batch table up to a day, and a live stream from that day on.

The batch part covers whole days before its cutoff, and its folder is named by
the cutoff. The stream keeps its counts by day and knows nothing of the batch; a
reader takes the newest batch part that is complete, and live counts from its
cutoff on. So a later batch run takes days over from the stream in one step,
and no comment counts twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators import words
from chorus.sources.files import finished_folders, write_parquet
from chorus.streaming import upsert

COUNTS = "word STRING, count BIGINT"


def write_batch_part(comments: DataFrame, table: str) -> None:
    """Count the words of all comments before the latest comment's day; without timed comments that is none."""
    latest = comments.agg(F.max(F.to_date("timestamp"))).first()[0] or dt.date.min
    before = comments.where(F.to_date("timestamp") < F.lit(latest))
    write_parquet(words.word_counts(before), f"{table}/before={latest.isoformat()}")


def live_part(stream: DataFrame) -> DataFrame:
    """Running word counts of each day of a comment stream, for an upsert table; comments without a time are left out."""
    timed = stream.where(F.col("timestamp").isNotNull()).withColumn("day", F.to_date("timestamp"))
    return words.word_rows(timed, keep=("day",)).groupBy("day", "word").agg(F.count("*").alias("count"))


def served_counts(spark: SparkSession, batch_table: str, live_table: str) -> DataFrame:
    """(word, batch_count, live_count, count) as readers see them now."""
    parts = finished_folders(spark, batch_table)
    cutoff = parts[-1].partition("=")[2] if parts else dt.date.min.isoformat()
    batch = spark.read.schema(COUNTS).parquet(f"{batch_table}/{parts[-1]}") if parts else spark.createDataFrame([], COUNTS)
    live = upsert.current(spark, live_table, ["day", "word"]).where(F.col("day") >= F.lit(cutoff).cast("date"))
    both = batch.select("word", F.col("count").alias("batch_count"), F.lit(0).alias("live_count")).unionByName(
        live.select("word", F.lit(0).alias("batch_count"), F.col("count").alias("live_count")))
    summed = both.groupBy("word").agg(F.sum("batch_count").alias("batch_count"), F.sum("live_count").alias("live_count"))
    return summed.withColumn("count", F.col("batch_count") + F.col("live_count"))

