"""Counts, comment lengths and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.text import comment_length
from chorus.functions.times import iso_timestamp


def total_comments(comments: DataFrame) -> DataFrame:
    """Number of rows, all-null and repeated rows included."""
    return comments.agg(F.count("*").alias("total"))


def comment_lengths(comments: DataFrame) -> DataFrame:
    """Each comment with its length in code points."""
    return comments.select("comment", comment_length(F.col("comment")).alias("length"))


def length_stats(comments: DataFrame) -> DataFrame:
    """Row count, and mean, sample stddev, min and max of non-null lengths, in one aggregate."""
    n = comment_length(F.col("comment"))
    return comments.agg(
        F.count("*").alias("count"),
        F.avg(n).alias("mean"),
        F.stddev_samp(n).alias("stddev"),
        F.min(n).alias("min"),
        F.max(n).alias("max"))


def length_quantiles(comments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of non-null comment lengths.

    Spark's quantile sketch bounds the rank error by ``n / accuracy``.
    """
    q = F.percentile_approx(comment_length(F.col("comment")), [0.5, 0.9, 0.99], accuracy)
    return comments.agg(q.alias("q")).select(
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"))


def comment_sample(comments: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, chosen as the first in a fixed order (a per-task top-n)."""
    return (comments.orderBy(F.col("timestamp").asc_nulls_last(),
                             F.col("username").asc_nulls_first(),
                             F.col("comment").asc_nulls_first())
            .limit(n).select("username", "comment", "timestamp"))


def iso_times(comments: DataFrame) -> DataFrame:
    """Each time with its ISO-8601 text."""
    return comments.select("timestamp", iso_timestamp(F.col("timestamp")).alias("iso"))


# Reference SQL (DuckDB) of the statistics over the chat_comments table.
TOTAL_COMMENTS_SQL = "SELECT count(*)::BIGINT AS total FROM chat_comments"

COMMENT_LENGTH_SQL = "SELECT comment, length(comment)::INT AS length FROM chat_comments"

COMMENT_LENGTH_STATS_SQL = """
SELECT count(*)::BIGINT AS count, avg(length(comment))::DOUBLE AS mean,
       stddev_samp(length(comment))::DOUBLE AS stddev,
       min(length(comment))::INT AS min, max(length(comment))::INT AS max
FROM chat_comments"""

ISO_TIMESTAMP_SQL = """
SELECT timestamp, strftime(timestamp, '%Y-%m-%dT%H:%M:%S') AS iso FROM chat_comments"""
