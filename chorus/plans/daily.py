"""Day-partitioned tables that can be rewritten one UTC day at a time.

Both tables are Parquet folders split by ``day`` and written with dynamic
partition overwrite: a write replaces exactly the days present in the data
it writes and leaves every other day as it was. Rows without a time form
their own part (Spark's default partition for a null value).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators import words


def _select_days(df: DataFrame, days: Iterable[dt.date] | None, include_null: bool) -> DataFrame:
    if days is None:
        return df if include_null else df.where(F.col("day").isNotNull())
    chosen = F.col("day").isin(list(days))
    if include_null:
        chosen = chosen | F.col("day").isNull()
    return df.where(chosen)


def overwrite_days(df: DataFrame, path: str, everything: bool = False) -> None:
    """Replace the days of ``df``, or the whole table; rows of a day meet in few tasks, large days in more."""
    mode = "static" if everything else "dynamic"
    (df.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy("day").parquet(path))


def with_day(comments: DataFrame) -> DataFrame:
    """Processed comments with ``day``, the UTC date of their time (null without one)."""
    return comments.select("username", "comment", "timestamp",
                           F.to_date("timestamp").alias("day"))


def backfill_processed(comments: DataFrame, table: str, days: Iterable[dt.date] | None = None,
                       include_null: bool = True) -> None:
    """(Re)write the chosen days of the day-split processed table from ``comments``.

    ``days=None`` writes every day. Rewriting a day replaces it; rerunning the
    same days changes nothing.
    """
    overwrite_days(_select_days(with_day(comments), days, include_null), table)


def read_processed(spark: SparkSession, table: str) -> DataFrame:
    """The day-split processed table."""
    return spark.read.parquet(table).select("username", "comment", "timestamp", "day")


def merge_daily_word_counts(comments: DataFrame, table: str, days: Iterable[dt.date] | None = None,
                            include_null: bool = True) -> None:
    """Count words of the chosen days and replace those days' shares in the kept table.

    A chosen day that no longer has any word loses its share: it is written
    with one row that counts nothing. ``days=None`` replaces every day.
    """
    days = None if days is None else list(days)
    rows = words.word_rows(_select_days(with_day(comments), days, include_null), keep=("day",))
    per_day = rows.groupBy("day", "word").agg(F.count("*").alias("count"))
    if days is not None:
        chosen = [(d,) for d in days] + [(None,)] * include_null
        per_day = per_day.unionByName(comments.sparkSession.createDataFrame(chosen, "day date").select(
            "day", F.lit(None).cast("string").alias("word"), F.lit(0).cast("bigint").alias("count")))
    overwrite_days(per_day, table, everything=days is None and include_null)


def publish_word_counts(spark: SparkSession, table: str, out: str) -> DataFrame:
    """Write each word's count summed over every kept day as the word-count table, and read it back."""
    counts = (spark.read.parquet(table).where(F.col("word").isNotNull()).groupBy("word")
              .agg(F.sum("count").cast("bigint").alias("count")))
    counts.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB): the day table and the merged counts equal one full pass.
DAILY_PROCESSED_SQL = """
SELECT username, comment, timestamp, timestamp::DATE AS day FROM chat_comments"""

MERGED_WORD_COUNTS_SQL = words.WORD_COUNTS_SQL
