"""Sentiment scores, labels and their roll-ups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus import sql_fragments as sq
from chorus.functions import sentiment as fs
from chorus.functions.text import letter_runs


def lexicon_mapping(lexicon: DataFrame) -> dict[str, int]:
    """The lexicon as a dict. It is a parameter of the scorer, which holds it in its expression."""
    rows = lexicon.select("word", "weight").where(F.col("word").isNotNull() & F.col("weight").isNotNull()).collect()
    return {r["word"]: int(r["weight"]) for r in rows}


def score_comments(df: DataFrame, lexicon: DataFrame | Mapping[str, int],
                   comment: str = "comment") -> DataFrame:
    """Add ``sentiment_score`` (FLOAT) and ``sentiment`` (label) to each row."""
    mapping = lexicon if isinstance(lexicon, Mapping) else lexicon_mapping(lexicon)
    scored = df.withColumn("sentiment_score", fs.score(comment, mapping))
    return scored.withColumn("sentiment", fs.label(F.col("sentiment_score")))


def register_sql_functions(spark: SparkSession, lexicon: DataFrame | Mapping[str, int]) -> None:
    """Register ``sentiment_udf(text) -> FLOAT`` and ``hate_speech_udf(text) -> BOOLEAN``.

    Both are SQL functions whose bodies are the same built-in expressions the
    DataFrame code uses, so SQL callers stay inside the JVM (no Python UDF).
    """
    from chorus.functions.moderation import flag_sql

    mapping = lexicon if isinstance(lexicon, Mapping) else lexicon_mapping(lexicon)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION sentiment_udf(text STRING) RETURNS FLOAT RETURN "
        + fs.score_sql("text", mapping))
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION hate_speech_udf(text STRING) RETURNS BOOLEAN RETURN "
        + flag_sql("text"))


def label_counts(scored: DataFrame) -> DataFrame:
    """Comments per label; labels that do not occur have no row."""
    return scored.groupBy("sentiment").agg(F.count("*").alias("count"))


def sentiment_sample(scored: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` scored rows without their time (the first in a fixed order)."""
    return (scored.orderBy(F.col("timestamp").asc_nulls_last(), F.col("username").asc_nulls_first(),
                           F.col("comment").asc_nulls_first())
            .limit(n).select("username", "comment", "sentiment_score", "sentiment"))


def author_sentiment(scored: DataFrame) -> DataFrame:
    """Per author: comments, mean score and positive and negative counts."""
    return (scored.where(F.col("username").isNotNull()).groupBy("username").agg(
        F.count("*").alias("comments"),
        F.avg(F.col("sentiment_score").cast("double")).alias("mean_score"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "negative").alias("negative")))


def crosstab(scored_flagged: DataFrame) -> DataFrame:
    """Comments per (label, flag) pair that occurs."""
    return (scored_flagged.groupBy("sentiment", "is_hate_speech")
            .agg(F.count("*").alias("comments")))


def sentiment_by_minute(scored: DataFrame) -> DataFrame:
    """Per 1-minute UTC window: comments, mean score and label counts."""
    return (scored.where(F.col("timestamp").isNotNull())
            .groupBy(F.date_trunc("minute", "timestamp").alias("window_start"))
            .agg(*window_sentiment_aggs()))


def window_sentiment_aggs():
    """Aggregates of a window's scored rows: counts, mean score, label counts."""
    return [
        F.count("*").alias("comments"),
        F.avg(F.col("sentiment_score").cast("double")).alias("mean_score"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "neutral").alias("neutral"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"),
    ]



# Reference SQL (DuckDB) of the sentiment queries over chat_comments and lexicon.
SENTIMENT_SCORES_SQL = f"""
SELECT username, comment, timestamp, sentiment_score, sentiment FROM {sq.sentiment_scores()}"""

SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT sentiment, count(*)::BIGINT AS count FROM {sq.sentiment_scores()} GROUP BY sentiment"""

AUTHOR_SENTIMENT_SQL = f"""
SELECT username, count(*)::BIGINT AS comments, avg(sentiment_score::DOUBLE) AS mean_score,
       count_if(sentiment = 'positive')::BIGINT AS positive,
       count_if(sentiment = 'negative')::BIGINT AS negative
FROM {sq.sentiment_scores()} WHERE username IS NOT NULL GROUP BY username"""

SENTIMENT_FLAG_CROSSTAB_SQL = f"""
SELECT sentiment, {sq.flag('comment')} AS is_hate_speech, count(*)::BIGINT AS comments
FROM {sq.sentiment_scores()} GROUP BY 1, 2"""

SENTIMENT_BY_MINUTE_SQL = f"""
SELECT date_trunc('minute', timestamp) AS window_start, count(*)::BIGINT AS comments,
       avg(sentiment_score::DOUBLE) AS mean_score,
       count_if(sentiment = 'positive')::BIGINT AS positive,
       count_if(sentiment = 'neutral')::BIGINT AS neutral,
       count_if(sentiment = 'negative')::BIGINT AS negative
FROM {sq.sentiment_scores()} WHERE timestamp IS NOT NULL GROUP BY 1"""

SQL_FUNCTIONS_SQL = f"""
SELECT comment, sentiment_score, {sq.flag('comment')} AS is_hate_speech FROM {sq.sentiment_scores()}"""
