"""Words that the sentiment lexicon lacks, by how they lean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus import sql_fragments as sq
from chorus.functions.sentiment import INTENSIFIERS, NEGATORS
from chorus.functions.text import letter_runs
from chorus.operators.sentiment import lexicon_mapping, score_comments
from chorus.session import saved


def lexicon_candidates(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per unlisted word: positive and negative texts holding it, and its log-odds of being positive.

    Each distinct text counts once, so copied spam has no extra weight, and
    neutral texts play no part.
    """
    mapping = lexicon_mapping(lexicon)
    texts = comments.where(F.col("comment").isNotNull()).select("comment").distinct()
    leaning = score_comments(texts, mapping).where(F.col("sentiment") != "neutral")
    # The empty word stands for the text itself, so that the same aggregate gives the totals.
    held = F.array_append(F.array_distinct(letter_runs(F.col("comment"))), F.lit(""))
    counts = saved(leaning.select("sentiment", F.explode(held).alias("word")).groupBy("word").agg(
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "negative").alias("negative")), "word-leaning")
    total = counts.where(F.col("word") == "").first()
    positive, negative = (total["positive"], total["negative"]) if total else (0, 0)
    odds = ((F.col("positive") + 0.5) / (positive + 1)) / ((F.col("negative") + 0.5) / (negative + 1))
    return (counts.where(~F.col("word").isin("", *mapping, *INTENSIFIERS, *NEGATORS))
            .select("word", "positive", "negative", F.log(odds).alias("lean")))


# Reference SQL (DuckDB) over the chat_comments and lexicon tables.
LEXICON_CANDIDATES_SQL = f"""
WITH s AS (SELECT comment, sentiment = 'positive' AS liked
           FROM {sq.sentiment_scores('(SELECT DISTINCT comment FROM chat_comments WHERE comment IS NOT NULL)')}
           WHERE sentiment <> 'neutral'),
t AS (SELECT count_if(liked) AS p, count_if(NOT liked) AS n FROM s),
w AS (SELECT liked, unnest(list_distinct(regexp_extract_all({sq.lowered('comment')}, '\\p{{L}}+'))) AS word FROM s)
SELECT word, count_if(liked)::BIGINT AS positive, count_if(NOT liked)::BIGINT AS negative,
       ln(((count_if(liked) + 0.5::DOUBLE) / (p + 1)) / ((count_if(NOT liked) + 0.5::DOUBLE) / (n + 1))) AS lean
FROM w, t WHERE word NOT IN (SELECT word FROM lexicon) AND word NOT IN ('very', 'really', 'so', 'not', 'no', 'never')
GROUP BY word, p, n"""
