"""Estimates in bounded memory: distinct words and frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.operators import words
from chorus.operators.ranking import top_k


def vocabulary_size(comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, relative error ``rsd``)."""
    return (words.word_rows(comments)
            .agg(F.approx_count_distinct("word", rsd).alias("distinct_words")))


def top_words(comments: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent words with estimated counts, found in bounded memory.

    Each task keeps a frequent-items sketch of at most ``tracked`` words, and
    the sketches are merged. With the default, a count is off by at most 0.03%
    of all words.
    """
    sketch = F.call_function("approx_top_k", F.col("word"), F.lit(k), F.lit(tracked))
    found = words.word_rows(comments).agg(sketch.alias("top")).select(F.inline("top").alias("word", "est_count"))
    ranked = top_k(found, [F.col("est_count").desc(), F.col("word").asc()], k, rank_type="int")
    return ranked.select("rank", "word", "est_count")
