"""Erase authors from stored datasets: processed comments, scored comments and word counts, all split by day.

Only days with comments of those authors are rewritten. The processed comments
come last, since they tell which days those are: a run that was interrupted is
simply run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus import sql_fragments as sq
from chorus.operators import sentiment, words
from chorus.plans.daily import overwrite_days, with_day
from chorus.session import saved


def _day_counts(comments: DataFrame) -> DataFrame:
    return words.word_rows(comments, keep=("day",)).groupBy("day", "word").agg(F.count("*").alias("count"))


def store_datasets(comments: DataFrame, lexicon: DataFrame | Mapping[str, int], root: str) -> None:
    """Write the three datasets of processed comments under ``root``."""
    comments = with_day(comments)
    overwrite_days(comments, f"{root}/processed", everything=True)
    overwrite_days(sentiment.score_comments(comments, lexicon), f"{root}/scored", everything=True)
    overwrite_days(_day_counts(comments), f"{root}/word_counts", everything=True)


def _replace(rows: DataFrame, table: str, days: list[dt.date | None]) -> None:
    """Make the given days of a table hold ``rows`` and nothing else."""
    filled = {r.day for r in rows.select("day").distinct().collect()}
    overwrite_days(rows, table)
    for day in days:
        if day not in filled:
            folder = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
            rows.drop("day").limit(0).write.mode("overwrite").parquet(f"{table}/day={folder}")


def erase_authors(spark: SparkSession, root: str, authors: Iterable[str]) -> DataFrame:
    """Erase all comments of the named authors; names compare exactly, rows without an author stay.

    Returns one row a day (null: comments without a time): erased and kept
    comments, and ``word_total``, the sum of its word counts afterwards.
    """
    tables = {name: spark.read.parquet(f"{root}/{name}") for name in ("processed", "scored", "word_counts")}
    theirs = F.coalesce(F.col("username").isin(list(authors)), F.lit(False))
    found = saved(tables["processed"].groupBy("day").agg(
        F.count_if(theirs).alias("erased"), F.count_if(~theirs).alias("kept")), "erased-days")
    days = [r.day for r in found.where(F.col("erased") > 0).select("day").collect()]
    if days:
        touched = F.col("day").isin([d for d in days if d is not None])
        touched = F.coalesce(touched, F.lit(None in days))
        # What stays is written aside first, as a table can't be read while it is replaced.
        kept = {name: saved(tables[name].where(touched & ~theirs), name) for name in ("scored", "processed")}
        _replace(kept["scored"], f"{root}/scored", days)
        _replace(_day_counts(kept["processed"]), f"{root}/word_counts", days)
        _replace(kept["processed"], f"{root}/processed", days)
    total = spark.read.schema(tables["word_counts"].schema).parquet(f"{root}/word_counts").groupBy("day").agg(F.sum("count").alias("word_total"))
    total = total.select(F.col("day").alias("counted_day"), "word_total")
    return (found.join(total, F.col("day").eqNullSafe(F.col("counted_day")), "left")
            .select("day", "erased", "kept", F.coalesce("word_total", F.lit(0)).alias("word_total")))


# Reference SQL (DuckDB): counts of each day with and without the author NightOwl_Relay.
ERASED_DAYS_SQL = f"""
WITH c AS (SELECT timestamp::DATE AS day, coalesce(username = 'NightOwl_Relay', false) AS gone, comment FROM chat_comments),
w AS (SELECT day, unnest(string_split(comment, ' ')) AS word FROM c WHERE NOT gone),
t AS (SELECT day, count(*) AS n FROM w WHERE length(word) > 2 AND word NOT IN ({sq.STOP_LIST}) GROUP BY day)
SELECT c.day, count_if(gone)::BIGINT AS erased, count_if(NOT gone)::BIGINT AS kept, coalesce(any_value(t.n), 0)::BIGINT AS word_total
FROM c LEFT JOIN t ON c.day IS NOT DISTINCT FROM t.day GROUP BY c.day"""
