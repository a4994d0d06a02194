"""Search over the chat history: an inverted index kept as tables, and ranked answers from it.

The index holds every distinct comment once, with its number of terms, and a row
for each term of a comment. Those rows are split by a hash of the term and sorted
by it, so a search reads only the parts of the terms it asks for.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Parts of the index; scores closer than this count as equal.
PARTS, SAME_SCORE = 64, 9
#: Texts whose terms are counted together.
TOGETHER = 1000
TERM = r"[\p{L}\p{Nd}]+"


def terms(text: Column) -> Column:
    """All runs of letters and digits, composed (NFC) and lower-cased, repeats kept; ASCII text needs no composing."""
    @F.pandas_udf("string")
    def composed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")

    beyond_ascii = F.when(text.rlike(r"[^\x00-\x7F]"), text)
    return F.transform(F.regexp_extract_all(F.coalesce(composed(beyond_ascii), text), F.lit(TERM), 0), F.lower)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, length, term, count): each term of a text once."""
    for whole in batches:
        for start in range(0, len(whole), TOGETHER):
            batch = whole.slice(start, TOGETHER)
            held = pa.table({"row": pc.list_parent_indices(batch["terms"]), "term": pc.list_flatten(batch["terms"])})
            held = held.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")]).combine_chunks()
            row = held["row"]
            columns = [pc.take(batch["id"], row), pc.take(batch["length"], row), held["term"], held["count_all"]]
            yield from pa.table(columns, ["id", "length", "term", "count"]).to_batches()


def build_index(comments: DataFrame, root: str) -> None:
    """Write the index of processed comments under ``root``; null comments are left out."""
    spark = comments.sparkSession
    texts = (comments.where(F.col("comment").isNotNull()).groupBy("comment")
             .agg(F.count("*").alias("comments"), F.max("timestamp").alias("last_at")))
    texts.withColumn("terms", terms(F.col("comment"))).withColumn("id", F.monotonically_increasing_id()) \
        .write.mode("overwrite").parquet(f"{root}/texts")
    texts = spark.read.parquet(f"{root}/texts")
    texts.agg(F.count("*").alias("texts"), F.avg(F.size("terms")).alias("mean_length")).write.mode("overwrite").parquet(f"{root}/figures")
    # Repeats in a text are counted a few texts at a time, so a task's memory doesn't grow with its input.
    held = texts.select("id", F.size("terms").alias("length"), "terms").mapInArrow(_counted, "id long, length int, term string, count long")
    part = F.pmod(F.xxhash64("term"), F.lit(PARTS)).cast("int")
    (held.withColumn("part", part).hint("rebalance", F.col("part")).sortWithinPartitions("part", "term")
     .write.mode("overwrite").partitionBy("part").parquet(f"{root}/postings"))


def search(spark: SparkSession, root: str, queries: Sequence[str], most: int = 10) -> DataFrame:
    """The ``most`` best comments for each query, by how rare its terms are and how often a comment has them (BM25)."""
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(terms(F.col("query")))).alias("term"))
    wanted = asked.select("query", "term", F.pmod(F.xxhash64("term"), F.lit(PARTS)).cast("int").alias("part")).collect()
    if not wanted:
        return spark.createDataFrame([], "query string, rank int, comment string, score double, comments bigint, last_at timestamp")
    n, mean = spark.read.parquet(f"{root}/figures").first()
    found = spark.read.parquet(f"{root}/postings").where(
        F.col("part").isin(sorted({r.part for r in wanted})) & F.col("term").isin(sorted({r.term for r in wanted})))
    holding = {r.term: r["count"] for r in found.groupBy("term").count().collect()}
    rare = spark.createDataFrame([(r["query"], r.term, holding[r.term]) for r in wanted if r.term in holding], "query string, term string, d long")
    f, d = F.col("count"), F.col("d")
    weight = F.log(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(mean or 1.0)))
    scored = found.join(F.broadcast(rare), "term").groupBy("query", "id").agg(F.sum(weight).alias("score"))
    order = F.round("score", SAME_SCORE).desc()
    # Texts are fetched only for what may be among the best, equal scores included.
    best = scored.withColumn("rank", F.rank().over(Window.partitionBy("query").orderBy(order))).where(F.col("rank") <= most)
    texts = spark.read.parquet(f"{root}/texts").drop("terms")
    ranked = best.drop("rank").join(texts, "id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("query").orderBy(order, "comment")))
    return ranked.where(F.col("rank") <= most).select("query", "rank", "comment", "score", "comments", "last_at")


# Reference SQL (DuckDB): every comment is scored against the four queries.
COMMENT_SEARCH_SQL = r"""
WITH t AS (SELECT comment, count(*)::BIGINT AS comments, max(timestamp) AS last_at,
             list_transform(regexp_extract_all(nfc_normalize(comment), '[\p{L}\p{Nd}]+'), lambda x: lower(x)) AS terms
           FROM chat_comments WHERE comment IS NOT NULL GROUP BY comment),
q AS (SELECT query, unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(query)), '[\p{L}\p{Nd}]+'))) AS term
      FROM (VALUES ('penalty var'), ('great save keeper'), ('boring match'), ('café')) v(query)),
p AS (SELECT comment, len(terms) AS length, unnest(terms) AS term FROM t),
f AS (SELECT comment, length, term, count(*) AS f FROM p SEMI JOIN q USING (term) GROUP BY ALL),
d AS (SELECT term, count(*) AS d FROM f GROUP BY term),
s AS (SELECT query, comment, sum(ln(1 + ((SELECT count(*) FROM t) - d + 0.5) / (d + 0.5)) * 2.2 * f
             / (f + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(terms)) FROM t)))) AS score
      FROM f JOIN d USING (term) JOIN q USING (term) GROUP BY query, comment)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, comment)::INT AS rank, comment, score, comments, last_at
FROM s JOIN t USING (comment) QUALIFY rank <= 10"""
