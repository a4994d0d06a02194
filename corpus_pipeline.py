"""Turn raw documents into a training mix: five stages, each written before the next one reads it.

A stage takes (spark, docs, sf_dir): the session, the rows that the stage
before kept, and the data folder with further tables. All but the last return
the columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.keys import possibly_in
from chorus.llm import decontaminate, language, mixing, secrets, similar_sets
from chorus.session import saved
from chorus.sources.files import table_path

#: Documents whose language is less certain than this are rejected.
LEAST_CERTAINTY = 0.5
SOURCE_WEIGHTS = (5, 2, 1)


def judged(docs: DataFrame, column: str, operator: Callable[[DataFrame], DataFrame], keep: Callable | None = None) -> DataFrame:
    """The documents' own columns after an operator that adds ``column``, where ``keep`` says so.

    ``keep`` sees the added column. A document column of that name is set aside meanwhile.
    """
    own = f"own_{column}"
    rows = operator(docs.withColumnRenamed(column, own))
    return (rows.where(keep(F.col(column))) if keep else rows).select(
        *(F.col(own if c == column else c).alias(c) for c in docs.columns))


def without(docs: DataFrame, find: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """The documents but those whose id ``find`` returns for (doc_id, text); rows of one id stay or go together.

    Rows without an id go by their text instead.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), -1 - F.xxhash64("text").bitwiseAND((1 << 62) - 1))
    found = saved(find(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("found_id")).distinct(), name)
    # Only the few that may be among the found ones are shuffled for the join.
    maybe = possibly_in(key, found)
    return docs.where(~maybe).unionByName(
        docs.where(maybe).join(found, key == F.col("found_id"), "left_anti").select(*docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the languages that the collection labels."""
    model = language.train(docs)
    return judged(docs, "language", lambda rows: language.identify(rows, model),
                  lambda found: (found["lang"] != "und") & (found["score"] >= LEAST_CERTAINTY))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near-duplicates."""
    def copies(rows):
        return similar_sets.similar_documents(rows, 5, 80).where(F.col("component_id") != F.col("doc_id"))
    return without(docs, copies, "near-copies")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return without(docs, lambda rows: decontaminate.find_leaks(rows, items), "leaked")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each credential."""
    def redact(rows):
        size = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
        return (secrets.find_secrets(rows).withColumn("text", secrets.redacted(F.col("text"), F.col("secrets")))
                .withColumn("n_chars", size))
    return judged(docs, "secrets", redact)


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``: how many times."""
    def mix(rows):
        return mixing.mix_sources(rows.drop("copies"), SOURCE_WEIGHTS).withColumn("copies", F.col("mix.copies"))
    rows = docs.drop("copies").withColumn("copies", F.lit(0))
    return judged(rows, "mix", mix, lambda taken: taken["copies"] > 0)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("source mix", source_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
