"""The batch job: one read of the batch topic, four datasets and the report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus import schemas
from chorus.operators import records, report, sentiment, words
from chorus.operators.sentiment import lexicon_mapping
from chorus.session import use_utc
from chorus.sources import files
from chorus.sources.topics import Topics, read_topic


@dataclass(frozen=True)
class BatchOutputs:
    """Output folders of a batch run under one root."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def processed(self) -> str:
        return f"{self.root}/processed"

    @property
    def sentiment(self) -> str:
        return f"{self.root}/sentiment_analysis"

    @property
    def word_counts(self) -> str:
        return f"{self.root}/word_counts"

    @property
    def report(self) -> str:
        return f"{self.root}/results"


def batch_job(spark: SparkSession, topics: Topics, lexicon: DataFrame, out_root: str,
              topic: str = schemas.BATCH_TOPIC) -> DataFrame:
    """Full recompute of every dataset and the report from one snapshot of the topic.

    1. The topic is read once, earliest to latest offset, and its parsed
       records are written as JSON lines (``raw``). This write is the snapshot:
       every later step reads the written files, never the topic again.
    2. ``processed`` (Parquet) is derived from the snapshot.
    3. ``sentiment_analysis`` and ``word_counts`` (most frequent first) are
       derived from ``processed``.
    4. The report (one JSON document, nulls kept) is put together from those
       datasets, so each comment is scored once.

    Every output is overwritten, so a rerun replaces the previous run.
    Returns the report read back from its JSON document.
    """
    use_utc(spark)
    out = BatchOutputs(out_root.rstrip("/"))
    rows = read_topic(spark, topics, topic)
    files.write_json(records.parse_payloads(rows, keep=()), out.raw)

    raw = spark.read.schema(schemas.WIRE_RECORD).json(out.raw)
    files.write_parquet(records.normalize(raw), out.processed)
    processed = spark.read.parquet(out.processed)

    files.write_parquet(sentiment.score_comments(processed, lexicon_mapping(lexicon)), out.sentiment)
    scored = spark.read.parquet(out.sentiment)

    counts = words.word_counts(processed).orderBy(*words.rank_order())
    files.write_parquet(counts, out.word_counts)

    doc = report.assemble_report(processed, scored, scored, spark.read.parquet(out.word_counts))
    files.write_json(doc.coalesce(1), out.report)
    return spark.read.schema(schemas.REPORT).json(out.report)


def summary_from_report(doc: DataFrame) -> DataFrame:
    """The run summary taken from a report row: totals, label counts, flag share, top 5."""
    dist = F.col("sentiment_distribution")
    return doc.select(
        F.col("hate_speech_metrics.total_comments").alias("total_comments"),
        F.coalesce(F.try_element_at(dist, F.lit("positive")), F.lit(0)).alias("positive_comments"),
        F.coalesce(F.try_element_at(dist, F.lit("negative")), F.lit(0)).alias("negative_comments"),
        F.col("hate_speech_metrics.hate_speech_percentage").alias("hate_speech_percentage"),
        F.slice("top_words", 1, 5).alias("top5"))
