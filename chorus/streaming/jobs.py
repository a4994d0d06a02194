"""Streaming jobs over the raw comment topic and landed chat-item files.

Every job is a Structured Streaming query with a checkpoint folder. Sinks
are file tables (append) or, for results that change, an upsert table
written per micro-batch (see :mod:`chorus.streaming.upsert`). Restarting a
job from the same checkpoint resumes after the last committed micro-batch,
so no input row is lost or counted twice.

Windowed jobs use event time (the parsed comment time) with a watermark:
a window is emitted once, when the watermark passes its end, and rows
arriving behind the watermark are dropped. That bounds the state.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chorus import schemas
from chorus.functions import moderation as fm
from chorus.functions import sentiment as fs
from chorus.operators import records
from chorus.operators.ranking import top_k_per_group
from chorus.operators.sentiment import window_sentiment_aggs
from chorus.operators.words import rank_order, word_rows
from chorus.sources.files import read_chat_items_stream
from chorus.sources.topics import Topics, read_topic_stream
from chorus.streaming import upsert

WATERMARK = "30 seconds"
WINDOW = "1 minute"


def processed_stream(spark: SparkSession, topics: Topics, topic: str = schemas.RAW_TOPIC,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream of processed comments with partition and offset."""
    rows = read_topic_stream(spark, topics, topic, max_files_per_trigger)
    return records.processed_from_topic(rows)


def _start(df: DataFrame, sink: str, checkpoint: str, mode: str = "append",
           available_now: bool = True, fmt: str = "parquet") -> StreamingQuery:
    writer = (df.writeStream.format(fmt).outputMode(mode)
              .option("checkpointLocation", checkpoint).option("path", sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a processed stream to a Parquet table, checkpointed."""
    return _start(stream, sink, checkpoint, available_now=available_now)


def scored(stream: DataFrame, lexicon: Mapping[str, int]) -> DataFrame:
    """Add sentiment score and label to a processed stream (stateless)."""
    return (stream.withColumn("sentiment_score", fs.score("comment", lexicon))
            .withColumn("sentiment", fs.label(F.col("sentiment_score"))))


def flagged(stream: DataFrame) -> DataFrame:
    """Only the rows of a processed stream that the keyword flag marks."""
    return stream.where(fm.flag(F.col("comment")))


def processed_items_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed chat-item files as a stream of processed comments."""
    items = read_chat_items_stream(spark, path, fmt, max_files_per_trigger)
    return records.processed_from_items(items)


def deduplicated(spark: SparkSession, topics: Topics, topic: str = schemas.RAW_TOPIC,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One processed row per distinct payload; copies anywhere in the stream are dropped.

    The seen payloads are streaming state kept in the checkpoint. Copies may
    arrive at any distance in time, so the state is not bounded by a
    watermark; use the RocksDB state store provider for large topics.
    """
    rows = read_topic_stream(spark, topics, topic, max_files_per_trigger)
    unique = rows.where(F.col("value").isNotNull()).dropDuplicates(["value"])
    return records.normalize(records.parse_payloads(unique, keep=("value",)), keep=("value",)) \
        .select(F.col("value").cast("string").alias("payload"), "username", "comment", "timestamp")


def comment_rate(stream: DataFrame) -> DataFrame:
    """Comments per 1-minute event-time window, emitted when the window closes."""
    timed = stream.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", WATERMARK)
    return (timed.groupBy(F.window("timestamp", WINDOW).alias("w")).agg(F.count("*").alias("comments"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "comments"))


def sentiment_by_window(stream: DataFrame, lexicon: Mapping[str, int]) -> DataFrame:
    """Per 1-minute event-time window: comments, mean score and label counts."""
    timed = scored(stream.where(F.col("timestamp").isNotNull()), lexicon) \
        .withWatermark("timestamp", WATERMARK)
    return (timed.groupBy(F.window("timestamp", WINDOW).alias("w")).agg(*window_sentiment_aggs())
            .select(F.col("w.start").alias("window_start"), "comments", "mean_score",
                    "positive", "neutral", "negative"))


def window_word_counts(stream: DataFrame, watermark: str | None = WATERMARK) -> DataFrame:
    """Word counts per 1-minute event-time window (bounded by a watermark when given)."""
    timed = stream.where(F.col("timestamp").isNotNull())
    if watermark:
        timed = timed.withWatermark("timestamp", watermark)
    rows = word_rows(timed, keep=("timestamp",))
    return (rows.groupBy(F.window("timestamp", WINDOW).alias("w"), "word")
            .agg(F.count("*").alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "count"))


def running_word_counts(stream: DataFrame) -> DataFrame:
    """Running count of every word over the whole stream (state grows with the vocabulary)."""
    rows = word_rows(stream)
    return rows.groupBy("word").agg(F.count("*").alias("count"))


def trending_words(stream: DataFrame, sink: str, checkpoint: str, k: int = 5,
                   available_now: bool = True) -> StreamingQuery:
    """Top ``k`` words of each 1-minute window, appended once the window closes.

    The windowed counts run in append mode, so a micro-batch holds only
    windows that just closed, each complete; ranking them in ``foreachBatch``
    is then exact. A replayed micro-batch rewrites its own output folder.
    """
    counts = window_word_counts(stream)

    def rank_batch(batch: DataFrame, batch_id: int) -> None:
        ranked = top_k_per_group(batch, ["window_start"], rank_order(), k)
        out = ranked.select("window_start", "window_end", "word", "count",
                            F.col("rank").cast("int").alias("rank"))
        out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(rank_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def upsert_counts(counts: DataFrame, table: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Publish the changed rows of a running aggregate after every micro-batch."""
    return upsert.start(counts, table, checkpoint, available_now=available_now)


def windowed_append(df: DataFrame, sink: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append closed windows of a watermarked aggregate to a Parquet table."""
    return _start(df, sink, checkpoint, mode="append", available_now=available_now)
