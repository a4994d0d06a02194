"""Message topics: Kafka when brokers are given, otherwise a table of topic rows.

Both forms yield Spark's Kafka row schema (key, value, topic, partition,
offset, timestamp, timestampType), so everything downstream is the same.
The file form is a Parquet table of such rows (optionally split into folders
by ``topic``); it is what a topic archive or a test fixture looks like.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus import schemas
from chorus.sources.files import spread, stream_reader


@dataclass(frozen=True)
class Topics:
    """Where topics live: Kafka brokers, or a folder/file of topic rows."""

    servers: str | None = None
    path: str | None = None
    options: dict = field(default_factory=dict)

    def __post_init__(self):
        if (self.servers is None) == (self.path is None):
            raise ValueError("give exactly one of servers or path")


def kafka_batch_options(servers: str, topic: str, extra: dict | None = None) -> dict:
    """Options for a bounded Kafka read of a whole topic, earliest to latest offset."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "endingOffsets": "latest",
        "failOnDataLoss": "true",
    }
    opts.update(extra or {})
    return opts


def kafka_stream_options(servers: str, topic: str, extra: dict | None = None) -> dict:
    """Options for a Kafka stream of a topic from its earliest offset."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    opts.update(extra or {})
    return opts


def kafka_write_options(servers: str, extra: dict | None = None) -> dict:
    """Options for writing rows with ``topic`` and ``value`` columns to Kafka."""
    opts = {"kafka.bootstrap.servers": servers}
    opts.update(extra or {})
    return opts


def read_topic(spark: SparkSession, topics: Topics, topic: str) -> DataFrame:
    """One whole topic as a bounded table of topic rows, read once.

    A topic with fewer partitions than the session has cores (the batch topic
    has one) is split further: Kafka reads use ``minPartitions``, file-backed
    topics are spread after the scan.
    """
    if topics.servers is not None:
        opts = {"minPartitions": str(spark.sparkContext.defaultParallelism), **topics.options}
        return (spark.read.format("kafka")
                .options(**kafka_batch_options(topics.servers, topic, opts)).load())
    return spread(read_topic_rows(spark, topics.path).where(F.col("topic") == F.lit(topic)))


def read_topic_between(spark: SparkSession, topics: Topics, topic: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The records of a topic created from ``start`` up to, but not at, ``end``.

    Kafka finds the offsets of both times; a file-backed topic is pruned by the
    times that its files hold.
    """
    if topics.servers is not None:
        millis = {"startingTimestamp": start, "endingTimestamp": end}
        topics = replace(topics, options={k: str(round(t.timestamp() * 1000)) for k, t in millis.items()} | topics.options)
    return read_topic(spark, topics, topic).where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))


def read_topic_rows(spark: SparkSession, path: str) -> DataFrame:
    """All topic rows of a file-backed topic table, every topic."""
    return spark.read.schema(schemas.TOPIC_ROW).parquet(path)


def read_topic_stream(spark: SparkSession, topics: Topics, topic: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic as a stream of topic rows from its earliest offset."""
    if topics.servers is not None:
        return (spark.readStream.format("kafka")
                .options(**kafka_stream_options(topics.servers, topic, topics.options)).load())
    reader, folder = stream_reader(spark, schemas.TOPIC_ROW, topics.path, max_files_per_trigger)
    return reader.parquet(folder).where(F.col("topic") == F.lit(topic))


def write_topics(records: DataFrame, topics: Topics) -> None:
    """Write rows with ``topic`` and ``value`` (and optional ``key``) to their topics.

    Kafka writes fail the job when any record cannot be delivered. The file
    form appends Parquet split by topic, so a reader of one topic prunes the rest.
    """
    if topics.servers is not None:
        (records.write.format("kafka")
         .options(**kafka_write_options(topics.servers, topics.options)).save())
        return
    (records.write.mode("append").partitionBy("topic").parquet(topics.path))
