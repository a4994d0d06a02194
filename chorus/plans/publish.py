"""Publish landed chat items to both comment topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus import schemas
from chorus.operators.records import encode_items
from chorus.sources.topics import Topics, write_topics

PROBE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def probe_record(spark: SparkSession, topic: str = schemas.RAW_TOPIC) -> DataFrame:
    """The start-up probe: ``{"test": "connection", "timestamp": <start time>}`` on the raw topic."""
    value = F.to_json(F.struct(F.lit("connection").alias("test"),
                               F.date_format(F.current_timestamp(), PROBE_FORMAT).alias("timestamp")))
    return spark.range(1).select(F.lit(topic).alias("topic"), value.cast("binary").alias("value"))


def fan_out(items: DataFrame, topics: tuple[str, ...] = (schemas.RAW_TOPIC, schemas.BATCH_TOPIC)) -> DataFrame:
    """One keyless record per item and topic: the item's JSON wire record as value."""
    encoded = encode_items(items).select("payload")
    return encoded.select(F.explode(F.array(*[F.lit(t) for t in topics])).alias("topic"),
                          F.col("payload").alias("value"))


def publish_job(spark: SparkSession, items: DataFrame, target: Topics) -> None:
    """Send the probe to the raw topic, then every item to both topics.

    Each step is one write; a failed write raises and stops the run, so a
    failure is never silent. Repeated items are sent again.
    """
    write_topics(probe_record(spark), target)
    write_topics(fan_out(items), target)
