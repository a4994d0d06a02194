"""Health of the message topics: partitions, retries, divergence and delivery lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus import schemas
from chorus.functions import records as rec
from chorus.functions.times import parse_timestamp


def partition_stats(rows: DataFrame) -> DataFrame:
    """Per (topic, partition): records, offset range, create-time range, null payloads."""
    return rows.groupBy("topic", "partition").agg(
        F.count("*").alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count_if(F.col("value").isNull()).alias("null_values"))


def duplicate_payloads(rows: DataFrame) -> DataFrame:
    """Payloads stored more than once in the same topic partition (producer retries)."""
    return (rows.where(F.col("value").isNotNull())
            .groupBy("topic", "partition", "value").agg(
                F.count("*").alias("copies"),
                F.min("offset").alias("first_offset"),
                F.max("offset").alias("last_offset"))
            .where(F.col("copies") >= 2)
            .select("topic", "partition", rec.decode_payload(F.col("value")).alias("payload"),
                    "copies", "first_offset", "last_offset"))


def topic_divergence(rows: DataFrame, raw: str = schemas.RAW_TOPIC,
                     batch: str = schemas.BATCH_TOPIC) -> DataFrame:
    """Payloads whose number of copies differs between the raw and the batch topic."""
    counts = (rows.where(F.col("value").isNotNull() & F.col("topic").isin(raw, batch))
              .groupBy("value").agg(
                  F.count_if(F.col("topic") == raw).alias("raw_copies"),
                  F.count_if(F.col("topic") == batch).alias("batch_copies")))
    return (counts.where(F.col("raw_copies") != F.col("batch_copies"))
            .select(rec.decode_payload(F.col("value")).alias("payload"),
                    "raw_copies", "batch_copies"))


def delivery_lag(rows: DataFrame, late_after_s: float = 30.0) -> DataFrame:
    """Per topic: timed records, mean and max lag of create time behind comment time, late records."""
    parsed = rec.parse_record(rec.decode_payload(F.col("value")))
    comment_time = parse_timestamp(parsed.getField("datetime"))
    lag = (F.unix_micros(F.col("timestamp")) - F.unix_micros(comment_time)) / F.lit(1e6)
    timed = rows.select("topic", lag.alias("lag")).where(F.col("lag").isNotNull())
    return timed.groupBy("topic").agg(
        F.count("*").alias("timed_records"),
        F.avg("lag").alias("mean_lag_s"),
        F.max("lag").alias("max_lag_s"),
        F.count_if(F.col("lag") > late_after_s).alias("late_records"))


# Reference SQL (DuckDB) of the topic queries over the topic_records table.
TOPIC_PARTITION_STATS_SQL = """
SELECT topic, partition, count(*)::BIGINT AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, min(timestamp) AS first_time, max(timestamp) AS last_time,
       count_if(value IS NULL)::BIGINT AS null_values
FROM topic_records GROUP BY topic, partition"""

DUPLICATE_PAYLOADS_SQL = """
SELECT topic, partition, decode(value) AS payload, count(*)::BIGINT AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM topic_records WHERE value IS NOT NULL
GROUP BY topic, partition, value HAVING count(*) >= 2"""

TOPIC_DIVERGENCE_SQL = """
SELECT decode(value) AS payload, count_if(topic = 'comments-raw')::BIGINT AS raw_copies,
       count_if(topic = 'comments-batch')::BIGINT AS batch_copies
FROM topic_records WHERE value IS NOT NULL AND topic IN ('comments-raw', 'comments-batch')
GROUP BY value HAVING count_if(topic = 'comments-raw') <> count_if(topic = 'comments-batch')"""

DECODE_PAYLOAD_SQL = """
SELECT topic, partition, "offset", decode(value) AS json_string FROM topic_records"""

TOPIC_SCAN_SQL = """
SELECT key, value, topic, partition, "offset", timestamp, timestampType
FROM topic_records WHERE topic = 'comments-batch'"""

DELIVERY_LAG_STATS_SQL = r"""
WITH t AS (
  SELECT topic, timestamp AS created,
         try(json_extract_string(decode(value), '$.datetime')) AS d
  FROM topic_records
  WHERE value IS NOT NULL AND try(json_type(decode(value))) = 'OBJECT'),
p AS (
  SELECT topic, created,
         CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(d, '%Y-%m-%d %H:%M:%S') END AS comment_time
  FROM t),
l AS (
  SELECT topic, (epoch_us(created) - epoch_us(comment_time::TIMESTAMPTZ)) / 1e6 AS lag
  FROM p WHERE comment_time IS NOT NULL)
SELECT topic, count(*)::BIGINT AS timed_records, avg(lag) AS mean_lag_s, max(lag) AS max_lag_s,
       count_if(lag > 30)::BIGINT AS late_records
FROM l GROUP BY topic"""
