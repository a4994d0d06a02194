"""From topic rows and chat items to processed comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions import records as rec
from chorus.functions.times import parse_timestamp

POSITION = ("topic", "partition", "offset")


def decode_payloads(rows: DataFrame) -> DataFrame:
    """topic, partition, offset and the payload as JSON text (nothing parsed)."""
    return rows.select(*POSITION, rec.decode_payload(F.col("value")).alias("json_string"))


def parse_payloads(rows: DataFrame, keep: tuple[str, ...] = POSITION) -> DataFrame:
    """Topic position plus datetime, author and message parsed from each payload.

    Every record gives one row; a payload that is not a usable JSON object
    gives three nulls.
    """
    parsed = rec.parse_record(rec.decode_payload(F.col("value"))).alias("r")
    return rows.select(*keep, parsed).select(
        *keep, F.col("r.datetime").alias("datetime"),
        F.col("r.author").alias("author"), F.col("r.message").alias("message"))


def normalize(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Wire fields to processed comments: username, comment and parsed timestamp."""
    return raw.select(
        *keep,
        F.col("author").alias("username"),
        F.col("message").alias("comment"),
        parse_timestamp(F.col("datetime")).alias("timestamp"),
    )


def processed_from_topic(rows: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Topic rows to processed comments, keeping the given position columns."""
    return normalize(parse_payloads(rows, keep=keep), keep=keep)


def flatten_items(items: DataFrame) -> DataFrame:
    """Chat items to the three flat wire fields; nothing trimmed or filtered."""
    return items.select(
        F.col("datetime"), F.col("author.name").alias("author"), F.col("message"))


def processed_from_items(items: DataFrame) -> DataFrame:
    """Chat items straight to processed comments."""
    return normalize(flatten_items(items))


def encode_items(items: DataFrame) -> DataFrame:
    """Chat items with their UTF-8 JSON wire record as ``payload``."""
    flat = flatten_items(items)
    return flat.select(
        "datetime", "author", "message",
        rec.encode_record(F.col("datetime"), F.col("author"), F.col("message")).alias("payload"))


def validate_items(items: DataFrame) -> DataFrame:
    """Chat items with the reason of the first failing check, or null when valid.

    Checks in order: ``no_time`` (time missing or not in the wire format),
    ``no_author`` (author or its name missing), ``no_message``.
    """
    flat = flatten_items(items)
    reason = (F.when(parse_timestamp(F.col("datetime")).isNull(), F.lit("no_time"))
              .when(F.col("author").isNull(), F.lit("no_author"))
              .when(F.col("message").isNull(), F.lit("no_message")))
    return flat.withColumn("reason", reason)


def quarantined_payloads(rows: DataFrame) -> DataFrame:
    """Records whose payload is not a usable comment record.

    Null values, invalid JSON, JSON that is not an object, and objects with
    none of the keys datetime, author, message (probe records among them).
    """
    text = rec.decode_payload(F.col("value"))
    return (rows.select(*POSITION, text.alias("payload"))
            .where(~rec.is_comment_record(F.col("payload"))))


def chat_log_records(lines: DataFrame) -> DataFrame:
    """Chat-log lines back to datetime, author and message; other lines give no row."""
    parsed = rec.parse_chat_line(F.col("value")).alias("p")
    return (lines.select(parsed).where(F.col("p").isNotNull())
            .select("p.datetime", "p.author", "p.message"))


# Reference SQL (DuckDB) of the record queries.
CHAT_FEED_SQL = "SELECT datetime, author.name AS author, message FROM chat_items"

CHAT_LOG_IMPORT_SQL = r"""
SELECT s.d AS datetime, s.a AS author, s.m AS message FROM (
  SELECT regexp_extract(line,
           '(?s)^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\] (.*?): (.*)\z',
           ['d', 'a', 'm']) AS s
  FROM (SELECT regexp_replace(value, '\r\z', '') AS line FROM chat_log)
  WHERE regexp_matches(line,
           '(?s)^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\] (.*?): (.*)\z'))"""

FORMAT_CHAT_LINE_SQL = """
SELECT '[' || coalesce(strftime(timestamp, '%Y-%m-%d %H:%M:%S'), '') || '] '
       || coalesce(username, '') || ': ' || coalesce(comment, '') AS line
FROM chat_comments"""

WIRE_TIME_SQL = r"""CASE WHEN regexp_full_match(datetime,
    '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END"""

PARSE_TIMESTAMP_SQL = f"SELECT datetime, {WIRE_TIME_SQL} AS timestamp FROM chat_items"

CHAT_ITEM_VALIDATION_SQL = f"""
SELECT datetime, author.name AS author, message,
       CASE WHEN ({WIRE_TIME_SQL}) IS NULL THEN 'no_time'
            WHEN author.name IS NULL THEN 'no_author'
            WHEN message IS NULL THEN 'no_message' END AS reason
FROM chat_items"""
