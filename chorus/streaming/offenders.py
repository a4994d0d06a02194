"""Live alerts for authors whose comments are flagged again and again.

Flagged messages of the topic are streaming state: one row for each distinct
payload, with the earliest time that it was sent. After every micro-batch the
messages around the changed ones are counted again and written to a table split
by day, so a record that comes late corrects the alerts that it belongs to. Each
micro-batch has its own folder and reads only earlier ones, so a batch that is
repeated after a failure writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chorus import schemas
from chorus.functions import moderation as fm
from chorus.operators import records
from chorus.sources.topics import Topics, read_topic_stream

#: An author with this many flagged messages within these minutes gives an alert.
LEAST, MINUTES = 3, 10
MICROS = 1_000_000
#: A message whose time moved to another day leaves a row without a time in the old one.
MESSAGE = ("payload STRING, username STRING, comment STRING, sent_at TIMESTAMP, flagged_count BIGINT, "
           "batch_id BIGINT, day DATE")


def flagged_messages(spark: SparkSession, topics: Topics, topic: str = schemas.RAW_TOPIC,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Running table of flagged messages with an author: records of equal bytes are one, with its first and last time."""
    rows = read_topic_stream(spark, topics, topic, max_files_per_trigger).withColumnRenamed("timestamp", "sent")
    keep = ("value", "sent")
    comments = records.normalize(records.parse_payloads(rows, keep), keep)
    return (comments.where(F.col("username").isNotNull() & fm.flag(F.col("comment")))
            .groupBy(F.col("value").cast("string").alias("payload"), "username", "comment")
            .agg(F.min("sent").alias("sent_at"), F.max("sent").alias("last_at")))


def counted(messages: DataFrame, minutes: int = MINUTES) -> DataFrame:
    """Add ``count``: messages of the same author in the ``minutes`` up to each one, itself included.

    Messages meet in slots of that length, and each also goes to the slot after
    its own, so the messages of a busy author are not one group.
    """
    span = minutes * 60 * MICROS
    at = F.unix_micros("sent_at")
    slot = F.floor(at / span)
    placed = messages.select("*", at.alias("at"), F.explode(F.array(F.lit(0), F.lit(1))).alias("guest")) \
        .withColumn("slot", slot + F.col("guest"))
    upto = Window.partitionBy("username", "slot").orderBy("at").rangeBetween(1 - span, 0)
    return placed.withColumn("count", F.count("*").over(upto)).where(F.col("guest") == 0).drop("at", "guest", "slot")


def _latest(rows: DataFrame) -> DataFrame:
    """The row of the last batch for each message and day, without those that moved away."""
    kept = rows.groupBy("payload", "day").agg(
        F.max_by(F.struct("username", "comment", "sent_at", "flagged_count"), "batch_id").alias("last"))
    return kept.select("payload", "day", "last.*").where(F.col("sent_at").isNotNull())


def _among(day: Column, days: set) -> Column:
    return day.isin(sorted(days)) if days else F.lit(False)


def watch(messages: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the count of flagged messages beside each one in ``table``, updated after every micro-batch."""

    def update(batch: DataFrame, batch_id: int) -> None:
        spark, margin = batch.sparkSession, F.expr(f"INTERVAL {MINUTES} MINUTES")
        changed = batch.withColumn("day", F.to_date("sent_at")).persist()
        # Counts can change from a message's first time to ten minutes after its last; they also need the day before.
        spans = changed.select(F.explode(F.sequence("day", F.to_date(F.col("last_at") + margin))).alias("day"))
        days = {r.day for r in spans.distinct().collect()}
        needed = days | {r.day for r in spans.select(F.date_sub("day", 1).alias("day")).distinct().collect()}
        before = spark.read.schema(MESSAGE).parquet(table) if batch_id and _has_rows(spark, table) else spark.createDataFrame([], MESSAGE)
        before = _latest(before.where((F.col("batch_id") < batch_id) & _among(F.col("day"), needed))
                         .join(changed.select("username").distinct(), "username", "left_semi"))
        fresh = changed.select("payload", F.col("day").alias("new_day"))
        others = before.join(fresh, "payload", "left")
        moved = others.where(F.col("new_day") != F.col("day")).select(
            "payload", "username", "comment", F.lit(None).cast("timestamp").alias("sent_at"),
            F.lit(None).cast("bigint").alias("flagged_count"), "day")
        now = (others.where(F.col("new_day").isNull()).drop("new_day")
               .unionByName(changed.drop("last_at"), allowMissingColumns=True))
        differs = _among(F.col("day"), days) & ~F.col("count").eqNullSafe(F.col("flagged_count"))
        rows = counted(now).where(differs).withColumn("flagged_count", F.col("count")).select(moved.columns)
        (rows.unionByName(moved).hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day")
         .parquet(f"{table}/batch_id={batch_id}"))
        changed.unpersist()

    writer = messages.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _has_rows(spark: SparkSession, table: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def alerts(spark: SparkSession, table: str, least: int = LEAST) -> DataFrame:
    """Messages with which an author had ``least`` or more flagged ones, as they stand now."""
    found = _latest(spark.read.schema(MESSAGE).parquet(table)).where(F.col("flagged_count") >= least)
    return found.select("payload", "username", "comment", "sent_at", "flagged_count")
