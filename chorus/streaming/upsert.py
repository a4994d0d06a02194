"""An upsert table fed by a streaming aggregate in update mode.

Each micro-batch's changed rows are written to their own folder
``batch_id=N`` (overwritten if the batch is replayed, so a replay is
idempotent). A reader sees, per key, the row of the latest batch that
touched it. :func:`compact` writes those rows as a snapshot; with it, a reader
scans only the batches that came later, and older folders can be expired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start(updates: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run ``updates`` (a streaming aggregate) in update mode into the upsert table."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _latest(updates: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in updates.columns if c not in keys]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _updates(spark: SparkSession, table: str, snapshot: str | None) -> DataFrame:
    """All updates, or the snapshot's rows and the updates of later batches only."""
    updates = spark.read.parquet(table)
    if snapshot is None:
        return updates
    kept = spark.read.parquet(snapshot)
    upto = kept.agg(F.max("batch_id")).first()[0]
    return updates if upto is None else kept.unionByName(updates.where(F.col("batch_id") > upto))


def current(spark: SparkSession, table: str, keys: list[str], snapshot: str | None = None) -> DataFrame:
    """One row per key: the values written by the latest micro-batch that changed it."""
    return _latest(_updates(spark, table, snapshot), keys).drop("batch_id")


def compact(spark: SparkSession, table: str, keys: list[str], snapshot: str, earlier: str | None = None) -> None:
    """Write the current row of each key, with its batch, to a new snapshot folder.

    ``earlier`` is the snapshot before; only later batches are then read. The
    stream can go on meanwhile: batches that come later replace the kept rows.
    """
    _latest(_updates(spark, table, earlier), keys).write.mode("errorifexists").parquet(snapshot)
