"""Check landed chat items and split accepted items from rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators.records import validate_items
from chorus.session import run_dir


def validation_job(spark: SparkSession, items: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write valid items to ``accepted`` and rejects with their reason to ``rejected``.

    The checked items are computed once: the job writes one table split by
    an ``accepted`` flag, so both outputs come from a single pass over the
    input, and returns every item with its reason (null when valid).
    """
    out = out_dir or run_dir(spark, "validation")
    checked = validate_items(items).withColumn("accepted", F.col("reason").isNull())
    (checked.write.mode("overwrite").partitionBy("accepted").parquet(out))
    both = spark.read.parquet(out)
    return both.select("datetime", "author", "message", "reason")
