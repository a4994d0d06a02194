"""Set aside topic records that are not usable comment records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.operators.records import quarantined_payloads
from chorus.session import run_dir
from chorus.sources import files


def quarantine_job(spark: SparkSession, topic_rows: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write quarantined records to their own Parquet table and return it read back.

    The table is kept apart from processed comments, so malformed payloads can
    be inspected or replayed without touching the analyses.
    """
    out = out_dir or run_dir(spark, "quarantine")
    files.write_parquet(quarantined_payloads(topic_rows), out)
    return spark.read.parquet(out)
