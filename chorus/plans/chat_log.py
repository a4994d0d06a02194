"""Append landed chat items to the text chat log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.records import format_chat_line
from chorus.operators.records import flatten_items
from chorus.session import saved


def log_lines(items: DataFrame) -> DataFrame:
    """``[datetime] author: message`` per item, null parts empty, nothing trimmed."""
    flat = flatten_items(items)
    return flat.select(format_chat_line(F.col("datetime"), F.col("author"), F.col("message"))
                       .alias("value"))


def _list_files(spark: SparkSession, folder: str) -> set[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return set()
    return {s.getPath().toString() for s in fs.listStatus(path) if s.isFile()}


def _checksum(lines: DataFrame) -> tuple:
    """Number of lines and a sum of their hashes, whatever their order."""
    return tuple(lines.agg(F.count("*"), F.sum(F.xxhash64("value").cast("decimal(38,0)"))).first())


def chat_log_job(spark: SparkSession, items: DataFrame, log_dir: str) -> DataFrame:
    """Append one entry per item to the log folder and return this run's entries.

    Earlier files are never touched: each run adds new part files. A message
    may hold newlines, and text alone cannot tell its later lines from new
    entries. So the entries are first written to a table, the log is appended
    from that table, and the table's rows are returned once the lines that the
    log has gained are known to be theirs.
    """
    entries = saved(log_lines(items), "log-entries")
    before = _list_files(spark, log_dir)
    entries.write.mode("append").option("lineSep", "\n").text(log_dir)
    added = sorted(p for p in _list_files(spark, log_dir) - before
                   if p.rsplit("/", 1)[-1].startswith("part-"))
    written = spark.read.option("lineSep", "\n").text(added) if added else spark.createDataFrame([], "value string")
    if _checksum(written) != _checksum(entries.select(F.explode(F.split("value", "\n", -1)).alias("value"))):
        raise RuntimeError(f"the lines appended to {log_dir} are not those of the chat items")
    return entries
