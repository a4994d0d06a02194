"""Ranks over a global order without pulling the data into one task.

``row_number()`` over an unpartitioned window sends every row to a single
task. Instead the rows are range-partitioned and sorted by the order, each
task numbers its own rows, and a table of per-partition row counts (one row
per partition, so its size is bounded by the partition count) turns local
numbers into global ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def rank_globally(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a dense, distinct 1-based rank by ``order`` and return rows in rank order.

    ``order`` must be a total order over the rows (ties broken), or ranks of
    tied rows are arbitrary but still distinct.
    """
    # monotonically_increasing_id = (partition index << 33) + row index in the partition.
    numbered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_id", F.monotonically_increasing_id()))
    numbered = numbered.checkpoint()  # fixes the partitioning for both uses below
    pid = F.shiftright(F.col("_id"), 33)
    local = numbered.withColumn("_pid", pid).withColumn("_local", F.col("_id") - F.shiftleft(pid, 33))
    counts = local.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    ranked = (local.join(F.broadcast(offsets), "_pid")
              .withColumn(name, F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local") + 1)
              .drop("_id", "_pid", "_local", "_before"))
    return ranked.orderBy(name)


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank",
          rank_type: str = "bigint") -> DataFrame:
    """The first ``k`` rows by ``order`` with rank 1..k (a per-task top-k, then a merge)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast(rank_type))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` within each group, with rank 1..k.

    Spark plans the rank filter as a group limit, so each task keeps only its
    local top ``k`` per group before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
