"""Mix the documents of several sources towards target weights.

Words are summed by source and by the leading bits of each document's hash.
The bucket in which a source's running sum passes its budget is cut again by
the next bits, and only that bucket, until one document is left in it. The
result is one hash threshold for each source; a document is taken when its
hash lies below. Documents are never sorted or moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.session import saved

BITS, LEVEL_BITS = 60, 12


def word_count(text: Column) -> Column:
    """Number of blank-separated words (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_hash(doc_id: Column, text: Column) -> Column:
    """A 60-bit hash of the id, so that reruns agree; rows without an id go by their text."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.when(doc_id.isNull(), text)), 64 - BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Add ``target`` to (source, source_size), one row a source.

    Sources in code-point order, null last, take the weights in turn and share
    the sum of all sizes. A target stops at ``most_repeats`` times its source's
    size; what is over goes to the others by weight. Filling sources by rising
    size per weight, the level all others reach is the highest seen on the way.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                       (place % len(weights) + 1).cast("int")))
    most = F.col("source_size") * F.lit(float(most_repeats))
    filling = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum(most).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    level = left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(most, F.col("level") * F.col("weight")).alias("target")))


def mixing_plan(docs: DataFrame, weights: Sequence[float], most_repeats: int = 3) -> DataFrame:
    """One row a source: source, source_size, target, rounds, threshold.

    A document is taken ``rounds`` times, and once more if its hash lies below
    ``threshold``. The last document on the boundary goes to the nearer side.
    """
    items = saved(docs.select("source", word_count(F.col("text")).alias("size"),
                              document_hash(F.col("doc_id"), F.col("text")).alias("hash")), "mix-sizes")
    sizes = items.groupBy("source").agg(F.sum("size").alias("source_size"))
    rounds = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    plan = saved(source_targets(sizes, weights, most_repeats).withColumn("rounds", rounds.cast("int"))
                 .withColumn("need", F.col("target") - F.col("rounds") * F.col("source_size")), "mix-targets")
    edge = plan.select(F.col("source").alias("s"), F.lit(0).cast("long").alias("prefix"), "need")
    for low in range(BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        inside = items.join(edge, items["source"].eqNullSafe(edge["s"])
                            & (F.shiftright("hash", low + LEVEL_BITS) == F.col("prefix")))
        buckets = (inside.groupBy("source", F.shiftright("hash", low).alias("bucket"))
                   .agg(F.sum("size").alias("words"), F.min("need").alias("need"),
                        (F.min("hash") != F.max("hash")).alias("several")))
        running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        passed = (buckets.withColumn("upto", F.sum("words").over(running)).where(F.col("upto") > F.col("need"))
                  .groupBy("source").agg(F.min_by(F.struct("bucket", "words", "upto", "need", "several"), "bucket")
                                         .alias("b")))
        edge = saved(passed.select(
            F.col("source").alias("s"), F.col("b.bucket").alias("prefix"), "b.words", "b.several",
            (F.col("b.need") - F.col("b.upto") + F.col("b.words")).alias("need")), "mix-edge")
        if low == 0 or edge.where("several").isEmpty():
            break
    nearer = F.when(F.col("e.words") <= 2 * F.col("e.need"), 1).otherwise(0)
    return (plan.alias("p").join(edge.alias("e"), F.col("p.source").eqNullSafe(F.col("e.s")), "left")
            .select("p.source", "p.source_size", "p.target", "p.rounds",
                    F.coalesce(F.shiftleft(F.col("e.prefix") + nearer, low), F.lit(0)).alias("threshold")))


def mix_sources(docs: DataFrame, weights: Sequence[float], most_repeats: int = 3) -> DataFrame:
    """All rows of ``docs`` (doc_id, text, source, ...) with a struct column ``mix``.

    ``mix`` holds size (words of the text), source_size, target and copies, the
    times that the mix takes the document (0: left out). Null and empty texts
    have size 0; a null source is a source of its own; rows with one doc_id are
    taken or left together. A column that is already named ``mix`` is replaced.
    """
    plan = saved(mixing_plan(docs, weights, most_repeats).select(F.struct("*").alias("_plan")), "mix-plan")
    size = word_count(F.col("text"))
    below = document_hash(F.col("doc_id"), F.col("text")) < F.col("_plan.threshold")
    joined = docs.join(plan, docs["source"].eqNullSafe(F.col("_plan.source")))
    return joined.withColumn("mix", F.struct(
        size.alias("size"), F.col("_plan.source_size"), F.col("_plan.target"),
        (F.col("_plan.rounds") + below.cast("int")).alias("copies"))).drop("_plan")
