"""Connected groups of any edge table, as joins and aggregates until nothing changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.session import discard, saved


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Each directed edge (u, v) with ``least``: the smallest of u and all its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").select("u", "v", F.least("u", "m").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for an edge table (src, dst): the least node of each node's group.

    Alternates two steps that keep groups and never add edges: every node
    hands its larger neighbours to the least node it knows, then its smaller
    ones. The edge table ends as one star around each group's least node. The
    loop stops only when a round changes nothing, so the result is never cut
    short. A hub's edges are joined to one row for the hub, which Spark can
    split, and each round is written to the shared folder in place of the one
    before. Edges with a null end are ignored; an end that only meets itself is
    its own group.
    """
    spark = edges.sparkSession
    known = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    stars = saved(known.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                  .distinct(), "edges")
    alone = stars.where(F.col("u") == F.col("v")).select(F.col("u").alias("node"))
    stars = stars.where(F.col("u") > F.col("v"))
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (_least_neighbour(both).where(F.col("v") > F.col("u"))
                  .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        smaller = _least_neighbour(larger)
        last, stars = stars, saved(smaller.select(F.col("v").alias("u"), F.col("least").alias("v"))
                                   .unionByName(smaller.select("u", F.col("least").alias("v")))
                                   .where(F.col("u") > F.col("v")).distinct(), "stars")
        discard(last)
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    members = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component"))
    lone = alone.select("node", F.col("node").alias("component"))
    return (members.unionByName(roots).unionByName(lone)
            .groupBy("node").agg(F.min("component").alias("component")))
