"""The @mention graph: connected groups and PageRank, as iterative DataFrame jobs.

Both algorithms keep the graph as edge and vertex DataFrames and run one
join plus one aggregate per round. Each round's vertex table is written to the
shared folder in place of the last one, so lineage stays short and a lost
executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.text import mentions
from chorus.operators.graphs import connected_components
from chorus.session import discard, saved


def mention_edges(comments: DataFrame) -> DataFrame:
    """Distinct (src = author, dst = mentioned handle) pairs."""
    return (comments.where(F.col("username").isNotNull())
            .select(F.col("username").alias("src"),
                    F.explode(mentions(F.col("comment"))).alias("dst"))
            .distinct())


def components(comments: DataFrame) -> DataFrame:
    """Each node of the undirected mention graph with the least node of its group."""
    return connected_components(mention_edges(comments))


def pagerank(comments: DataFrame, damping: float = 0.85, max_rounds: int = 300) -> DataFrame:
    """PageRank of the directed mention graph (self-mentions left out).

    Rank mass of nodes without out-edges is spread evenly over all nodes, so
    ranks always sum to 1. Each round is one join and one aggregate; its ranks
    are written to the shared folder (which keeps the plan from growing round by
    round), and one small aggregate over them returns both the total
    change and the next round's dangling mass. Rounds stop when the total
    absolute change is so small that every rank is within 1e-4 (relative) of
    the fixed point.
    """
    edges = saved(mention_edges(comments).where(F.col("src") != F.col("dst")), "mention-edges")
    out_deg = edges.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("out_degree"))
    in_deg = edges.groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("in_degree"))
    nodes = (edges.select(F.col("src").alias("node"))
             .unionByName(edges.select(F.col("dst").alias("node"))).distinct())
    graph = saved(nodes.join(out_deg, "node", "left").join(in_deg, "node", "left")
                  .fillna(0, ["out_degree", "in_degree"]), "mention-degrees")
    n = graph.count()
    if n == 0:
        return graph.select("node", F.lit(None).cast("double").alias("rank"), "in_degree", "out_degree")
    # The error left after stopping is at most change * damping / (1 - damping);
    # every rank is at least (1 - damping) / n.
    tol = 1e-4 * (1.0 - damping) ** 2 / (damping * n)
    wedges = saved(edges.join(out_deg.withColumnRenamed("node", "src"), "src").select(
        "src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("share")), "mention-shares")
    discard(edges)
    ranks, written = graph.select("node", "out_degree", F.lit(1.0 / n).alias("rank")), None
    dangling = graph.where(F.col("out_degree") == 0).count() / n
    for _ in range(max_rounds):
        contrib = (wedges.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("node"))
                   .agg(F.sum(F.col("rank") * F.col("share")).alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.select("node", "out_degree", F.col("rank").alias("old"))
               .join(contrib, "node", "left")
               .select("node", "out_degree", "old",
                       (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank")))
        new = saved(new, "mention-ranks")
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                        F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))).alias("dangling")).first()
        if written is not None:
            discard(written)
        ranks, written = new.drop("old"), new
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is None or stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_rounds} rounds")
    return (ranks.join(graph.select("node", "in_degree"), "node")
            .select("node", "rank", "in_degree", "out_degree"))
