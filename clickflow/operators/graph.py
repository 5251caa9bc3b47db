"""Iterative graph jobs as DataFrame loops.

Each round is a join plus a grouped aggregate; the state is checkpointed to
the session's checkpoint folder (every round, or every few rounds with the
rounds between cached), which cuts the lineage so late rounds plan and
recover as cheaply as early ones. Spark's driver only reads one or two
numbers per round (how much changed) to decide whether to stop.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(pairs: DataFrame, node: str, via: str) -> DataFrame:
    """Components of the bipartite graph ``node`` -- ``via``.

    Two nodes are linked when they share a ``via`` value. Returns (node,
    component) with component = the smallest node id of the component.
    Labels spread by minimum in both directions each round: a ``via`` value
    takes the least label of its nodes, then a node the least label of its
    ``via`` values. Both steps are partial aggregates, so a ``via`` value
    shared by very many nodes collapses map-side. A label is itself a node, so
    each node then takes its label's own label, which shortens what is left of
    a long chain by about half each round. Each round's labels carry a changed
    flag and are checkpointed, so one job per round both advances and tests
    convergence; rounds go on until no label changes.
    """
    edges = pairs.select(node, via).distinct().checkpoint()
    labels = edges.select(node).distinct().withColumn("label", F.col(node)).checkpoint()
    while True:
        via_label = edges.join(labels, node).groupBy(via).agg(F.min("label").alias("vl"))
        spread = (edges.join(via_label, via).groupBy(node).agg(F.min("vl").alias("label"))
                  .join(labels.withColumnRenamed("label", "old"), node))
        ahead = labels.select(F.col(node).alias("label"), F.col("label").alias("ahead"))
        labels = (spread.join(ahead, "label")
                  .select(node, F.least("label", "ahead").alias("label"), "old")
                  .select(node, "label", (F.col("label") != F.col("old")).alias("changed"))
                  .checkpoint())
        if labels.where("changed").isEmpty():
            return labels.select(node, F.col("label").alias("component"))
        labels = labels.drop("changed")


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tol: float = 1e-10,
             checkpoint_every: int = 8) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    rank(p) = (1 - d)/N + d * (sum over q->p of rank(q) * w(q,p) / out(q)
    + dangling/N). Iterates until the L1 change is below ``tol``.

    Every node also has a zero-weight link to itself, so one join of the
    links with the current ranks yields, per node, its inflow, its previous
    rank and whether it has out-links; each round reads the previous ranks
    once, the plan grows by one step per round, and ranks are cached each
    round and checkpointed every ``checkpoint_every`` rounds. One aggregate
    per round gives the change and the next round's dangling mass.
    """
    out = edges.groupBy(src).agg(F.sum(weight).alias("out_w"))
    real = (edges.join(out, src)
            .select(F.col(src).alias("q"), F.col(dst).alias("p"),
                    (F.col(weight) / F.col("out_w")).alias("share"),
                    F.lit(False).alias("self"), F.lit(True).alias("q_has_out")))
    nodes = (edges.select(F.col(src).alias("p")).union(edges.select(F.col(dst).alias("p")))
             .distinct())
    nodes = (nodes.join(out.select(F.col(src).alias("p"), F.lit(True).alias("has_out")), "p",
                        "left")
             .select("p", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    selfs = nodes.select(F.col("p").alias("q"), "p", F.lit(0.0).alias("share"),
                         F.lit(True).alias("self"), F.col("has_out").alias("q_has_out"))
    links = real.unionByName(selfs).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("p").alias("page"), F.lit(0.0).alias("rank"))
    ranks = nodes.select("p", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = (nodes.where(~F.col("has_out")).count()) / n
    previous = None
    for round_no in count(1):
        base = (1.0 - damping) / n + damping * dangling / n
        step = (links.join(ranks.withColumnRenamed("p", "q"), "q")
                .groupBy("p")
                .agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"),
                     F.max(F.when(F.col("self"), F.col("rank"))).alias("old"),
                     F.max(F.when(F.col("self"), F.col("q_has_out"))).alias("has_out"))
                .select("p", "has_out", "old",
                        (F.lit(base) + F.lit(damping) * F.col("inflow")).alias("rank")))
        step = step.checkpoint() if round_no % checkpoint_every == 0 else step.persist()
        stats = step.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                         F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0))
                         .alias("dangling")).first()
        if previous is not None:
            previous.unpersist()
        previous = step
        ranks = step.select("p", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    return ranks.select(F.col("p").alias("page"), "rank")
