"""PageRank and shortest paths over a weighted directed graph given as an edge list.

For PageRank with damping ``d`` and ``N`` nodes, the ranks satisfy

    rank(v) = (1-d)/N + d * (sum_u rank(u) * p(u, v) + dangling / N)

where ``p(u, v)`` is the share of u's out-weight going to v and ``dangling`` is
the total rank of nodes without out-edges. The terms over N are the same for
every node, so ``rank`` is proportional to the solution of

    x = b + A x,   A = d * P^T,   b = 1/N

which is iterated: a join of the vector with the edges, and a sum by node.
At the solution the total of x is 1 more than the total of A x. Scaling x to
that after every few steps removes the error that would fade slowest (by d a
step), so well connected graphs need some 20 steps instead of 150.

Lineage is cut with ``checkpoint()`` every ``check_every`` steps, which is
also when convergence is tested; only two numbers reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.workspace import work_dir


def _plus_product(base: DataFrame, matrix: DataFrame, vector: DataFrame, partitions: int) -> DataFrame:
    """``base + matrix @ vector`` over vectors of (node, v); one aggregate.

    ``base`` must hold every node, so nodes without inflow keep their value.
    The sum is shuffled into ``partitions`` partitions by node.
    """
    flows = vector.join(matrix, vector["node"] == matrix["src"]).select(
        F.col("dst").alias("node"), (F.col("v") * F.col("w")).alias("v")
    )
    return base.unionByName(flows).repartition(partitions, "node").groupBy("node").agg(F.sum("v").alias("v"))


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_iterations: int = 1000,
    check_every: int = 5,
    nodes_per_partition: int = 200_000,
    node_col: str = "node",
    rank_col: str = "rank",
) -> DataFrame:
    """Stationary ranks of the nodes of ``edges``; ranks sum to 1.

    ``edges`` holds (src, dst, weight) rows with positive weights; repeated
    pairs are summed. Nodes are all ids seen at either end. Iterates until
    the L1 change over ``check_every`` steps is below ``tolerance``; fails if
    that takes more than ``max_iterations`` steps.
    """
    work_dir(edges.sparkSession)  # the checkpoint folder must be set before the first cut
    weighted = edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(
        F.sum(F.col(weight).cast("double")).alias("w")
    )
    out_weight = weighted.groupBy("src").agg(F.sum("w").alias("out_w"))
    matrix = (
        weighted.join(out_weight, "src")
        .select("src", "dst", (F.lit(damping) * F.col("w") / F.col("out_w")).alias("w"))
        .checkpoint()
    )
    # What a node passes on of its value: the damping, or nothing without out-edges.
    passes = matrix.select(F.col("src").alias("node"), F.lit(damping).alias("passed")).union(
        matrix.select(F.col("dst").alias("node"), F.lit(0.0).alias("passed"))
    )
    nodes = passes.groupBy("node").agg(F.max("passed").alias("passed")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias(node_col), F.lit(None).cast("double").alias(rank_col))
    # Rank vectors hold one row per node; size their shuffles by that count.
    parts = max(1, -(-n // nodes_per_partition))
    base = nodes.select("node", F.lit(1.0 / n).alias("v"))
    x = nodes.select("node", F.lit(1.0 / n / (1.0 - damping)).alias("v"))
    for _ in range(0, max_iterations, check_every):
        before = x
        for _ in range(check_every):
            x = _plus_product(base, matrix, x, parts)
        x = x.checkpoint()
        change = F.sum(F.abs(F.col("x.v") - F.col("before.v")))
        kept = F.sum(F.col("x.v") * (1 - F.col("passed")))
        delta, kept = x.alias("x").join(before.alias("before"), "node").join(nodes, "node").agg(change, kept).first()
        if delta < tolerance:
            break
        x = x.select("node", (F.col("v") / kept).alias("v"))
    else:
        raise RuntimeError(f"ranks still change after {max_iterations} iterations")
    total = x.agg(F.sum("v")).first()[0]
    return x.select(F.col("node").alias(node_col), (F.col("v") / total).alias(rank_col))


def shortest_paths(links: DataFrame, src: str, dst: str, cost: str) -> DataFrame:
    """The cheapest path between any two different nodes that one joins.

    ``links`` has a row for each linked pair, with a positive cost. Returns src, dst, the
    path's cost, and ``path``, its nodes in order; of equally cheap paths any one. Paths
    found or improved in one round are made a link longer in the next, until none gets
    cheaper. There are at most as many paths as pairs of nodes, whatever the links stand for.
    """
    work_dir(links.sparkSession)
    links = links.where(F.col(src) != F.col(dst)).select(src, dst, cost).checkpoint()
    step = links.select(F.col(src).alias("__at"), F.col(dst).alias("__next"), F.col(cost).alias("__step"))
    best = newest = links.withColumn("path", F.array(src, dst))
    while True:
        # A source's paths lie together, so its ways are compared where they are found.
        longer = newest.repartition(src).select(src, dst, cost).join(step, (F.col(dst) == F.col("__at")) & (F.col(src) != F.col("__next")))
        # A plain minimum and its node are kept in a hash table; a minimum of structs would sort all ways.
        total = F.col(cost) + F.col("__step")
        longer = longer.groupBy(F.col(src).alias("__src"), "__next").agg(F.min(total).alias("__cost"), F.min_by("__at", total).alias("__via"))
        known = best.select(F.col(src).alias("__src"), F.col(dst).alias("__next"), F.col(cost).alias("__known"))
        better = longer.join(known, ["__src", "__next"], "left").where("__known is null or __cost < __known")
        newest = better.join(newest, (F.col("__src") == F.col(src)) & (F.col("__via") == F.col(dst))).select(
            F.col("__src").alias(src),
            F.col("__next").alias(dst),
            F.col("__cost").alias(cost),
            F.array_append("path", F.col("__next")).alias("path"),
        )
        newest = newest.checkpoint()
        if newest.isEmpty():
            return best
        best = best.join(newest, [src, dst], "left_anti").unionByName(newest).checkpoint()
