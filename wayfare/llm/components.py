"""Connected components of links between 64-bit keys, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.workspace import work_dir


def _towards_least(edges: DataFrame) -> DataFrame:
    """Attach to each edge (a, b) the least neighbour of ``a``, itself included."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def _is_settled(edges: DataFrame) -> bool:
    """True if every key is tied to one other, which is tied to none itself."""
    keys = edges.select("a", F.lit(1).alias("ties"), F.lit(False).alias("root"))
    keys = keys.union(edges.select("b", F.lit(0), F.lit(True)))
    keys = keys.groupBy("a").agg(F.sum("ties").alias("ties"), F.max("root").alias("root"))
    return keys.where("ties > 1 or (ties = 1 and root)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of each key in ``links`` (a long, b long): its least key.

    Returns (key, component) for every key with a link to another. Large and small
    star steps alternate until every key is tied to its component's least key;
    each round's edges are written to the checkpoint folder.
    """
    work_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    while not _is_settled(edges):
        both = edges.union(edges.select("b", "a"))
        large = _towards_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = _towards_least(large)
        edges = small.select("b", "m").union(small.select("a", "m")).toDF("a", "b")
        edges = edges.where("a <> b").distinct().checkpoint()
    roots = edges.select("b", "b").toDF("key", "component").distinct()
    return edges.toDF("key", "component").union(roots)
