"""Hash trees over tables of documents, to prove what a data set held.

Each row has a digest, its leaf. In each tree, every 16 neighbouring nodes become one node,
the digest of theirs, until a single one is left; the roots of all trees are in turn the
leaves of one last tree. Its root stands for the whole table, and a row's proof, the nodes
beside its own path to the root, shows that the row was part of it.

Nodes are kept as text: an aligned block of 256 nodes is one string of hexadecimal digits.
As digests have a fixed width, substrings of it are the runs to be hashed into parents, and
the substrings on both sides of a node are its siblings. A block leaves one node to the next
round, so that rows are grouped once, and every later round is 256 times smaller. Only
digests are moved, never the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.workspace import work_dir

#: Nodes under one parent.
RUN = 16
_WIDTH = 64
_PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of column values, each written as its length in bytes, a colon and its text; null is ``-``."""
    texts = (column.cast("string") for column in columns)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def proof_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings in its ``proof``."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in ``proof``, from the leaf's on, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's ``position`` in its ``tree`` and the ``size`` of the tree.

    A range shuffle spreads large trees over many tasks. Counts of each task's rows give
    the position of its first one.
    """
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # Within a task these ids count up by one; the bits above 33 number the task.
    ordered = ordered.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    ordered = ordered.withColumn("task", F.shiftright("place", 33))
    stretches = ordered.groupBy("tree", "task").agg(F.min("place").alias("start"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("task")) - F.col("rows")
    stretches = stretches.select(
        F.col("tree").alias("in_tree"),
        F.col("task").alias("in_task"),
        (before - F.col("start")).alias("shift"),
        F.sum("rows").over(tree).alias("size"),
    )
    same = F.col("tree").eqNullSafe(F.col("in_tree")) & (F.col("task") == F.col("in_task"))
    return ordered.join(stretches, same).select(*nodes.columns, (F.col("place") + F.col("shift")).alias("position"), "size")


def _parents(level: Column) -> Column:
    """The digests of all runs of a level, one after another."""
    width = RUN * _WIDTH
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda run: F.sha2(F.substring(level, run * width + 1, F.lit(width)), 256)), "")


def _beside(level: Column, place: Column) -> Column:
    """The siblings of the node at ``place`` of a level: its run without itself."""
    start, inside = F.floor(place / RUN) * RUN * _WIDTH, place % RUN * _WIDTH
    left = F.substring(level, (start + 1).cast("int"), inside.cast("int"))
    right = F.substring(level, (start + inside + _WIDTH + 1).cast("int"), ((RUN - 1) * _WIDTH - inside).cast("int"))
    return F.struct(left.alias("left"), right.alias("right"))


def _climb(nodes: DataFrame, largest: int, single: bool = False) -> DataFrame:
    """Give each node's ``item`` its ``proof``, the ``subroot`` of its tree and the ``root`` of all.

    ``nodes`` has the columns tree, position, size, digest and item; ``largest`` is the
    largest size. A ``single`` tree has no other tree above it.
    """
    if largest <= 1:
        nodes = nodes.select("tree", "item", F.col("digest").alias("subroot"))
        if single:
            return nodes.select("item", F.array().cast(_PROOF).alias("proof"), "subroot", F.col("subroot").alias("root"))
        roots = nodes.select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "subroot", "item")
        roots = _numbered(roots.select("tree", "name", F.col("subroot").alias("digest"), F.struct("item", "subroot").alias("item")), ["name"])
        trees = roots.agg(F.max("size")).first()[0] or 0
        return _climb(roots, trees, single=True).select("item.item", "proof", "item.subroot", "root")
    block = F.floor(F.col("position") / RUN**2)
    member = F.struct((F.col("position") % RUN**2).alias("place"), "digest", "item")
    blocks = nodes.groupBy("tree", "size", block.alias("block")).agg(F.array_sort(F.collect_list(member)).alias("members"))
    blocks = blocks.withColumn("low", F.array_join("members.digest", ""))
    blocks = blocks.withColumn("middle", F.when(F.col("size") > 1, _parents(F.col("low"))).otherwise(F.col("low")))
    blocks = blocks.withColumn("top", F.when(F.col("size") > RUN, _parents(F.col("middle"))).otherwise(F.col("middle"))).checkpoint()
    upper = blocks.select(
        "tree",
        F.col("block").alias("position"),
        F.ceil(F.col("size") / RUN**2).alias("size"),
        F.col("top").alias("digest"),
        F.struct("tree", "block").alias("item"),
    )
    above = _climb(upper, -(-largest // RUN**2), single)
    same = F.col("tree").eqNullSafe(F.col("item.tree")) & (F.col("block") == F.col("item.block"))
    members = blocks.join(above, same).select("size", "low", "middle", "proof", "subroot", "root", F.explode("members").alias("member"))
    place = F.col("member.place")
    none = F.array().cast(_PROOF)
    own = F.when(F.col("size") > 1, F.array(_beside(F.col("low"), place))).otherwise(none)
    parent = F.when(F.col("size") > RUN, F.array(_beside(F.col("middle"), F.floor(place / RUN)))).otherwise(none)
    return members.select("member.item", F.concat(own, parent, "proof").alias("proof"), "subroot", "root")


def build_manifest(leaves: DataFrame, tree: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Build a tree for each value of column ``tree``, and one tree over their roots.

    ``leaves`` has a row for each document with its digest in column ``leaf``. In its tree
    the rows ascend by ``order``; trees ascend by name, null first. Rows equal in both
    ascend by their leaf, so the root depends on the rows alone, not on how they are stored.

    Returns a row for each leaf: ``row``, a struct of its columns as given; ``proof``, the
    siblings to the left and right on each level; ``subroot``; and ``root``. Without rows
    there is no root. Columns of ``leaves`` must be of types that can be sorted.
    """
    work_dir(leaves.sparkSession)
    nodes = leaves.select(
        F.col(tree).alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct(*leaves.columns).alias("item")
    )
    # Digests are made once, before the shuffle looks for even ranges.
    nodes = _numbered(nodes.checkpoint(), ["order", "digest"])
    largest = nodes.agg(F.max("size")).first()[0] or 0
    return _climb(nodes, largest).withColumnRenamed("item", "row")
