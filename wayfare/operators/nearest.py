"""Most similar vectors for every vector of a table.

An inverted index saves most comparisons: vectors are dealt to cells around centres, and a
vector is compared with those of the few cells nearest to it. Inside a cell similarities are
exact. How many cells are needed is measured: for some vectors all cells are searched, and
enough are taken to find the wanted share of their true neighbours. Data without any
structure need many cells, well clustered ones few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.workspace import work_dir

#: Vectors of a cell on average; no more than MOST_CELLS are made.
CELL = 1 << 14
MOST_CELLS = 4096
#: Vectors compared in one task: those of a cell, and those looking for neighbours there.
BLOCK = 1 << 15
#: Vectors that the centres are learnt from, and those that the search is tried with.
SAMPLE = 1 << 16
TRIALS = 256
#: Similarities held at once, so that a task's memory doesn't depend on the size of its cell.
AT_ONCE = 1 << 21


def unit_vectors(vectors: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """Usable vectors at length 1: (id, unit). Left out are those null, empty, zero, or with an element not finite."""
    values = F.transform(vector, lambda x: x.cast("double"))
    largest = F.array_max(F.transform(values, F.abs))
    # NaN counts as the largest of numbers.
    whole = ~F.exists(values, lambda x: x.isNull()) & (largest > 0) & (largest < float("inf"))
    scaled = vectors.where(whole).select(F.col(vector_id).alias("id"), F.transform(values, lambda x: x / largest).alias("unit"))
    length = F.sqrt(F.aggregate("unit", F.lit(0.0), lambda total, x: total + x * x))
    return scaled.select("id", length.alias("norm"), "unit").select("id", F.transform("unit", lambda x: (x / F.col("norm")).cast("float")).alias("unit"))


def _matrix(units: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(units, pa.ChunkedArray):
        units = units.combine_chunks()
    return units.flatten().to_numpy(zero_copy_only=False).reshape(len(units), -1).astype(np.float32)


def _similarities(some: np.ndarray, others: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Similarities of ``some`` to all ``others``, for a few rows at a time, with the first row's place."""
    step = max(1, AT_ONCE // max(1, len(others)))
    for begin in range(0, max(1, len(some)), step):
        yield begin, some[begin : begin + step] @ others.T


def _centres(sample: np.ndarray, number: int, rounds: int = 10) -> np.ndarray:
    """Directions that the vectors of ``sample`` gather around."""
    centres = sample[np.random.default_rng(0).choice(len(sample), number, replace=False)]
    for _ in range(rounds):
        sums = np.zeros_like(centres)
        np.add.at(sums, np.concatenate([x.argmax(1) for _, x in _similarities(sample, centres)]), sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-30), centres)
    return centres


def _search(queries: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of ``members`` (cell, id, unit) for each of ``queries`` (cells, id, unit): (id, found)."""
    asked = queries.select("id", "unit", F.explode("cells").alias("cell"))
    sizes = [df.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias(name)) for df, name in ((asked, "parts"), (members, "shares"))]
    # A row for each cell. Full cells are compared in several tasks.
    grid = F.broadcast(sizes[0].join(sizes[1], "cell").checkpoint())

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)
        placed = rows.join(grid, "cell").select("cell", "id", "unit", F.pmod(F.xxhash64("id"), F.col(own)).alias(own), every)
        return placed.select(*(F.col(name).alias(name) for name in ("cell", "parts", "shares", "id", "unit")))

    def compare(asking: pa.Table, cell: pa.Table) -> pa.Table:
        ids, known, units = asking.column("id").to_numpy(), cell.column("id").to_numpy(), _matrix(cell.column("unit"))
        rows = []
        for begin, likeness in _similarities(_matrix(asking.column("unit")), units) if len(ids) and len(known) else ():
            some = ids[begin : begin + len(likeness)]
            likeness[some[:, None] == known] = -np.inf
            best = np.argpartition(-likeness, min(k, len(known)) - 1, 1)[:, :k]
            rows.append((np.repeat(some, best.shape[1]), known[best].ravel(), np.take_along_axis(likeness, best, 1).ravel()))
        found = [np.concatenate(x) for x in zip(*rows)] or [np.zeros(0, ids.dtype), np.zeros(0, ids.dtype), np.zeros(0, np.float32)]
        real = np.isfinite(found[2])
        return pa.table(
            {"id": found[0][real], "neighbor": found[1][real], "similarity": found[2][real].astype(float), "cell": np.full(real.sum(), cell.column("cell")[0].as_py() if len(known) else 0)}
        )

    keys = ["cell", "parts", "shares"]
    both = dealt(asked, "parts", "shares").groupBy(*keys).cogroup(dealt(members, "shares", "parts").groupBy(*keys))
    kind = queries.schema["id"].dataType.simpleString()
    pairs = both.applyInArrow(compare, f"id {kind}, neighbor {kind}, similarity double, cell long")
    best = F.collect_list(F.struct((-F.col("similarity")).alias("order"), "neighbor", "similarity", "cell"))
    return pairs.groupBy("id").agg(F.slice(F.array_sort(best), 1, k).alias("found"))


def nearest_neighbors(vectors: DataFrame, vector_id: str, vector: str, k: int = 10, recall: float = 0.99) -> DataFrame:
    """The ``k`` vectors with the highest cosine similarity to each vector.

    Returns (id, rank, neighbor, similarity); fewer rows where fewer vectors of the same
    length exist. Ids are whole numbers. About the share ``recall`` of neighbours are true
    ones. Vectors that have no direction are left out (see :func:`unit_vectors`).
    """
    work_dir(vectors.sparkSession)
    units = unit_vectors(vectors, vector_id, vector).checkpoint()
    results = units.select("id", F.array().cast("array<struct<order:double,neighbor:bigint,similarity:double,cell:bigint>>").alias("found")).limit(0)
    # Vectors of another length stem from another model; there are few of these.
    for (length,) in units.select(F.size("unit")).distinct().collect():
        results = results.unionByName(_of_length(units.where(F.size("unit") == length), k, recall))
    ranked = results.select("id", F.posexplode("found").alias("place", "one"))
    return ranked.select("id", (F.col("place") + 1).alias("rank"), F.col("one.neighbor").alias("neighbor"), F.col("one.similarity").alias("similarity"))


def _of_length(units: DataFrame, k: int, recall: float) -> DataFrame:
    # Of equal vectors, k others are enough for anyone to find.
    copy = F.row_number().over(Window.partitionBy("unit").orderBy("id"))
    index = units.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("id", "unit").checkpoint()
    cells = min(MOST_CELLS, -(-index.count() // CELL))
    picked = index.orderBy(F.xxhash64("id")).limit(SAMPLE if cells > 1 else 1).toArrow()
    centres = units.sparkSession.sparkContext.broadcast(_centres(_matrix(picked.column("unit")), cells))

    def nearest_cells(number: int) -> Column:
        @F.arrow_udf("array<long>")
        def find(units: pa.Array) -> pa.Array:
            nearness = _similarities(_matrix(units), centres.value)
            order = np.concatenate([np.argsort(-x, 1, kind="stable")[:, :number].copy() for _, x in nearness])
            return pa.ListArray.from_arrays(np.arange(len(order) + 1) * order.shape[1], order.ravel())

        return find("unit")

    members = index.select("id", "unit", nearest_cells(1)[0].alias("cell")).checkpoint()
    probes = 1
    if cells > 1:
        trials = units.orderBy(F.xxhash64("id", F.lit(1))).limit(TRIALS).withColumn("cells", nearest_cells(cells)).checkpoint()
        true = _search(trials, members, k).join(trials, "id").select("cells", F.explode("found.cell").alias("cell"))
        place = F.array_position("cells", F.col("cell"))
        probes = int(true.agg(F.percentile(place, recall)).first()[0] or 0) + 1
    return _search(units.withColumn("cells", nearest_cells(min(probes, cells))), members, k)
