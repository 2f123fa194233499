"""Similar vectors against all comparisons, with cells small enough that many are made."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from tests.helpers import rows_of
from wayfare.operators import nearest


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Made-up vectors around 12 directions: copies, another length, and some without a direction."""
    draw = np.random.default_rng(3)
    around = draw.normal(size=(12, 8))
    rows = [(i, (around[i % 12] * (1 + i % 3) + draw.normal(size=8) * 0.2).tolist()) for i in range(600)]
    rows += [(1000 + i, [1.0] * 8) for i in range(150)] + [(2000 + i, [float(i), 1.0, 2.0]) for i in range(4)]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf"), 1.0] * 4]
    return rows + [(3000 + i, vector) for i, vector in enumerate(odd)] + [(4000, [1e-30] * 7 + [0.0]), (4001, [5.0])]


@pytest.mark.parametrize("cell", [1 << 14, 60])
def test_neighbours_equal_all_comparisons(spark, vectors, monkeypatch, cell):
    monkeypatch.setattr(nearest, "CELL", cell)
    monkeypatch.setattr(nearest, "BLOCK", 100)
    frame = spark.createDataFrame([(*row, 1) for row in vectors], "vec_id long, vector array<double>, id int")
    found = {}
    for one, rank, other, likeness in rows_of(nearest.nearest_neighbors(frame, "vec_id", "vector")):
        found.setdefault(one, []).append((rank, other, likeness))
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors if i < 3000 or i >= 4000}
    right = total = 0
    for one, vector in usable.items():
        true = {i: float(vector @ v) for i, v in usable.items() if i != one and len(v) == len(vector)}
        best, rows = sorted(true.values(), reverse=True)[:10], sorted(found.get(one, []))
        assert [rank for rank, *_ in rows] == list(range(1, len(best) + 1))
        assert len({other for _, other, _ in rows}) == len(rows)
        assert all(abs(true[other] - likeness) < 1e-5 for _, other, likeness in rows)
        total += len(rows)
        right += sum(true[other] >= best[-1] - 1e-5 for _, other, _ in rows)
    assert right >= 0.97 * total
    assert set(found) <= set(usable) and 4001 not in found


def test_memory_does_not_grow_with_the_similarities():
    draw = np.random.default_rng(5)
    some, others = draw.normal(size=(6000, 4)).astype(np.float32), draw.normal(size=(3000, 4)).astype(np.float32)
    blocks = list(nearest._similarities(some, others))
    assert max(block.size for _, block in blocks) <= nearest.AT_ONCE and len(blocks) > 1
    assert np.allclose(np.concatenate([block for _, block in blocks]), some @ others.T, atol=1e-5)
    tracemalloc.start()
    nearest._centres(some, 3000, rounds=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < some.shape[0] * 3000 * 4 / 2  # half of what all similarities take


def test_no_vectors(spark):
    assert nearest.nearest_neighbors(spark.createDataFrame([], "id long, v array<float>"), "id", "v").count() == 0
