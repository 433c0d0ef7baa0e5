"""Vector operators against brute force, on small vectors made up for the tests."""

import numpy as np
import pytest

from shelfmark.llm.vector_dedup import ProductGrid, near_vectors, unit_rows
from shelfmark.llm.vector_search import top_matches


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(4)
    base = draw.normal(size=(150, 8))
    near = base[:60] + draw.normal(size=(60, 8)) * 0.15
    return np.round(np.concatenate([base, near, base[:10]]), 3)


def test_near_vectors_match_all_pairs(spark, rows):
    labels = [i % 2 for i in range(150)] + [i % 2 for i in range(60)] + [i % 2 for i in range(10)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, rows[0].tolist(), None)]
    table = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(rows, labels))]
    frame = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>, label int")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & np.equal.outer(labels, labels) & ~np.eye(len(rows), dtype=bool)
    root = np.arange(len(rows))
    for _ in rows:
        root = np.minimum(root, np.where(linked, root[None, :], len(rows)).min(axis=1))
    got = {r.vec_id: r for r in near_vectors(frame).collect()}
    assert len(got) == len(rows) + 4
    assert [got[i].n_links for i in range(len(rows))] == linked.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(len(rows))] == root.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 903))
    assert near_vectors(frame.limit(0)).count() == 0


def test_rare_links_across_cells_are_found(spark):
    draw = np.random.default_rng(11)
    base = draw.normal(size=(6000, 16))
    near = base[:30] + draw.normal(size=(30, 16)) * 0.3
    rows = np.concatenate([base, near])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert 20 < links.sum() < 100
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(rows)],
                                  "vec_id long, embedding array<double>, label int")
    for options in ({}, {"cell_rows": 100}):
        got = {r.vec_id: r.n_links for r in near_vectors(frame, **options).collect()}
        assert [got[i] for i in range(len(rows))] == links.tolist()


def test_traversal_visits_nearest_cells_first():
    rows = unit_rows(np.random.default_rng(3).normal(size=(400, 8)))
    grid = ProductGrid.fit(rows, 5)
    left, right = grid.gaps(rows)
    whole = (left[:, :, None] + right[:, None, :]).reshape(len(rows), -1)
    row, cell = grid.nearest_cells(rows, 0.05)
    assert sorted(zip(row, cell)) == sorted(zip(*np.nonzero(whole <= 0.05)))
    assert all((np.diff(whole[i, cell[row == i]]) >= 0).all() for i in range(len(rows)))


def test_stopping_distance_keeps_recall_with_few_visits():
    """Partners at the least similarity, in directions that the fit has not seen."""
    draw = np.random.default_rng(8)
    rows = unit_rows(draw.normal(size=(5000, 32)))
    grid = ProductGrid.fit(rows[:3000], 8)
    stop = grid.stopping_distance(rows[:3000], 0.93, 0.99)
    row, cell = grid.nearest_cells(rows[3000:], stop)
    aside = draw.normal(size=(2000, 32))
    aside = unit_rows(aside - (aside * rows[3000:]).sum(axis=1)[:, None] * rows[3000:])
    home = grid.home(0.93 * rows[3000:] + np.sqrt(1 - 0.93 ** 2) * aside)
    visits = set(zip(row.tolist(), cell.tolist()))
    assert np.mean([(i, c) in visits for i, c in enumerate(home.tolist())]) > 0.97
    assert len(row) < 0.35 * 2000 * 64
    assert grid.stopping_distance(rows, 0.93, 1.0) >= 2 - 2 * 0.93
    assert grid.stopping_distance(rows[:1], 0.93, 0.99) > 0


def test_top_matches_are_exact(spark, rows):
    whole = np.floor(rows * 3)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole)], "vec_id long, vector array<double>")
    got = top_matches(frame, frame.where("vec_id % 7 = 0"), k=5, shard_rows=60, block_queries=10).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, len(whole), 7):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(whole)), -scores)) if i != q][:5]
        assert found[q] == [(i, int(scores[i])) for i in best]
    assert top_matches(frame.limit(3), frame.limit(3), k=5).count() == 6
