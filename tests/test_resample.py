"""Exact neighbour join, SMOTE and Tomek links checked against brute force on small built rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from muletrace.operators.neighbours import dense_index, nearest_neighbours
from muletrace.operators.resample import remove_tomek_links, smote, tomek_links


def _points(seed: int = 3, n: int = 300) -> tuple[list[str], np.ndarray]:
    rng = np.random.default_rng(seed)
    # A dense cluster holding about a third of the points, a spread, exact duplicates and a grid of ties.
    hot = rng.normal(0.0, 0.05, size=(n // 3, 3))
    wide = rng.normal(0.0, 5.0, size=(n - n // 3 - 20, 3))
    dup = np.repeat(wide[:5], 2, axis=0)
    grid = np.array([[x, y, 9.0] for x in range(5) for y in range(2)], dtype=float)
    pts = np.vstack([hot, wide, dup, grid])
    return [f"p{i:04d}" for i in range(len(pts))], pts


def _brute(ids: list[str], pts: np.ndarray, k: int) -> dict[str, list[tuple[str, float]]]:
    out = {}
    for i, a in enumerate(ids):
        d = np.sqrt(((pts - pts[i]) ** 2).sum(axis=1))
        order = sorted((float(d[j]), ids[j]) for j in range(len(ids)) if j != i)[:k]
        out[a] = [(b, dist) for dist, b in order]
    return out


def _frame(spark, ids, pts):
    return spark.createDataFrame([(a, [float(v) for v in p]) for a, p in zip(ids, pts)], "id string, vec array<double>")


@pytest.mark.parametrize("k,block_rows", [(1, 7), (5, 13), (5, 20000)])
def test_nearest_neighbours_match_brute_force(spark, k, block_rows):
    ids, pts = _points()
    got = nearest_neighbours(_frame(spark, ids, pts), k, block_rows=block_rows).collect()
    want = _brute(ids, pts, k)
    by_id: dict[str, list] = {}
    for r in got:
        by_id.setdefault(r["id"], []).append((r["rank"], r["nbr_id"], r["dist"]))
    assert set(by_id) == set(ids)
    for a, rows in by_id.items():
        rows.sort()
        assert [x[0] for x in rows] == list(range(1, k + 1))
        assert [x[1] for x in rows] == [b for b, _ in want[a]]
        assert np.allclose([x[2] for x in rows], [d for _, d in want[a]])


def test_nearest_neighbours_fewer_points_than_k(spark):
    ids, pts = ["a", "b", "c"], np.array([[0.0], [1.0], [3.0]])
    got = nearest_neighbours(_frame(spark, ids, pts), 5).collect()
    assert sorted((r["id"], r["nbr_id"], r["rank"]) for r in got) == sorted([
        ("a", "b", 1), ("a", "c", 2), ("b", "a", 1), ("b", "c", 2), ("c", "b", 1), ("c", "a", 2)])


def test_many_equal_distances_break_by_id(spark):
    # Twenty-five copies of one point and a few others: every copy has 24 neighbours at distance 0.
    pts = np.vstack([np.tile([1.0, 2.0], (25, 1)), [[1.0, 3.0], [4.0, 4.0], [1.0, 1.0]]])
    ids = [f"z{i:02d}" for i in range(len(pts))][::-1]
    got = nearest_neighbours(_frame(spark, ids, pts), 5, block_rows=40).collect()
    want = _brute(ids, pts, 5)
    for r in got:
        assert want[r["id"]][r["rank"] - 1][0] == r["nbr_id"]
    assert len(got) == 5 * len(ids)


def test_dense_index_numbers_every_row_once(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("x", F.col("id") * 2)
    idx = sorted(r["idx"] for r in dense_index(df).collect())
    assert idx == list(range(1000))


def _labelled(spark, ids, pts, labels):
    rows = [(a, int(y), *[float(v) for v in p]) for a, y, p in zip(ids, labels, pts)]
    return spark.createDataFrame(rows, "account_id string, is_mule int, f0 double, f1 double, f2 double")


def test_smote_balances_classes_on_neighbour_segments(spark):
    ids, pts = _points(seed=5, n=120)
    labels = np.zeros(len(ids), dtype=int)
    labels[::6] = 1
    df = _labelled(spark, ids, pts, labels)
    out = smote(df, "account_id", "is_mule", ["f0", "f1", "f2"], k=5, seed=11, block_rows=9)
    rows = out.collect()
    counts = {}
    for r in rows:
        counts[r["is_mule"]] = counts.get(r["is_mule"], 0) + 1
    assert counts[0] == counts[1] == int((labels == 0).sum())
    originals = [r for r in rows if not r["is_synthetic"]]
    assert sorted(r["account_id"] for r in originals) == sorted(ids)
    mule_ids = [a for a, y in zip(ids, labels) if y == 1]
    mule_pts = pts[labels == 1]
    nn = _brute(mule_ids, mule_pts, 5)
    where = {a: p for a, p in zip(mule_ids, mule_pts)}
    synth = [r for r in rows if r["is_synthetic"]]
    assert len({r["account_id"] for r in synth}) == len(synth)
    for r in synth:
        seed_id = r["account_id"].split("-")[1]
        x = np.array([r["f0"], r["f1"], r["f2"]])
        start = where[seed_id]
        # The row lies on the segment from its seed to one of the seed's five nearest mules.
        assert any(
            np.allclose(x, start + t * (where[b] - start))
            for b, _ in nn[seed_id]
            for t in [float(np.clip(np.dot(x - start, where[b] - start) / max(1e-300, np.dot(where[b] - start, where[b] - start)), 0, 1))]
        )
    # The same seed makes the same rows again.
    again = smote(df, "account_id", "is_mule", ["f0", "f1", "f2"], k=5, seed=11, block_rows=9)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_tomek_links_match_brute_force(spark):
    ids, pts = _points(seed=8, n=150)
    labels = (np.random.default_rng(2).random(len(ids)) < 0.3).astype(int)
    df = _labelled(spark, ids, pts, labels)
    nn = _brute(ids, pts, 1)
    lab = dict(zip(ids, labels))
    want = sorted(
        (a, nn[a][0][0]) for a in ids
        if a < nn[a][0][0] and nn[nn[a][0][0]][0][0] == a and lab[a] != lab[nn[a][0][0]]
    )
    got = sorted((r["id_a"], r["id_b"]) for r in tomek_links(df, "account_id", "is_mule", ["f0", "f1", "f2"], 11).collect())
    assert got == want
    kept = {r["account_id"] for r in remove_tomek_links(df, "account_id", "is_mule", ["f0", "f1", "f2"], 11).collect()}
    assert kept == set(ids) - {x for pair in want for x in pair}
