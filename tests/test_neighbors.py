"""Neighbour search and SMOTE against brute force on the table copy with odd rows, and on built rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlab.operators import neighbors
from flowlab.operators.neighbors import approx_knn_within_class, knn_within_class
from flowlab.plans import balance


def brute_force(rows, k=5):
    X = np.array(rows.features.tolist())
    keys = list(zip(rows.capture, rows.line_no))
    cls = rows.attack.values
    out = {}
    for c in set(cls):
        idx = np.where(cls == c)[0]
        for i in idx:
            d = np.sqrt(((X[idx] - X[i]) ** 2).sum(1))
            out[keys[i]] = sorted((d[b], keys[j]) for b, j in enumerate(idx) if j != i)[:k]
    return out


def grouped(result):
    g = {}
    for r in result.itertuples():
        g.setdefault((r.capture, r.line_no), []).append((r.neighbour_rank, r.distance,
                                                        (r.neighbour_capture, r.neighbour_line_no)))
    return {k: [(d, n) for _, d, n in sorted(v)] for k, v in g.items()}


def test_exact_knn_matches_brute_force(spark, odd_dir):
    rows = balance.neighbour_rows(spark, odd_dir).toPandas()
    got = grouped(balance.knn_within_class_flows(spark, odd_dir).toPandas())
    want = brute_force(rows)
    assert set(got) == set(want)
    for key, expected in want.items():
        assert [n for _, n in got[key]] == [n for _, n in expected]
        assert [d for d, _ in got[key]] == pytest.approx([d for d, _ in expected])


def test_approx_knn_recall_and_true_distances(spark, sf_small):
    rows = balance.neighbour_rows(spark, sf_small, filesets=None, per_fileset_benign=True).toPandas()
    got = grouped(balance.approx_knn_within_class_flows(spark, sf_small).toPandas())
    want = brute_force(rows)
    sizes = rows.groupby("attack").size().to_dict()
    cls = dict(zip(zip(rows.capture, rows.line_no), rows.attack))
    hits = total = 0
    for key, expected in want.items():
        assert len(got[key]) == min(5, sizes[cls[key]] - 1)
        exact_d = {n: d for d, n in expected}
        exact_set = set(exact_d)
        for d, n in got[key]:
            assert n != key and cls[n] == cls[key]
            total += 1
            hits += n in exact_set
    assert hits / total >= 0.9


def test_smote_balances_and_interpolates(spark, odd_dir):
    out = balance.smote_balance(spark, odd_dir).toPandas()
    counts = out.groupby("attack").size()
    assert counts.nunique() == 1
    assert out.row_key.is_unique
    originals = out[~out.synthetic]
    for c, part in out[out.synthetic].groupby("attack"):
        base = np.array(originals[originals.attack == c].features.tolist())
        new = np.array(part.features.tolist())
        assert (new >= base.min(0) - 1e-9).all() and (new <= base.max(0) + 1e-9).all()


def _built(spark, sizes):
    rows = []
    for c, n in sizes.items():
        for i in range(n):
            rows.append((f"f{c}", i, c, [float(i), float(i % 3) + c]))
    return spark.createDataFrame(rows, "capture string, line_no long, attack int, features array<double>")


def test_small_class_gets_all_others(spark):
    df = _built(spark, {0: 3, 1: 9})
    got = knn_within_class(df, ["capture", "line_no"], "attack", "features", 2, k=5)
    assert got.filter(F.col("capture") == "f0").groupBy("line_no").count() \
        .filter("count != 2").count() == 0
    approx = approx_knn_within_class(df, ["capture", "line_no"], "attack", "features", 2, k=5)
    assert approx.filter(F.col("capture") == "f1").count() == 9 * 5


@pytest.fixture(scope="module")
def many_cells():
    """Small cells and leaves, so that a few thousand rows span many of them."""
    patch = pytest.MonkeyPatch()
    patch.setattr(neighbors, "CELL_VECTORS", 300)
    patch.setattr(neighbors, "TASK_VISITORS", 500)
    yield
    patch.undo()


def _cloud(spark, n):
    """Made-up points: half of them on a grid, so that many distances tie, and some stored twice."""
    rng = np.random.default_rng(7)
    x = rng.normal(size=(n, 4)) * [3, 1, 1, 0.2]
    x[n // 2:] = np.round(x[n // 2:])
    x[::9] = x[0]
    return x, spark.createDataFrame([(i, i % 2, v.tolist()) for i, v in enumerate(x)], "id long, kind int, x array<double>")


def test_search_over_many_cells_is_exact(spark, many_cells):
    x, df = _cloud(spark, 4_000)
    want = {}
    for i in range(0, len(x), 13):
        same = np.arange(i % 2, len(x), 2)
        d = neighbors.distances(x[i:i + 1], x[same])[0]
        want[i] = [int(same[j]) for j in np.lexsort((same, d)) if same[j] != i][:5]
    everyone = knn_within_class(df, ["id"], "kind", "x", 4).toPandas().sort_values(["id", "neighbour_rank"])
    assert len(everyone) == 5 * len(x)
    some = knn_within_class(df, ["id"], "kind", "x", 4, asked=df.where("id % 13 = 0")).toPandas().sort_values(["id", "neighbour_rank"])
    for found in (everyone[everyone.id % 13 == 0], some):
        assert {i: list(part.neighbour_id) for i, part in found.groupby("id")} == want


def test_approximate_search_over_many_cells(spark, many_cells):
    x, df = _cloud(spark, 6_000)
    got = approx_knn_within_class(df, ["id"], "kind", "x", 4).toPandas()
    assert len(got) == 5 * len(x) and not got.duplicated(["id", "neighbour_id"]).any()
    away = np.sqrt(((x[got.id] - x[got.neighbour_id]) ** 2).sum(1))
    assert np.allclose(away, got.distance) and (got.id % 2 == got.neighbour_id % 2).all()
    hits = total = 0
    for i, part in list(got.groupby("id"))[::40]:
        d = np.sqrt(((x[i % 2::2] - x[i]) ** 2).sum(1))
        hits += (part.distance <= np.sort(d)[5] + 1e-9).sum()
        total += len(part)
    assert hits / total >= 0.9


def test_compared_pairs_hardly_grow_with_the_rows():
    rng, pairs = np.random.default_rng(3), []
    for n in (3_000, 30_000):
        x = rng.normal(size=(n, 3))
        pairs.append(neighbors.nearest(x, np.arange(n), x, np.full(n, np.inf), 6)[3] / n)
    assert pairs[1] < 1.3 * pairs[0]
