"""Calibration fits against brute-force solutions on small made-up scores."""

import math

import numpy as np

from fieldcast.operators import calibration


def _pav(x, y):
    """Weighted pool-adjacent-violators over distinct x (tied x are pooled first)."""
    pts = {}
    for xi, yi in zip(x, y):
        s, w = pts.get(xi, (0.0, 0.0))
        pts[xi] = (s + yi, w + 1.0)
    blocks = []
    for xi in sorted(pts):
        s, w = pts[xi]
        blocks.append([s, w, [xi]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            s2, w2, xx = blocks.pop()
            blocks[-1][0] += s2
            blocks[-1][1] += w2
            blocks[-1][2] += xx
    return {xi: s / w for s, w, xx in blocks for xi in xx}


def test_isotonic_matches_pool_adjacent_violators(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.random(300), 2)
    y = (rng.random(300) < x).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(x, y)], "s double, y int")
    got = {r["score"]: r["fitted"] for r in calibration.isotonic_fit_table(df, "s", "y").collect()}
    want = _pav(list(x), list(y))
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k], want[k], abs_tol=1e-9)
    vals = [got[k] for k in sorted(got)]
    assert all(a <= b + 1e-12 for a, b in zip(vals, vals[1:]))



def test_platt_matches_newton(spark):
    rng = np.random.default_rng(5)
    s = np.round(rng.random(400), 3)
    y = (rng.random(400) < 0.2 + 0.5 * s).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(s, y)], "s double, y int")
    row = calibration.platt_fit_table(df, "s", "y").collect()[0]
    P, N = y.sum(), len(y) - y.sum()
    t = np.where(y == 1, (P + 1) / (P + 2), 1 / (N + 2))
    a, b = 0.0, 0.0
    for _ in range(100):
        q = 1 / (1 + np.exp(-(a * s + b)))
        g = np.array([np.sum((q - t) * s), np.sum(q - t)])
        w = q * (1 - q)
        H = np.array([[np.sum(w * s * s), np.sum(w * s)], [np.sum(w * s), np.sum(w)]])
        a, b = np.array([a, b]) - np.linalg.solve(H, g)
    q = 1 / (1 + np.exp(-(a * s + b)))
    loss = np.mean(-(t * np.log(q) + (1 - t) * np.log(1 - q)))
    assert math.isclose(row["a"], a, rel_tol=1e-5, abs_tol=1e-6)
    assert math.isclose(row["b"], b, rel_tol=1e-5, abs_tol=1e-6)
    assert math.isclose(row["loss"], loss, rel_tol=1e-8)
