"""Awareness shares on a worked example, and slopes against NumPy's least squares."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from cpgspark.plans.tracking import awareness_by_month, least_squares


def test_awareness_on_a_worked_example(spark):
    jan, feb, apr = date(2024, 1, 1), date(2024, 2, 1), date(2024, 4, 1)
    rows = [(jan, k, "A", 1.0) for k in range(90)] + [(jan, k, "B", 1.0) for k in range(80, 100)]
    rows += [(feb, 200 + k, "A", 2.0) for k in range(20)] + [(feb, 200 + k, "B", 2.0) for k in range(20, 100)] + [(apr, 400, "A", 0.5)]
    table = spark.createDataFrame(rows, "month date, response_id long, code string, weight double")
    got = {(r.month.month, r.code): tuple(r)[2:] for r in awareness_by_month(table, ["A", "B", "C"]).collect()}
    assert got[1, "A"] == (100, 0.9, 0.0588, None, None)  # 1.96 * sqrt(0.9 * 0.1 / 100)
    assert got[2, "A"] == (100, 0.2, 0.0784, -0.7, True)
    assert got[2, "C"] == (100, 0.0, 0.0, 0.0, False)
    assert got[4, "A"] == (1, 1.0, 0.0, None, None)  # no base in March
    assert len(got) == 9


def _fit(x, y):
    columns = {"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": y}
    sums = {k: int(v.sum()) for k, v in columns.items()}
    products = {(k, m): int((v * w).sum()) for k, v in columns.items() for m, w in columns.items() if k <= m}
    return least_squares(len(y), sums, products, "y", ("a", "b", "c"))


def test_slopes_equal_numpys():
    rnd = np.random.default_rng(1)
    x = rnd.integers(1, 6, (500, 3))
    y = np.clip(x @ [1, 0, 1] // 2 + rnd.integers(-1, 2, 500), 1, 5)
    slopes, r_squared = _fit(x, y)
    want, residual, _, _ = np.linalg.lstsq(np.column_stack([x, np.ones(500)]), y, rcond=None)
    assert list(slopes.values()) == pytest.approx(want[:3].tolist())
    assert r_squared == pytest.approx(1 - residual[0] / ((y - y.mean()) ** 2).sum())


def test_undetermined_slopes_are_left_out():
    rnd = np.random.default_rng(2)
    x = rnd.integers(1, 6, (50, 3))
    y = rnd.integers(1, 6, 50)
    assert _fit(np.column_stack([x[:, :2], 6 - x[:, 1]]), y) is None  # one rating mirrors another
    assert _fit(x, np.full(50, 3)) is None and _fit(x[:3], y[:3]) is None and _fit(x[:0], y[:0]) is None
