"""Linear models against NumPy: least squares, ridge, and the fixed-step descent row by row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from tabml.operators import regression

FEATURES = ["x1", "x2", "x3"]


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3)) * [1.0, 5.0, 0.5] + [2.0, 0.0, 1.0]
    y = x @ np.array([1.5, -0.3, 4.0]) + rng.normal(size=400)
    rows = [tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, x3 double, y double").repartition(5)
    return x, y, df


def test_least_squares_matches_numpy(data):
    x, y, df = data
    vec = VectorAssembler(inputCols=FEATURES, outputCol="v").transform(df)
    w = regression.least_squares(vec, "v", "y").coefficients.toArray()
    expected = np.linalg.lstsq(x, y, rcond=None)[0]
    assert w == pytest.approx(expected, rel=1e-6)


def test_ridge_matches_closed_form(data):
    x, y, df = data
    reg = 0.5
    w = regression.ridge(df, FEATURES, "y", reg)
    n = len(y)
    expected = np.linalg.solve(x.T @ x / n + reg * np.eye(3), x.T @ y / n)
    assert w == pytest.approx(expected, rel=1e-9)
    unpenalised = regression.ridge(df, FEATURES, "y", 0.0)
    assert unpenalised == pytest.approx(np.linalg.lstsq(x, y, rcond=None)[0], rel=1e-8)


def brute_force_descent(x, y, step=1e-5, max_steps=500, tol=1e-3):
    """The descent, recomputing the gradient from every row at every step."""
    w = [0.0] * x.shape[1]
    t = 0
    for t in range(1, max_steps + 1):
        grad = [0.0] * len(w)
        for row, target in zip(x, y):
            err = sum(wi * xi for wi, xi in zip(w, row)) - target
            for j, xj in enumerate(row):
                grad[j] += err * xj
        new = [wi - step / math.sqrt(t) * g / len(y) for wi, g in zip(w, grad)]
        change = math.sqrt(sum((a - b) ** 2 for a, b in zip(new, w)))
        w = new
        if t >= 2 and change < tol * max(math.sqrt(sum(v * v for v in w)), 1.0):
            break
    return np.array(w), t


@pytest.mark.parametrize("step", [1e-5, 1e-2])
def test_descent_matches_row_by_row(data, step):
    x, y, df = data
    got = regression.gradient_descent(df, FEATURES, "y", step=step)
    w, t = brute_force_descent(x, y, step=step)
    assert got.steps == t
    assert got.weights == pytest.approx(w, rel=1e-9, abs=1e-12)
    assert len(got.trace) == t and got.trace[-1][0] == t
    for step_no, _, change in got.trace[1:-1]:
        assert step_no < t


def test_descent_needs_rows(spark):
    empty = spark.createDataFrame([], "x1 double, x2 double, x3 double, y double")
    with pytest.raises(ValueError):
        regression.gradient_descent(empty, FEATURES, "y")
