"""Regression models of a numeric label.

* :func:`least_squares` -- ``pyspark.ml`` ``LinearRegression`` with the
  normal-equation solver: one distributed pass builds ``X'X`` and ``X'y``, the
  driver solves a k x k system.
* :func:`ridge` -- the same normal equations with ``reg`` added to the diagonal.
* :func:`gradient_descent` -- the fixed-step, no-intercept descent
  ``w -= step / sqrt(t) * X'(Xw - y) / n``.  Every step only needs ``X'X``,
  ``X'y`` and ``n``, so one Spark aggregation replaces hundreds of scans and
  the steps run on a k x k matrix.
* :func:`forest` / :func:`boosted_trees` -- ``pyspark.ml`` tree ensembles;
  categorical slots are read from the vector metadata, and ``maxBins`` is
  raised to the largest arity.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def least_squares(df: DataFrame, features_col: str, label_col: str):
    """No-intercept, unpenalised, unscaled least squares: minimises sum (w.x - y)^2."""
    return LinearRegression(featuresCol=features_col, labelCol=label_col, fitIntercept=False,
                            regParam=0.0, elasticNetParam=0.0, standardization=False,
                            solver="normal").fit(df)


def ridge(df: DataFrame, features: Sequence[str], label: str, reg: float) -> np.ndarray:
    """No-intercept ridge weights minimising (1/2n) sum (w.x - y)^2 + (reg/2) |w|^2, unscaled.

    Solved from one moments aggregation: ``(X'X/n + reg I) w = X'y/n``.
    (``LinearRegression`` would scale the penalty by the label's spread.)
    """
    m = moments(df, features, label)
    if m.n == 0:
        raise ValueError("no training rows")
    a = m.xtx / m.n + reg * np.eye(len(features))
    return np.linalg.lstsq(a, m.xty / m.n, rcond=None)[0]


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics of a linear least-squares problem."""
    xtx: np.ndarray
    xty: np.ndarray
    n: int


def moments(df: DataFrame, features: Sequence[str], label: str) -> Moments:
    """``X'X``, ``X'y`` and ``n`` in one aggregation (partial sums per partition, then a tiny merge)."""
    k = len(features)
    xs = [F.col(c).cast("double") for c in features]
    y = F.col(label).cast("double")
    aggs = [F.count("*").alias("n")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(xs[i] * y).alias(f"xy_{i}"))
    row = df.agg(*aggs).first()
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
        xty[i] = row[f"xy_{i}"] or 0.0
    return Moments(xtx, xty, int(row["n"]))


@dataclass(frozen=True)
class DescentResult:
    weights: np.ndarray
    steps: int
    trace: list[tuple[int, np.ndarray, float]]


def descend(m: Moments, step: float = 1e-5, max_steps: int = 500, tol: float = 1e-3) -> DescentResult:
    """Run the descent on precomputed moments.

    Starting from w = 0, step t sets ``w -= step / sqrt(t) * (X'X w - X'y) / n``.
    It stops after ``max_steps``, or after the first step t >= 2 whose change
    satisfies ``|w_t - w_(t-1)| < tol * max(|w_t|, 1)`` (Euclidean norms).
    """
    if m.n == 0:
        raise ValueError("no training rows")
    w = np.zeros(len(m.xty))
    trace = []
    t = 0
    for t in range(1, max_steps + 1):
        grad = (m.xtx @ w - m.xty) / m.n
        new = w - (step / math.sqrt(t)) * grad
        change = float(np.linalg.norm(new - w))
        w = new
        trace.append((t, w.copy(), change))
        if t >= 2 and change < tol * max(float(np.linalg.norm(w)), 1.0):
            break
    return DescentResult(w, t, trace)


def gradient_descent(df: DataFrame, features: Sequence[str], label: str, **kwargs) -> DescentResult:
    """Fixed-step gradient descent of ``label`` on ``features`` over all rows of ``df``."""
    return descend(moments(df, features, label), **kwargs)


def linear_prediction(weights: Sequence[float], features: Sequence[str]):
    """``w . x`` as a column expression."""
    expr = F.lit(0.0)
    for w, c in zip(weights, features):
        expr = expr + F.lit(float(w)) * F.col(c).cast("double")
    return expr


def forest(features_col: str, label_col: str, max_bins: int, num_trees: int = 10, max_depth: int = 5,
           seed: int = DEFAULT_SEED, prediction_col: str = "prediction") -> RandomForestRegressor:
    """Variance-split regression forest; each node considers a third of the features."""
    return RandomForestRegressor(featuresCol=features_col, labelCol=label_col,
                                 predictionCol=prediction_col, numTrees=num_trees,
                                 maxDepth=max_depth, maxBins=max_bins, impurity="variance",
                                 featureSubsetStrategy="onethird", seed=seed)


def boosted_trees(features_col: str, label_col: str, max_bins: int, rounds: int = 3,
                  max_depth: int = 3, step: float = 0.1, seed: int = DEFAULT_SEED,
                  prediction_col: str = "prediction") -> GBTRegressor:
    """Gradient-boosted regression trees with squared loss."""
    return GBTRegressor(featuresCol=features_col, labelCol=label_col, predictionCol=prediction_col,
                        maxIter=rounds, maxDepth=max_depth, stepSize=step, lossType="squared",
                        maxBins=max_bins, seed=seed)
