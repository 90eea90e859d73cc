"""L2-penalised logistic regression by distributed Newton steps.

Minimises 0.5 |w|^2 + C * sum log(1 + exp(-s w.x)) (s = +1 for class 1, -1
for class 0) with the bias a penalised feature, as a liblinear-style
classifier does.  Each Newton step is one pass over the cached training rows:
every partition returns its gradient and Hessian contributions (d + d^2
numbers), Spark sums them, and the driver solves the d x d system.  The
objective is strictly convex, so the steps reach the unique optimum to
round-off in a few passes, whatever the scale of the features.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return np.where(z >= 0, 1.0 / (1.0 + np.exp(-np.abs(z))), np.exp(-np.abs(z)) / (1.0 + np.exp(-np.abs(z))))


def fit(train: DataFrame, features: list[str], label: str, c: float = 1.0, max_steps: int = 50, tol: float = 1e-10) -> np.ndarray:
    """Weights for ``features`` followed by the bias weight."""
    cols = features + [label]
    data = train.select(*[F.col(x).cast("double").alias(x) for x in cols]).cache()
    d = len(features) + 1
    w = np.zeros(d)
    sc = train.sparkSession.sparkContext
    try:
        for _ in range(max_steps):
            bw = sc.broadcast(w)

            def partial(batches, bw=bw):
                g = np.zeros(d)
                h = np.zeros((d, d))
                for pdf in batches:
                    x = np.hstack([pdf[features].to_numpy(np.float64), np.ones((len(pdf), 1))])
                    y = pdf[label].to_numpy(np.float64)
                    p = _sigmoid(x @ bw.value)
                    g += x.T @ (p - y)
                    h += (x * (p * (1 - p))[:, None]).T @ x
                yield pd.DataFrame({"v": [np.concatenate([g, h.ravel()])]})

            parts = data.mapInPandas(partial, "v array<double>").select(F.posexplode("v").alias("i", "x"))
            sums = parts.groupBy("i").agg(F.sum("x").alias("x")).toPandas()
            bw.unpersist()
            v = np.zeros(d + d * d)
            v[sums["i"].to_numpy()] = sums["x"].to_numpy()
            grad = w + c * v[:d]
            hess = np.eye(d) + c * v[d:].reshape(d, d)
            step = np.linalg.solve(hess, grad)
            w = w - step
            if np.abs(step).max() <= tol * max(1.0, np.abs(w).max()):
                break
    finally:
        data.unpersist()
    return w


def probability(w: np.ndarray, features: list[str]) -> Column:
    z = F.lit(float(w[-1]))
    for b, x in zip(w[:-1], features):
        z = z + F.lit(float(b)) * F.col(x)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
