"""L2-penalised logistic regression fitted by Newton steps over a DataFrame.

The objective is the one of a liblinear-style solver with ``C`` and the
intercept penalised like every weight::

    1/2 (|w|^2 + b^2) + C * sum_i weight_i * log(1 + exp(-s_i (w.x_i + b)))

with ``s = +1`` for label 1 and ``-1`` for label 0.  It is strictly convex,
so its optimum is unique.  Each Newton iteration is one pass over the
persisted training rows: every task folds its rows into partial sums of the
loss, the gradient (d+1 sums) and the upper triangle of the Hessian, Spark
adds the partials, and only those numbers reach the driver, where a
(d+1)x(d+1) system is solved.  Step halving guarantees
descent.  Raw feature values are used: no scaling, encoding or imputation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.numbers import all_finite


class FitError(ValueError):
    pass


@dataclass(frozen=True)
class FitResult:
    weights: tuple[float, ...]
    intercept: float
    iterations: int
    loss: float
    rows: int


def _newton_sums(df: DataFrame, features: list[str], label: str, weight: str | None, theta: np.ndarray):
    """Loss, gradient and Hessian of the data term at ``theta``.

    Each task folds its Arrow batches into one partial sum with NumPy; Spark
    then adds the partials position by position, so the driver receives
    (d+1)(d+4)/2 numbers whatever the data size.
    """
    d1 = len(features) + 1
    iu = np.triu_indices(d1)
    th = np.asarray(theta, dtype=float)

    def partials(batches):
        loss = 0.0
        g = np.zeros(d1)
        h = np.zeros((d1, d1))
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.column_stack([pdf[f].to_numpy(dtype=float) for f in features] + [np.ones(len(pdf))])
            y = pdf[label].to_numpy(dtype=float)
            w = pdf[weight].to_numpy(dtype=float) if weight else np.ones(len(pdf))
            z = x @ th
            p = 0.5 * (1.0 + np.tanh(0.5 * z))
            s = 2.0 * y - 1.0
            loss += float(w @ np.logaddexp(0.0, -s * z))
            g += x.T @ (w * (p - y))
            h += (x * (w * p * (1.0 - p))[:, None]).T @ x
        yield pd.DataFrame({"v": [np.concatenate([[loss], g, h[iu]]).tolist()]})

    cols = list(features) + [label] + ([weight] if weight else [])
    parts = df.select(*cols).mapInPandas(partials, "v array<double>")
    sums = (parts.select(F.posexplode("v").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x"))
            .collect())
    vec = np.zeros(1 + d1 + len(iu[0]))
    for r in sums:
        vec[int(r["i"])] = float(r["x"])
    hess = np.zeros((d1, d1))
    hess[iu] = vec[1 + d1:]
    hess = hess + np.triu(hess, 1).T
    return float(vec[0]), vec[1:1 + d1], hess


def fit_logistic(df: DataFrame, features: list[str], label: str, weight: str | None = None,
                 c: float = 1.0, max_iter: int = 100, tol: float = 1e-10) -> FitResult:
    """Fit on ``df``; ``weight`` optionally gives each row's multiplicity."""
    xs = [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    check = df.agg(
        F.sum(w).alias("n"),
        F.sum(F.when(y == 1, w).otherwise(0.0)).alias("pos"),
        F.sum(F.when(y == 0, w).otherwise(0.0)).alias("neg"),
        F.count_if(~all_finite(xs) | ~F.col(label).isin(0, 1) | F.col(label).isNull()).alias("bad"),
    ).first()
    if not check["n"]:
        raise FitError("no training rows")
    if check["bad"]:
        raise FitError(f"{check['bad']} training rows have a null, NaN or infinite value or a label other than 0/1")
    if (check["pos"] or 0) < 2 or (check["neg"] or 0) < 2:
        raise FitError("each class needs at least 2 training rows")

    d1 = len(features) + 1
    theta = np.zeros(d1)
    loss, g, hess = _newton_sums(df, features, label, weight, theta)
    obj = 0.5 * float(theta @ theta) + c * loss
    it = 0
    for it in range(1, max_iter + 1):
        grad = theta + c * g
        hmat = np.eye(d1) + c * hess
        step = np.linalg.solve(hmat, grad)
        t = 1.0
        while True:
            cand = theta - t * step
            new_loss, new_g, new_h = _newton_sums(df, features, label, weight, cand)
            new_obj = 0.5 * float(cand @ cand) + c * new_loss
            if new_obj <= obj + 1e-12 * max(1.0, abs(obj)) or t < 1e-8:
                break
            t *= 0.5
        delta = np.max(np.abs(cand - theta))
        theta, obj, g, hess = cand, new_obj, new_g, new_h
        if delta <= tol * max(1.0, float(np.max(np.abs(theta)))):
            break
    else:
        raise FitError(f"no convergence after {max_iter} steps; the last one moved a weight by {delta:.3g}")
    return FitResult(weights=tuple(float(v) for v in theta[:-1]), intercept=float(theta[-1]),
                     iterations=it, loss=obj, rows=int(check["n"]))


def weighted_rows(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Collapse identical training rows into one row with a count, persisted.

    The Newton passes then scan the distinct rows only.
    """
    return (df.groupBy(*features, label).agg(F.count("*").alias("_weight"))
            .persist(StorageLevel.MEMORY_AND_DISK))
