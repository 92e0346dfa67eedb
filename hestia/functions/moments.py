"""Sufficient statistics for linear models.

One grouped aggregate computes, per group (a segment, a fold, a split...),
the row count, the means and the centred co-moments of the features and the
label.  Spark's ``covar_pop`` merges partial results with the parallel
(Chan et al.) update, so the statistics are numerically stable and the scan
is fully partial-aggregated.  For a few groups (folds, splits) the
``(p+1)^2`` numbers of each reach the driver, where groups are merged and the
small normal equations solved; many groups are solved on the executors.

Solvers work on standardized features (mean and population std of the
fitting rows; a zero std becomes 1) with an unpenalized intercept:

* ``ols``: minimise SSE.
* ``ridge``: minimise SSE + alpha * ||w||^2.
* ``lasso``: minimise SSE/(2n) + alpha * ||w||_1.
* ``elastic``: minimise SSE/(2n) + alpha*r*||w||_1 + alpha*(1-r)/2*||w||^2.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hestia.session import ship_package


@dataclass
class Moments:
    """Count, means and centred scatter matrix of [features..., label]."""

    n: float
    mean: np.ndarray
    m2: np.ndarray

    def merge(self, other: "Moments") -> "Moments":
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        m2 = self.m2 + other.m2 + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(n, mean, m2)

    @staticmethod
    def empty(dim: int) -> "Moments":
        return Moments(0.0, np.zeros(dim), np.zeros((dim, dim)))


def merge_all(parts) -> Moments:
    parts = list(parts)
    out = Moments.empty(len(parts[0].mean))
    for p in parts:
        out = out.merge(p)
    return out


def moment_aggregates(features, label: str) -> list:
    cols = list(features) + [label]
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.avg(c).alias(f"_mean_{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"_cov_{i}_{j}"))
    return aggs


def collect_moments(df: DataFrame, features, label: str, keys: list[str] | None = None) -> dict:
    """Moments per group key tuple (``()`` without keys); one Spark aggregate."""
    keys = list(keys or [])
    rows = df.groupBy(*keys).agg(*moment_aggregates(features, label)).collect()
    return {tuple(r[k] for k in keys): moments_of(r, len(features) + 1) for r in rows}


def moments_of(row, dim: int) -> Moments:
    """The moments in a row of ``moment_aggregates``."""
    n = float(row["_n"])
    mean = np.array([row[f"_mean_{i}"] for i in range(dim)], dtype=float)
    m2 = np.zeros((dim, dim))
    for i in range(dim):
        for j in range(i, dim):
            m2[i, j] = m2[j, i] = float(row[f"_cov_{i}_{j}"]) * n
    return Moments(n, mean, m2)


def fit_groups(df: DataFrame, features, label: str, key: str, min_rows: int) -> DataFrame:
    """``key, intercept, coefficients`` of least squares per group with at least ``min_rows`` rows.

    Every group becomes one row of moments; executors solve these rows, so
    the number of groups is not limited by the driver.
    """
    ship_package(df.sparkSession)
    dim = len(features) + 1

    def solve(batches):
        for batch in batches:
            models = [fit(moments_of(row, dim)) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array([m.raw_intercept for m in models], pa.float64()),
                 pa.array([m.raw_coef for m in models], pa.list_(pa.float64()))], [key, "intercept", "coefficients"])

    groups = df.groupBy(key).agg(*moment_aggregates(features, label)).where(F.col("_n") >= min_rows)
    return groups.mapInArrow(solve, f"{key} {df.schema[key].dataType.simpleString()}, intercept double, coefficients array<double>")


@dataclass
class LinearFit:
    """A fitted linear model on standardized features."""

    intercept: float          # on the standardized scale: the label mean
    weights: np.ndarray       # per standardized feature
    mu: np.ndarray            # feature means of the fitting rows
    sd: np.ndarray            # feature population stds (0 replaced by 1)

    @property
    def raw_coef(self) -> np.ndarray:
        return self.weights / self.sd

    @property
    def raw_intercept(self) -> float:
        return float(self.intercept - self.raw_coef @ self.mu)


def _standardized_system(m: Moments):
    p = len(m.mean) - 1
    mu = m.mean[:p]
    sd = np.sqrt(np.maximum(np.diag(m.m2)[:p] / m.n, 0.0))
    sd = np.where(sd == 0, 1.0, sd)
    gram = m.m2[:p, :p] / np.outer(sd, sd)
    xy = m.m2[:p, p] / sd
    return mu, sd, gram, xy


def _coordinate_descent(gram, xy, n, l1, l2, tol=1e-13, max_sweeps=200_000):
    """Minimise (w'Gw - 2 xy'w)/(2n) + l1*|w|_1 + l2/2*|w|^2 by cyclic coordinate descent."""
    p = len(xy)
    w = np.zeros(p)
    denom = np.diag(gram) + n * l2
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            if denom[j] <= 0:
                continue
            rho = xy[j] - gram[j] @ w + gram[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - n * l1, 0.0) / denom[j]
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest <= tol * max(1.0, np.max(np.abs(w))):
            return w
    raise ArithmeticError(f"coefficients still change after {max_sweeps} sweeps")


def _feature_sign(a: np.ndarray, b: np.ndarray, lam: float, max_steps: int = 1000):
    """Exact minimiser of 0.5 w'Aw - b'w + lam*|w|_1 by feature-sign search.

    An active-set method (Lee et al., 2007): activate the zero coefficient
    with the steepest gradient, solve the active system for the current sign
    pattern, and line-search over sign changes.  It ends after finitely many
    steps with the optimum to machine precision; None if it does not settle.
    """
    p = len(b)
    w = np.zeros(p)
    theta = np.zeros(p)
    active = np.zeros(p, dtype=bool)
    scale = max(1.0, float(np.max(np.abs(b))))
    tol = 1e-12 * scale

    def objective(x, idx):
        return 0.5 * x @ a[np.ix_(idx, idx)] @ x - b[idx] @ x + lam * np.abs(x).sum()

    for _ in range(max_steps):
        g = a @ w - b
        zero = w == 0
        cand = np.where(zero, np.abs(g), 0.0)
        i = int(np.argmax(cand))
        if cand[i] > lam + tol:
            active[i] = True
            theta[i] = -np.sign(g[i])
        elif np.all(np.abs(g[~zero] + lam * np.sign(w[~zero])) <= tol * 10):
            return w
        for _ in range(max_steps):
            idx = np.flatnonzero(active)
            if len(idx) == 0:
                break
            target = np.linalg.lstsq(a[np.ix_(idx, idx)], b[idx] - lam * theta[idx], rcond=None)[0]
            cur = w[idx]
            points = [target]
            for j in range(len(idx)):
                if cur[j] != 0 and np.sign(target[j]) != np.sign(cur[j]):
                    t = cur[j] / (cur[j] - target[j])
                    pt = cur + t * (target - cur)
                    pt[j] = 0.0
                    points.append(pt)
            best = min(points, key=lambda x: objective(x, idx))
            w[idx] = best
            w[np.abs(w) <= 1e-15 * scale] = 0.0
            active = w != 0
            theta = np.sign(w)
            g = a @ w - b
            nz = w != 0
            if np.all(np.abs(g[nz] + lam * np.sign(w[nz])) <= tol * 10):
                break
    return None


def fit(m: Moments, kind: str = "ols", alpha: float = 1.0, l1_ratio: float = 0.5) -> LinearFit:
    mu, sd, gram, xy = _standardized_system(m)
    p = len(xy)
    if kind == "ols":
        w = np.linalg.lstsq(gram, xy, rcond=None)[0]
    elif kind == "ridge":
        w = np.linalg.solve(gram + alpha * np.eye(p), xy)
    elif kind in ("lasso", "elastic"):
        l1, l2 = (alpha, 0.0) if kind == "lasso" else (alpha * l1_ratio, alpha * (1 - l1_ratio))
        w = _feature_sign(gram / m.n + l2 * np.eye(p), xy / m.n, l1)
        if w is None:
            w = _coordinate_descent(gram, xy, m.n, l1, l2)
    else:
        raise ValueError(f"unknown linear model kind: {kind}")
    return LinearFit(float(m.mean[p]), np.asarray(w, dtype=float), mu, sd)


def sse(m: Moments, model: LinearFit) -> float:
    """Sum of squared errors of ``model`` over the rows summarised by ``m``."""
    p = len(m.mean) - 1
    c = model.raw_coef
    c0 = model.raw_intercept
    centred = m.m2[p, p] - 2 * c @ m.m2[:p, p] + c @ m.m2[:p, :p] @ c
    resid_mean = m.mean[p] - c0 - c @ m.mean[:p]
    return float(max(centred, 0.0) + m.n * resid_mean ** 2)


def r2(m: Moments, model: LinearFit) -> float:
    """1 - SSE / (n var_pop(y)) on the rows summarised by ``m``."""
    p = len(m.mean) - 1
    total = m.m2[p, p]
    err = sse(m, model)
    if total == 0:
        return 1.0 if err == 0 else 0.0
    return float(1.0 - err / total)
