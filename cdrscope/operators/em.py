"""Gaussian mixture by expectation-maximisation on one group's points, in NumPy.

Imports nothing from the package so it can be shipped by value to Python
workers. Points are distinct and carry weights (row counts). Components
start at the farthest-first seeds with the group's overall covariance and
equal weights; full covariances get a small ridge so a component sitting on
one point stays well defined.
"""

from __future__ import annotations

import numpy as np

RIDGE = 1e-6


def _seeds(points: np.ndarray, count: int) -> list[int]:
    seeds = [0]
    nearest = ((points - points[0]) ** 2).sum(axis=1)
    while len(seeds) < min(count, points.shape[0]):
        nxt = int(np.argmax(nearest))
        seeds.append(nxt)
        nearest = np.minimum(nearest, ((points - points[nxt]) ** 2).sum(axis=1))
    return seeds


def _log_densities(points, means, covs):
    n, d = points.shape
    out = np.empty((n, means.shape[0]))
    for j in range(means.shape[0]):
        diff = points - means[j]
        chol = np.linalg.cholesky(covs[j])
        sol = np.linalg.solve(chol, diff.T)
        out[:, j] = -0.5 * (sol ** 2).sum(axis=0) - np.log(np.diag(chol)).sum() - 0.5 * d * np.log(2 * np.pi)
    return out


def fit(points: np.ndarray, weights: np.ndarray, k: int, max_iter: int = 100, tol: float = 1e-6):
    """(mixing weights, means, covariances, log-likelihood) of a k-component fit."""
    n, d = points.shape
    k = max(1, min(k, n))
    total = weights.sum()
    centre = (weights[:, None] * points).sum(axis=0) / total
    spread = ((weights[:, None] * (points - centre)).T @ (points - centre)) / total
    spread = spread + RIDGE * np.eye(d)
    means = points[_seeds(points, k)].astype(float).copy()
    covs = np.repeat(spread[None, :, :], k, axis=0)
    mix = np.full(k, 1.0 / k)
    previous = -np.inf
    loglik = previous
    for _ in range(max_iter):
        logp = _log_densities(points, means, covs) + np.log(mix)[None, :]
        top = logp.max(axis=1, keepdims=True)
        norm = top[:, 0] + np.log(np.exp(logp - top).sum(axis=1))
        loglik = float((weights * norm).sum())
        resp = np.exp(logp - norm[:, None]) * weights[:, None]
        mass = resp.sum(axis=0)
        mix = np.maximum(mass / total, 1e-300)
        for j in range(k):
            if mass[j] <= 0:
                continue
            means[j] = (resp[:, j][:, None] * points).sum(axis=0) / mass[j]
            diff = points - means[j]
            covs[j] = (resp[:, j][:, None] * diff).T @ diff / mass[j] + RIDGE * np.eye(d)
        if loglik - previous < tol * max(1.0, abs(loglik)):
            break
        previous = loglik
    return mix, means, covs, loglik


def group_mixture(pdf, key: str, features: list[str], weight: str, k: int, max_iter: int):
    """Grouped-map body: one subscriber's weighted points in, its components out."""
    import pandas as pd

    pdf = pdf.sort_values(features, kind="mergesort")
    points = pdf[features].to_numpy(dtype=float)
    weights = pdf[weight].to_numpy(dtype=float)
    mix, means, covs, loglik = fit(points, weights, k, max_iter)
    rows = []
    for j in range(len(mix)):
        rows.append({
            key: pdf[key].iloc[0], "component": j, "weight": float(mix[j]),
            "mean_lat": float(means[j][0]), "mean_lon": float(means[j][1]),
            "var_lat": float(covs[j][0][0]), "var_lon": float(covs[j][1][1]),
            "cov_lat_lon": float(covs[j][0][1]), "log_likelihood": loglik,
        })
    return pd.DataFrame(rows)
