"""Maximum-likelihood parameters of beta distributions, from sums that Spark makes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F, types as T


def _polygamma(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Digamma and trigamma for x > 0, by their series at x + 10."""
    z = x + 10
    di = np.log(z) - 1 / (2 * z) - 1 / (12 * z**2) + 1 / (120 * z**4) - 1 / (252 * z**6)
    tri = 1 / z + 1 / (2 * z**2) + 1 / (6 * z**3) - 1 / (30 * z**5) + 1 / (42 * z**7)
    for k in range(10):
        di, tri = di - 1 / (x + k), tri + 1 / (x + k)**2
    return di, tri


def likeliest_beta(log_x: np.ndarray, log_rest: np.ndarray, mean: np.ndarray, variance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``alpha, beta`` of samples with the given means of ln x and ln(1 - x), mean and variance.

    Newton's steps begin at the parameters with the samples' mean and variance; none takes a
    parameter below a third of what it was.
    """
    size = mean * (1 - mean) / variance - 1
    a, b = mean * size, (1 - mean) * size
    for _ in range(100):
        (di_a, tri_a), (di_b, tri_b), (di, tri) = map(_polygamma, (a, b, a + b))
        g_a, g_b = di_a - di - log_x, di_b - di - log_rest
        h_a, h_b = tri_a - tri, tri_b - tri
        det = h_a * h_b - tri * tri
        new_a = np.maximum(a - (h_b * g_a + tri * g_b) / det, a / 3)
        new_b = np.maximum(b - (tri * g_a + h_a * g_b) / det, b / 3)
        done = np.all(np.abs(new_a - a) <= 1e-12 * a) and np.all(np.abs(new_b - b) <= 1e-12 * b)
        a, b = new_a, new_b
        if done:
            break
    return a, b


@F.pandas_udf(T.StructType().add("alpha", T.DoubleType()).add("beta", T.DoubleType()))
def fit_beta(log_x: pd.Series, log_rest: pd.Series, mean: pd.Series, variance: pd.Series) -> pd.DataFrame:
    """``likeliest_beta`` of each row's sums; NULL where a sum is or the variance is 0."""
    sums = pd.concat([log_x, log_rest, mean, variance], axis=1).astype(float)
    out = pd.DataFrame({"alpha": None, "beta": None}, index=sums.index, dtype=object)
    known = sums.notna().all(axis=1) & (sums.iloc[:, 3] > 0)
    if known.any():
        a, b = likeliest_beta(*sums[known].to_numpy().T)
        out.loc[known, "alpha"], out.loc[known, "beta"] = a, b
    return out
