"""Quantiles and intervals of sample paths, and likelihood losses."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F


def sample_quantiles(paths: DataFrame, keys: list[str], quantiles=(0.1, 0.5, 0.9),
                     value: str = "value") -> DataFrame:
    """Exact linearly interpolated quantiles of the non-NULL sample values per key and step;
    NULL where a step has no other values.

    ``percentile`` interpolates at 0-based position ``(k-1)q`` of the sorted values. The
    aggregate holds one key's samples (samples × 1 value per step), which is bounded by the
    number of sample paths, not by the data size.
    """
    qs = [float(q) for q in quantiles]
    none = F.array(*[F.lit(None).cast("double") for _ in qs])
    agg = paths.groupBy(*keys).agg(
        F.coalesce(F.percentile(value, F.array(*[F.lit(q) for q in qs])), none).alias("_qv"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_qv").alias("value"))
    return agg.select(*keys, F.inline(pairs))


def interval_quantiles(confidence: float) -> tuple[float, float]:
    """Lower and upper quantiles ``0.5 ∓ 0.005·confidence`` (rounded); 50 < confidence < 100."""
    if not (50 < confidence < 100):
        raise ValueError(f"confidence must lie strictly between 50 and 100, got {confidence}")
    return round(0.5 - 0.005 * confidence, 10), round(0.5 + 0.005 * confidence, 10)


def prediction_interval(paths: DataFrame, keys: list[str], confidence: float = 80,
                        value: str = "value") -> DataFrame:
    """lower, median and upper per key from the sample paths; NULL where all samples are."""
    lo, hi = interval_quantiles(confidence)
    agg = paths.groupBy(*keys).agg(
        F.percentile(value, F.array(F.lit(lo), F.lit(0.5), F.lit(hi))).alias("_q"))
    return agg.select(*keys, F.col("_q")[0].alias("lower"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("upper"))


def gaussian_nll(y: Column, mu: Column, sigma: Column) -> Column:
    """Negative log-likelihood of ``y`` under N(mu, sigma²); NULL for sigma <= 0."""
    z = (y - mu) / sigma
    return F.when(sigma > 0, 0.5 * z * z + F.log(sigma) + 0.5 * math.log(2 * math.pi))


def log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for x > 0, by Stirling's series at x + 8."""
    z = x + 8
    series = (z - 0.5) * F.log(z) - z + math.log(2 * math.pi) / 2 + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    for k in range(8):
        series = series - F.log(x + k)
    return series


def beta_nll(log_y: Column, log_rest: Column, alpha: Column, beta: Column) -> Column:
    """Negative log-likelihood under a beta distribution, from ln y and ln(1 - y) or their means."""
    return log_gamma(alpha) + log_gamma(beta) - log_gamma(alpha + beta) - (alpha - 1) * log_y - (beta - 1) * log_rest


def volume_losses(y: Column, mean: Column, variance: Column, median: Column) -> dict[str, Column]:
    """Negative log-likelihood of a count under three densities with the given mean and variance,
    and its distance from the median. A density that the variance doesn't allow gives NULL."""
    spread = F.when(variance > 0, variance)
    square = (y - mean) * (y - mean) / spread
    wide = F.when(variance > mean, variance)
    share = mean / wide
    size = mean * share / (1 - share)
    binomial = log_gamma(size) + log_gamma(y + 1) - log_gamma(y + size) - size * F.log(share)
    return {
        "gaussian": (F.log(2 * math.pi * spread) + square) / 2,
        # three degrees of freedom: the scale is a third of the variance
        "student-T": F.log(math.pi * spread) / 2 + math.log(math.sqrt(math.pi) / 2) + 2 * F.log(1 + square),
        "negative-binomial": binomial - y * F.log(1 - share),
        "deterministic-L1": F.abs(y - median),
    }
