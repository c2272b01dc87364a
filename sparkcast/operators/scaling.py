"""Scaling fitted on training rows only, and its inverse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def minmax_expr(x: Column, lo: Column, hi: Column, a: float = -1.0, b: float = 1.0) -> Column:
    """Map ``[lo, hi]`` to ``[a, b]`` without clipping; a constant column maps to ``a``."""
    return F.when(hi == lo, F.lit(a)).otherwise(F.lit(a) + (b - a) * (x - lo) / (hi - lo))


def minmax_inverse_expr(s: Column, lo: Column, hi: Column, a: float = -1.0, b: float = 1.0) -> Column:
    """Inverse of :func:`minmax_expr`."""
    return lo + (s - F.lit(a)) * (hi - lo) / (b - a)


def minmax_scale_by_key(df: DataFrame, keys: list[str], col: str, is_train: Column,
                        out: str = "scaled") -> DataFrame:
    """Per-series min-max scaling to [-1, 1] with statistics from training rows only.

    The statistics are window aggregates over the series partition, so no join is needed
    and the shuffle that clusters the series is reused.
    """
    w = Window.partitionBy(*keys)
    lo = F.min(F.when(is_train, F.col(col))).over(w)
    hi = F.max(F.when(is_train, F.col(col))).over(w)
    return (df.withColumn("_lo", lo).withColumn("_hi", hi)
            .withColumn(out, minmax_expr(F.col(col), F.col("_lo"), F.col("_hi"))))


def max_normalize_expr(x: Column, mx: Column) -> Column:
    """``x / max``; NULL when the maximum is 0 or NULL (an all-zero series is undefined)."""
    return F.when((mx.isNull()) | (mx == 0), F.lit(None).cast("double")).otherwise(x / mx)
