"""Autoregressions fitted by least squares with aggregate functions.

A one-lag model needs only ``regr_slope``/``regr_intercept``; a model over many lags is
fitted from the Gram matrix ``XᵀX`` and ``Xᵀy``, summed in one aggregate over the cluster
and solved on the driver (a ``(p+1)²`` matrix, independent of the data size).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from sparkcast.functions.metrics import point_error_aggs


def ar1_on_differences(series: DataFrame, keys: list[str], order: str, value: str,
                       is_train: Column) -> DataFrame:
    """Fit ``d = intercept + slope·x`` per series and score one-step-ahead test forecasts.

    ``d(t) = v(t) - v(t-1)`` (undefined for the first row) and ``x(t) = d(t-1)``, 0 for the
    second row. The fit uses training rows that have ``d``; a test row's forecast is
    ``v(t-1) + intercept + slope·x(t)``, i.e. the previous observed level plus the predicted
    change, so the target never leaks into its own prediction. ``is_train`` may refer to
    ``_pos`` (0-based position) and ``_n`` (series length), which are provided.

    Output: keys, slope, intercept, rmse, median_abs_error, nrmse, nmad. The fit is a window
    aggregate over the series, so the rows are shuffled once, by series key.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    wall = Window.partitionBy(*keys)
    s = (series.select(*keys, order, value)
         .withColumn("_pos", F.row_number().over(w) - 1)
         .withColumn("_n", F.count(F.lit(1)).over(wall))
         .withColumn("_prev", F.lag(value).over(w)))
    s = s.withColumn("_d", F.col(value) - F.col("_prev"))
    s = s.withColumn("_x", F.when(F.col("_pos") >= 1, F.coalesce(F.lag("_d").over(w), F.lit(0.0))))
    s = s.withColumn("_train", is_train)
    td = F.when(F.col("_train"), F.col("_d"))
    tx = F.when(F.col("_train") & F.col("_d").isNotNull(), F.col("_x"))
    # var_pop(x) == 0 means x is constant on train: no slope is identifiable.
    var_x = F.var_pop(tx).over(wall)
    s = (s.withColumn("_slope", F.when(var_x > 0, F.regr_slope(td, tx).over(wall)))
         .withColumn("_icpt", F.when(var_x > 0, F.regr_intercept(td, tx).over(wall))))
    s = s.withColumn("_pred", F.col("_prev") + F.col("_icpt") + F.col("_slope") * F.col("_x"))
    test = ~F.col("_train")
    y = F.when(test, F.col(value))
    p = F.when(test, F.col("_pred"))
    errs = point_error_aggs(y, p)
    # range-normalised metrics use test actuals even where the prediction is undefined
    rng = F.max(y) - F.min(y)
    return (s.groupBy(*keys).agg(
        F.first("_slope").alias("slope"), F.first("_icpt").alias("intercept"),
        errs[0], errs[1],
        F.when(rng == 0, F.lit(None).cast("double")).otherwise(100.0 * F.sqrt(F.avg((p - y) * (p - y))) / rng).alias("nrmse"),
        F.when(rng == 0, F.lit(None).cast("double")).otherwise(100.0 * F.median(F.abs(p - y)) / rng).alias("nmad")))


def gram_aggs(features: list[Column], target: Column) -> list[Column]:
    """Aggregates for OLS with intercept: n, Σx_i, Σx_i x_j (i ≤ j), Σy, Σx_i y."""
    xs = [F.lit(1.0)] + features
    out = []
    for i in range(len(xs)):
        for j in range(i, len(xs)):
            out.append(F.sum(xs[i] * xs[j]).alias(f"g_{i}_{j}"))
        out.append(F.sum(xs[i] * target).alias(f"b_{i}"))
    return out


def solve_gram(row, p: int) -> np.ndarray:
    """Solve the normal equations from one row of :func:`gram_aggs` (p features)."""
    k = p + 1
    g = np.zeros((k, k))
    b = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            g[i, j] = g[j, i] = row[f"g_{i}_{j}"] or 0.0
        b[i] = row[f"b_{i}"] or 0.0
    sol, *_ = np.linalg.lstsq(g, b, rcond=None)
    return sol
