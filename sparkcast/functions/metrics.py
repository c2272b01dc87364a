"""Forecast error metrics as aggregate expressions (use inside ``groupBy(...).agg``)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _range_pct(metric: Column, y: Column) -> Column:
    rng = F.max(y) - F.min(y)
    return F.when(rng == 0, F.lit(None).cast("double")).otherwise(100.0 * metric / rng)


def point_error_aggs(y: Column, p: Column) -> list[Column]:
    """RMSE, median absolute error and both as a percentage of the actuals' range.

    The median is exact (mean of the two middle values for an even count). Rows whose
    prediction is NULL are ignored; the range is taken over the same rows.
    """
    e = p - y
    y_paired = F.when(p.isNotNull(), y)
    rmse = F.sqrt(F.avg(e * e))
    mad = F.median(F.abs(e))
    return [rmse.alias("rmse"), mad.alias("median_abs_error"),
            _range_pct(rmse, y_paired).alias("nrmse"), _range_pct(mad, y_paired).alias("nmad")]


def quantile_loss_agg(y: Column, p: Column, q: Column) -> Column:
    """Normalised quantile loss ``2 Σ max(q e, (q-1) e) / Σ |y|`` with ``e = y - p``, over
    rows with a prediction; NULL when ``Σ |y|`` is 0."""
    e = y - p
    num = F.sum(F.when(p.isNotNull(), F.greatest(q * e, (q - 1) * e)))
    den = F.sum(F.when(p.isNotNull(), F.abs(y)))
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(2 * num / den)
