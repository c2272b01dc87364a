"""Order-based features per series: differences, lags, seasonal lags, sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def _w(keys, order):
    return Window.partitionBy(*keys).orderBy(order)


def difference(df: DataFrame, keys: list[str], order: str, cols: list[str],
               first: str = "drop", suffix: str = "") -> DataFrame:
    """``c - previous c`` per series. ``first='drop'`` removes each series' first row,
    ``first='zero'`` keeps it with 0."""
    w = _w(keys, order)
    out = df
    for c in cols:
        d = F.col(c) - F.lag(c).over(w)
        if first == "zero":
            d = F.when(F.row_number().over(w) == 1, F.lit(0.0)).otherwise(d)
        out = out.withColumn(c + suffix if suffix else c, d)
    if first == "drop":
        out = (out.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") > 1)
               .drop("_rn"))
    return out


def lag_matrix(df: DataFrame, keys: list[str], order: str, cols: dict[str, str],
               look_back: int) -> DataFrame:
    """Supervised table: for each variate, lags ``look_back`` … 1 and the current value.

    ``cols`` maps a column to its short name; output columns are ``<name>_lag<k>``, oldest
    lag first and all variates per lag. Missing lags (before the series start) are 0 and
    no row is dropped. All lags come from one window specification, so one sort serves all.
    """
    w = _w(keys, order)
    sel = []
    for k in range(look_back, -1, -1):
        for c, name in cols.items():
            v = F.col(c) if k == 0 else F.lag(c, k).over(w)
            sel.append(F.coalesce(v, F.lit(0.0)).alias(f"{name}_lag{k}"))
    other = [c for c in df.columns if c not in cols]
    return df.select(*other, *sel)


def seasonal_lags(df: DataFrame, keys: list[str], order: str, col: str,
                  lags: dict[str, int]) -> DataFrame:
    """Attach ``lag(col, k)`` for named offsets on a dense grid (NULL before the start)."""
    w = _w(keys, order)
    return df.select("*", *[F.lag(col, k).over(w).alias(n) for n, k in lags.items()])


def future_index(last: DataFrame, keys: list[str], last_ts: str, freq_hours: int,
                 periods: int) -> DataFrame:
    """``periods`` future timestamps per series, starting one step after ``last_ts``."""
    return last.select(
        *keys, F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("step"), last_ts
    ).select(*keys, F.col("step").cast("int").alias("step"),
             F.timestamp_add("HOUR", F.col("step") * freq_hours, F.col(last_ts)).alias("ts"))


def forward_fill(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """Carry the last non-NULL value forward per series; leading gaps stay NULL."""
    w = _w(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    out = df
    for c in cols:
        out = out.withColumn(c, F.last(c, ignorenulls=True).over(w))
    return out
