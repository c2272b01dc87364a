"""Chronological splits, contiguous shards, positional samples and shuffled batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def position_and_count(df: DataFrame, keys: list[str], order: str | list[str]) -> DataFrame:
    """Add ``_pos`` (0-based position in series order) and ``_n`` (series length)."""
    order_cols = [order] if isinstance(order, str) else order
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return (df.withColumn("_pos", F.row_number().over(w) - 1)
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))))


def fraction_cut(n: Column, num: int, den: int) -> Column:
    """``floor(n * num / den)`` in exact integer arithmetic (no float truncation surprises)."""
    prod = n.cast("long") * F.lit(num)
    return ((prod - F.pmod(prod, F.lit(den))) / F.lit(den)).cast("long")


def label_fraction_split(df: DataFrame, keys: list[str], order: str, train_num: int = 7,
                         train_den: int = 10, fit_num: int = 4, fit_den: int = 5) -> DataFrame:
    """Label rows 'fit', 'validation' or 'test' by chronological fractions per series.

    The first ``floor(n*train_num/train_den)`` rows are training and the rest test; of the
    m training rows the first ``floor(m*fit_num/fit_den)`` are 'fit', the rest 'validation'.
    """
    p = position_and_count(df, keys, order)
    m = fraction_cut(F.col("_n"), train_num, train_den)
    fit = fraction_cut(m, fit_num, fit_den)
    split = (F.when(F.col("_pos") < fit, "fit").when(F.col("_pos") < m, "validation")
             .otherwise("test"))
    return p.withColumn("split", split)


def contiguous_shard(pos: Column, m: Column, k: int) -> Column:
    """Shard of 0-based position ``pos`` among ``m`` rows cut into ``k`` contiguous ranges
    with bounds ``floor(i*m/k)``: ``floor(((pos+1)*k - 1)/m)``. An extra row goes to the
    later shard, unlike ``ntile``."""
    return F.floor(((pos + 1) * k - 1) / m).cast("int")
