"""Resampling onto a dense, regular grid per series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def bucket_start(ts: Column, freq: str) -> Column:
    """Left-closed bucket label. Buckets are anchored at the epoch, which equals midnight
    anchoring for any frequency that divides a day. Keeps TIMESTAMP_NTZ."""
    return F.window(ts, freq).start


def fill_grid_gaps(df: DataFrame, keys: list[str], bucket: str, freq: str,
                   fill: dict[str, Column]) -> DataFrame:
    """Insert the missing buckets between each series' first and last bucket.

    One window per series finds the next present bucket; each present row then expands,
    in a single ``explode``, into itself followed by the empty buckets up to the next one.
    There is no join against a separate grid and no union, so the input is scanned and
    shuffled once. ``fill`` gives the value of each column in a generated bucket; columns
    not named are NULL.
    """
    step = F.expr(f"INTERVAL {freq}")
    w = Window.partitionBy(*keys).orderBy(bucket)
    others = [c for c in df.columns if c not in keys and c != bucket]
    d = df.withColumn("_next", F.lead(bucket).over(w))
    here = F.struct(F.col(bucket).alias(bucket), *[F.col(c).alias(c) for c in others])
    gap = F.when(F.col("_next") > F.col(bucket) + step,
                 F.sequence(F.col(bucket) + step, F.col("_next") - step, step))

    def filled(t):
        return F.struct(t.alias(bucket), *[(fill[c] if c in fill else F.lit(None)).cast(df.schema[c].dataType).alias(c)
                                           for c in others])
    items = F.when(gap.isNull(), F.array(here)).otherwise(F.concat(F.array(here), F.transform(gap, filled)))
    return d.select(*keys, F.explode(items).alias("_i")).select(*keys, "_i.*")


def resample_sum(df: DataFrame, keys: list[str], ts: str, freq: str, cols: list[str],
                 bucket: str = "bucket", counts: bool = True) -> DataFrame:
    """Sum each column per series and bucket on a dense grid.

    Each series' grid runs from the bucket of its first row to that of its last. A bucket
    with no non-null value sums to 0 (an outage reads as zero consumption); ``n_<col>``
    counts the non-null values, so such buckets stay recognisable. The aggregate combines
    map-side, so only one row per series, bucket and partition crosses the shuffle.
    """
    agg = (df.withColumn(bucket, bucket_start(F.col(ts), freq))
           .groupBy(*keys, bucket)
           .agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in cols],
                *([F.count(c).alias(f"n_{c}") for c in cols] if counts else [])))
    fill = {c: F.lit(0.0) for c in cols}
    if counts:
        fill.update({f"n_{c}": F.lit(0) for c in cols})
    return fill_grid_gaps(agg, keys, bucket, freq, fill)


def resample_mean(df: DataFrame, keys: list[str], ts: str, freq: str, cols: list[str],
                  bucket: str = "bucket") -> DataFrame:
    """Mean per series and bucket on a dense grid; an empty bucket is NULL."""
    agg = (df.withColumn(bucket, bucket_start(F.col(ts), freq))
           .groupBy(*keys, bucket).agg(*[F.avg(c).alias(c) for c in cols]))
    return fill_grid_gaps(agg, keys, bucket, freq, {})
