"""Time blocks with halos, so order-based windows over one very long series run in many
tasks instead of one.

Each row belongs to block ``step div B``; rows near a block edge are also copied into the
neighbouring block (``before`` rows into the next block, ``after`` rows into the previous
one). A window partitioned by ``(keys, block)`` then sees every lag up to ``before`` and
every lead up to ``after`` for the rows the block owns (``_own``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def with_block_halo(df: DataFrame, step: str, block_size: int, before: int, after: int) -> DataFrame:
    if before >= block_size or after >= block_size:
        raise ValueError("block_size must exceed the halo on either side")
    b = F.floor(F.col(step) / block_size).cast("long")
    off = F.col(step) - b * block_size
    blocks = F.array_compact(F.array(
        b,
        F.when(off >= block_size - before, b + 1),
        F.when((off < after) & (b > 0), b - 1)))
    return (df.withColumn("_home", b).select("*", F.explode(blocks).alias("_block"))
            .withColumn("_own", F.col("_block") == F.col("_home")).drop("_home"))


def owned(df: DataFrame) -> DataFrame:
    """Keep each row once, in the block that owns it."""
    return df.where(F.col("_own")).drop("_own", "_block")


def join_by_block(rows: DataFrame, small: DataFrame, keys: list[str], order: str, size: int = 4096) -> DataFrame:
    """Join ``small``, which has one row per ``keys``, to the rows of long series.

    Both sides are dealt by keys and block, the small side once per block, so one series that
    holds most of the rows still spreads over many tasks without being broadcast.
    """
    rows = rows.withColumn("_at", F.coalesce(F.floor(F.col(order) / size), F.lit(0)))
    blocks = rows.select(*keys, "_at").distinct().join(small, keys)
    return rows.join(blocks, [*keys, "_at"]).drop("_at")
