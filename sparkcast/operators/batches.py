"""Reproducible shuffled mini-batches without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def shuffled_batches(df: DataFrame, id_col: str, batch_size: int, seed: int, epochs: list[int],
                     hash_buckets: int = 1024) -> DataFrame:
    """Assign every row to one batch per epoch: id_col, epoch, batch.

    Each (id, seed, epoch) gets a pseudo-random key from MD5, so the assignment depends only
    on the id set, the seed and the epoch. Rows are spread over ``hash_buckets`` buckets by
    the key, numbered within their bucket, and the buckets laid end to end using a small
    table of bucket sizes; cutting that numbering every ``batch_size`` rows fills every batch
    but the epoch's last. No step sorts all rows in one task.
    """
    ep = F.explode(F.array(*[F.lit(int(e)) for e in epochs])).alias("epoch")
    h = F.md5(F.concat_ws("|", F.col(id_col).cast("string"), F.lit(str(seed)), F.col("epoch").cast("string")))
    key = F.conv(F.substring(h, 1, 15), 16, 10).cast("long")
    d = df.select(id_col, ep).withColumn("_k", key).withColumn("_b", F.pmod(F.col("_k"), F.lit(hash_buckets)))
    w = Window.partitionBy("epoch", "_b").orderBy("_k", id_col)
    d = d.withColumn("_rn", F.row_number().over(w) - 1)
    sizes = d.groupBy("epoch", "_b").agg(F.count(F.lit(1)).alias("_sz"))
    ws = Window.partitionBy("epoch").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_sz").over(ws), F.lit(0))).drop("_sz")
    j = d.join(F.broadcast(offsets), ["epoch", "_b"])
    return j.select(id_col, F.col("epoch").cast("int").alias("epoch"),
                    F.floor((F.col("_off") + F.col("_rn")) / batch_size).cast("int").alias("batch"))
