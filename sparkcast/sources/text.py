"""Lines of text files with their place in the file, for formats where the order carries the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkcast.session import settle


def numbered_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<name>, line_no`` (from 1) and ``line`` of all files below ``folder``.

    A file lies in a folder ``<name>=<value>``, whole or as parts in name order. Large files are
    read by many tasks at once: each numbers its own split, and the lines of the splits before
    it are added from a small table of counts.
    """
    split = [name, "part", "begin"]
    lines = spark.read.text(folder).select(
        F.col(name).cast("string").alias(name), F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("begin"), F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"))
    lines = settle(lines, "lines")
    before = Window.partitionBy(name).orderBy("part", "begin").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(*split).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    splits = splits.select(*split, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(splits, split).select(name, (F.col("at") + F.col("shift")).alias("line_no"), "line")
