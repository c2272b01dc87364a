"""Packed-series jobs: long form with quarantine, dataset statistics, covariate alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkcast.session import new_subdir
from sparkcast.sources import read_table
from sparkcast.sources.series import parse_series, series_long, step_ts, valid_series

KEYS = ["file_name", "line_no"]


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_lines")


def series_lines_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long table of valid lines, written with the invalid ones and read back."""
    folder = new_subdir(spark, "series")
    write_series_long(lines(spark, tables_dir), folder)
    return spark.read.parquet(f"{folder}/long")


def write_series_long(raw: DataFrame, folder: str) -> None:
    """Write the long table (``long/``) and the invalid lines with their reason (``rejected/``)."""
    series_long(valid_series(raw), KEYS).write.parquet(f"{folder}/long")
    parse_series(raw).where(F.col("reason").isNotNull()).select(*KEYS, "reason").write.parquet(f"{folder}/rejected")


def series_dataset_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: series, observations, missing entries, mean length and value statistics.

    Computed in two levels: per line first (one aggregate of its own array, no explode),
    then per file, so a file with many long series is summed by many tasks.
    """
    v = valid_series(lines(spark, tables_dir))
    nn = F.filter("target", lambda x: x.isNotNull())
    per_line = v.select(
        "file_name", F.size("target").alias("len"), F.size(nn).alias("obs"),
        F.array_min(nn).alias("mn"), F.array_max(nn).alias("mx"),
        F.aggregate(nn, F.lit(0.0), lambda a, x: a + x).alias("sm"),
        F.aggregate(nn, F.lit(0.0), lambda a, x: a + F.abs(x)).alias("sa"))
    g = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("series"), F.sum("obs").alias("observations"),
        F.sum(F.col("len") - F.col("obs")).alias("missing"), F.avg("len").alias("mean_length"),
        F.min("mn").alias("min_value"), F.sum("sm").alias("_sum"), F.max("mx").alias("max_value"),
        F.sum("sa").alias("_abs"))
    obs = F.col("observations")
    return g.select("file_name", "series", F.col("observations").cast("long").alias("observations"),
                    F.col("missing").cast("long").alias("missing"), "mean_length", "min_value",
                    F.when(obs > 0, F.col("_sum") / obs).alias("mean_value"), "max_value",
                    F.when(obs > 0, F.col("_abs") / obs).alias("mean_abs"),
                    (F.col("missing") > 0).alias("has_missing"))


def series_covariates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step of each series with dynamic features: target, category and the first two
    feature values, over the longer of the target and the features."""
    v = valid_series(lines(spark, tables_dir)).where(F.col("dynamic_feat").isNotNull())
    longest = F.aggregate(F.transform("dynamic_feat", lambda a: F.coalesce(F.size(a), F.lit(0))),
                          F.lit(0), lambda a, x: F.greatest(a, x))
    length = F.greatest(F.size("target"), longest)
    e = v.select(*KEYS, "start", "target", "cat", "dynamic_feat",
                 F.explode(F.sequence(F.lit(0), length - 1)).alias("step"))
    feat = lambda i: F.get(F.get(F.col("dynamic_feat"), i), F.col("step"))
    return e.select(*KEYS, F.col("step").cast("int").alias("step"), step_ts(F.col("start"), F.col("step")).alias("ts"),
                    F.get(F.col("target"), F.col("step")).alias("target"), "cat",
                    feat(0).alias("feat_0"), feat(1).alias("feat_1"))
