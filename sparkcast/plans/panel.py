"""Electricity panel jobs: long form, per-series normalisation, splits and shards, sliding
examples, a shared autoregression and series extents."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkcast.functions.probabilistic import beta_nll
from sparkcast.models.autoregression import gram_aggs, solve_gram
from sparkcast.models.beta import fit_beta
from sparkcast.operators.blocks import join_by_block, owned, with_block_halo
from sparkcast.operators.scaling import max_normalize_expr
from sparkcast.operators.splits import contiguous_shard, fraction_cut
from sparkcast.session import new_subdir, settle, ship_package
from sparkcast.sources import read_table
from sparkcast.sources.panel import fields, long_values, malformed, well_formed, wide_lines, with_usual_fields

WINDOW = 168
HORIZON = 24
AR_LAGS = 24
BLOCK = 4096


def raw_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_panel")


def load_panel_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long table of well-formed lines, written with the malformed ones and read back."""
    folder = new_subdir(spark, "panel")
    write_panel_long(raw_panel(spark, tables_dir), folder)
    return spark.read.parquet(f"{folder}/long")


def write_panel_long(raw: DataFrame, folder: str) -> None:
    """Write the long table (``long/``) and the quarantined lines (``rejected/``)."""
    long_values(wide_lines(well_formed(raw))).write.parquet(f"{folder}/long")
    malformed(raw).write.parquet(f"{folder}/rejected")


def load_panel_to_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file and step with all series side by side (inverse of the long form)."""
    return wide_lines(raw_panel(spark, tables_dir))


def with_statistics(wide: DataFrame) -> DataFrame:
    """Add ``steps``, the number of lines of each row's file, and ``tops``, the maximum of each of its series."""
    tops = long_values(wide).groupBy("file_id", "series").agg(F.max("value").alias("top"))
    tops = tops.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("series", "top"))).alias("tops"))
    steps = wide.groupBy("file_id").agg(F.count(F.lit(1)).alias("steps"))
    files = steps.join(tops, "file_id", "left").withColumn("tops", F.transform("tops", lambda t: t["top"]))
    return join_by_block(wide, files, ["file_id"], "step", BLOCK)


def normalized_wide(wide: DataFrame) -> DataFrame:
    """``values`` divided by their series' maximum (NULL for a 0 or NULL maximum)."""
    return with_statistics(wide).withColumn(
        "values", F.transform("values", lambda v, i: max_normalize_expr(v, F.get("tops", i))))


def load_max_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return long_values(normalized_wide(wide_lines(raw_panel(spark, tables_dir))))


def load_panel_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The split and sharded panel, also written as CSV."""
    shards = settle(panel_shards(spark, tables_dir), "panel-shards")
    write_panel_shards(shards, new_subdir(spark, "panel-files"))
    return shards


def panel_shards(spark: SparkSession, tables_dir: str, shards: int = 2) -> DataFrame:
    """80/20 chronological split per file; the training steps cut into contiguous shards."""
    s = normalized_wide(wide_lines(raw_panel(spark, tables_dir)))
    m = fraction_cut(F.col("steps"), 4, 5)
    train = F.col("step") < m
    s = s.select("file_id", "step", F.when(train, "train").otherwise("test").alias("split"),
                 F.when(train, contiguous_shard(F.col("step"), m, shards)).alias("shard"),
                 F.posexplode("values").alias("series", "value"))
    return s.select("file_id", F.col("series").cast("int").alias("series"), "step", "value", "split", "shard")


def write_panel_shards(shards_df: DataFrame, out_dir: str) -> None:
    """Headerless CSV, one line per step with all series: ``train/shard=<i>/`` folders and a
    ``test/`` folder. Rows are range-partitioned by step and sorted, so the part files of a
    folder, read in name order, list the steps in order."""
    wide = (shards_df.groupBy("file_id", "split", "shard", "step")
            .agg(F.array_sort(F.collect_list(F.struct("series", "value"))).alias("_v")))
    line = F.array_join(F.transform("_v", lambda e: F.coalesce(e["value"].cast("string"), F.lit(""))), ",")
    wide = wide.select("file_id", "split", "shard", "step", line.alias("line"))
    for split in ("train", "test"):
        part = wide.where(F.col("split") == split)
        out = part.repartitionByRange("shard", "file_id", "step").sortWithinPartitions("shard", "file_id", "step")
        if split == "train":
            out.select("shard", "line").write.partitionBy("shard").text(f"{out_dir}/train")
        else:
            out.select("line").write.text(f"{out_dir}/test")


def load_sliding_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """168-step windows of all series with the values 24 steps after the window's end.

    Windows run per file and time block (with a 167-step halo before and 24 after), so a
    file of any length is processed by many tasks.
    """
    wide = with_block_halo(normalized_wide(wide_lines(raw_panel(spark, tables_dir))), "step", BLOCK, WINDOW - 1, HORIZON)
    w = Window.partitionBy("file_id", "_block").orderBy("step")
    ex = wide.select("file_id", "step", "_own", "_block",
                     F.collect_list("values").over(w.rowsBetween(-(WINDOW - 1), 0)).alias("x"),
                     F.lead("values", HORIZON).over(w).alias("y"))
    ex = owned(ex).where((F.col("step") >= WINDOW - 1) & F.col("y").isNotNull())
    return ex.select("file_id", F.col("step").alias("end_step"), "x", "y")


def lagged(wide: DataFrame, lags: int = AR_LAGS) -> DataFrame:
    """One row per step and series: ``actual``, its series' maximum ``top``, the normalised
    ``value`` and, as ``l1`` onward, the normalised values of the steps before.

    ``train`` marks the rows that the shared autoregression is fitted on.
    """
    s = with_statistics(wide)
    s = s.withColumn("values", F.transform("values", lambda v, i: F.struct(v.alias("actual"), F.get("tops", i).alias("top"))))
    s = s.select(*[c for c in s.columns if c not in ("values", "tops")], F.posexplode("values").alias("series", "v"))
    s = s.select("*", "v.*", max_normalize_expr(F.col("v.actual"), F.col("v.top")).alias("value")).drop("v")
    s = with_block_halo(s, "step", BLOCK, lags, 0)
    w = Window.partitionBy("file_id", "series", "_block").orderBy("step")
    s = owned(s.select("*", *[F.lag("value", k).over(w).alias(f"l{k}") for k in range(1, lags + 1)]))
    ok = (F.col("step") < fraction_cut(F.col("steps"), 4, 5)) & (F.col("step") >= lags)
    for c in ["value"] + [f"l{k}" for k in range(1, lags + 1)]:
        ok = ok & F.col(c).isNotNull()
    return s.withColumn("train", ok)


def fit_shared_autoregression(rows: DataFrame, lags: int) -> list[float]:
    """OLS weights [intercept, w_1 … w_lags] from one distributed Gram-matrix aggregate."""
    g = rows.agg(*gram_aggs([F.col(f"l{k}") for k in range(1, lags + 1)], F.col("value"))).collect()[0]
    return [float(x) for x in solve_gram(g, lags)]


def load_panel_autoregression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared linear autoregression over the last 24 normalised values (lag 0 = intercept)."""
    rows = lagged(wide_lines(raw_panel(spark, tables_dir))).where("train")
    wts = fit_shared_autoregression(rows, AR_LAGS)
    return spark.createDataFrame([(k, w) for k, w in enumerate(wts)], "lag int, weight double")


def forecast_panel(raw: DataFrame) -> DataFrame:
    """One-step-ahead forecasts of the last fifth of each file, in the series' own unit.

    ``raw`` has the lines of panel files (``file_id, line_no, line``). One autoregression is
    fitted on all series. A line with a wrong number of fields keeps its step, counts as
    missing in later forecasts and gets none itself. A forecast that lacks one of the values
    before it is NULL.
    """
    lines = with_usual_fields(raw).withColumn("whole", F.col("n_fields") == F.col("usual_fields"))
    line = F.when(F.col("whole"), F.col("line")).otherwise(F.repeat(F.lit(","), F.col("usual_fields") - 1))
    wide = lines.select("file_id", (F.col("line_no") - 1).alias("step"), fields(line).alias("values"), "whole")
    rows = settle(lagged(wide), "panel-lags")
    intercept, *weights = fit_shared_autoregression(rows.where("train"), AR_LAGS)
    forecast = F.lit(intercept)
    for k, weight in enumerate(weights, 1):
        forecast = forecast + weight * F.col(f"l{k}")
    test = F.col("step") >= fraction_cut(F.col("steps"), 4, 5)
    return rows.where(test & F.col("whole")).select(
        "file_id", F.col("series").cast("int").alias("series"), "step", "actual", (forecast * F.col("top")).alias("forecast"))


def load_series_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = long_values(wide_lines(raw_panel(spark, tables_dir)))
    return long.groupBy("file_id", "series").agg(
        F.count("value").alias("n_values"), F.count(F.when(F.col("value").isNull(), 1)).alias("n_missing"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.coalesce(F.bool_and(F.when(F.col("value").isNotNull(), F.col("value") == 0)), F.lit(True)).alias("all_zero"))


def load_beta_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_beta(normalized_wide(wide_lines(raw_panel(spark, tables_dir))))


def compare_beta(wide: DataFrame) -> DataFrame:
    """Per series, how likely a beta and a normal distribution make its normalised load, and which is ``better``.

    Both are fitted on the first four fifths of the file's steps and scored by their mean negative
    log-likelihood on the others. Only values strictly between 0 and 1 count. Each series becomes one row
    of sums before anything is fitted, so its length does not matter.
    """
    ship_package(wide.sparkSession)
    train = F.col("step") < fraction_cut(F.col("steps"), 4, 5)
    s = wide.select("file_id", train.alias("train"), F.posexplode("values").alias("series", "v"))
    x = F.when((F.col("v") > 0) & (F.col("v") < 1), F.col("v"))
    s = s.select("file_id", F.col("series").cast("int").alias("series"), F.when(F.col("train"), x).alias("train"),
                 F.when(~F.col("train"), x).alias("test"))
    sums = [f(c).alias(f"{c}_{name}") for c in ("train", "test") for name, f in {
        "n": F.count, "mean": F.avg, "variance": F.var_pop, "log": lambda c: F.avg(F.log(c)),
        "log_rest": lambda c: F.avg(F.log1p(-F.col(c)))}.items()]
    s = s.groupBy("file_id", "series").agg(*sums, (F.min("train") < F.max("train")).alias("varied"))
    varied = [F.when(F.col("varied"), F.col(f"train_{c}")) for c in ("log", "log_rest", "mean", "variance")]
    s = s.withColumn("fit", fit_beta(*varied)).select("*", "fit.alpha", "fit.beta")
    apart = F.col("test_mean") - F.col("train_mean")
    variance = F.when(F.col("varied"), F.col("train_variance"))
    gaussian = F.log(2 * math.pi * variance) / 2 + (F.col("test_variance") + apart * apart) / (2 * variance)
    beta = beta_nll(F.col("test_log"), F.col("test_log_rest"), F.col("alpha"), F.col("beta"))
    s = s.withColumns({"beta_loss": beta, "gaussian_loss": gaussian})
    better = F.when(F.col("beta_loss") < F.col("gaussian_loss"), "beta").when(F.col("gaussian_loss").isNotNull(), "gaussian")
    return s.select("file_id", "series", F.col("train_n").alias("n_train"), F.col("test_n").alias("n_test"), "alpha", "beta",
                    "beta_loss", "gaussian_loss", better.alias("better"))
