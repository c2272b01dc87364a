"""Household meter jobs: typed ingest, 2-hour series, features, splits, forecasts, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkcast.functions.times import wall_seconds
from sparkcast.functions.wire import encode_request, series_json
from sparkcast.models.autoregression import ar1_on_differences
from sparkcast.models.seasonal import seasonal_backtest, seasonal_outlook
from sparkcast.operators.features import difference, future_index, lag_matrix, seasonal_lags
from sparkcast.operators.resample import fill_grid_gaps, resample_sum
from sparkcast.operators.scaling import minmax_expr
from sparkcast.operators.splits import fraction_cut, label_fraction_split, position_and_count
from sparkcast.session import new_subdir, settle
from sparkcast.sources import read_table
from sparkcast.sources.meter import MEASURES, parse_meter_readings, rejected_meter_readings

FREQ = "2 hours"
FREQ_HOURS = 2
HORIZON = 84  # one week of 2-hour buckets


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typed minute readings."""
    return parse_meter_readings(read_table(spark, tables_dir, "meter_readings"))


def bucket_series(spark: SparkSession, tables_dir: str, measures: list[str] | None = None) -> DataFrame:
    """Dense 2-hour sums per meter: meter_id, bucket, <measure>…, n_<measure>…"""
    return resample_sum(readings(spark, tables_dir), ["meter_id"], "ts", FREQ,
                        measures or MEASURES)


def active_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 2-hour global active power sums: meter_id, bucket, value."""
    s = bucket_series(spark, tables_dir, ["global_active_power"])
    return s.select("meter_id", "bucket", F.col("global_active_power").alias("value"))


def meter_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed minute table: meter_id, ts and the seven measures as doubles, written and read back."""
    folder = new_subdir(spark, "meters")
    write_meter_ingest(read_table(spark, tables_dir, "meter_readings"), folder)
    return spark.read.parquet(f"{folder}/typed")


def write_meter_ingest(raw: DataFrame, folder: str) -> None:
    """Write the typed table (``typed/``), the rejected rows (``rejected/``) and the missing
    share per measure (``missing/``)."""
    parse_meter_readings(raw).write.parquet(f"{folder}/typed")
    rejected_meter_readings(raw).write.parquet(f"{folder}/rejected")
    missing_rate(raw.sparkSession.read.parquet(f"{folder}/typed")).write.parquet(f"{folder}/missing")


def missing_rate(typed: DataFrame) -> DataFrame:
    """Percentage of NULL readings per measure, plus 'all' as the mean of the seven."""
    pcts = [F.avg(F.col(m).isNull().cast("double")) * 100.0 for m in MEASURES]
    agg = typed.agg(*[p.alias(m) for p, m in zip(pcts, MEASURES)])
    rows = [F.struct(F.lit(m).alias("measure"), F.col(m).alias("missing_pct")) for m in MEASURES]
    mean_all = sum((F.col(m) for m in MEASURES[1:]), F.col(MEASURES[0])) / len(MEASURES)
    rows.append(F.struct(F.lit("all").alias("measure"), mean_all.alias("missing_pct")))
    return agg.select(F.inline(F.array(*rows)))


def meter_missing_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_rate(readings(spark, tables_dir))


def meter_unmetered_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy per minute (Wh) not covered by the three sub-meters; may be negative."""
    r = readings(spark, tables_dir)
    wh = (F.col("global_active_power") * 1000.0 / 60.0 - F.col("sub_metering_1")
          - F.col("sub_metering_2") - F.col("sub_metering_3"))
    return r.select("meter_id", "ts", wh.alias("unmetered_wh"))


def long_form(typed: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """One row per reading and measure; optional inclusive time bounds applied first."""
    if start is not None:
        typed = typed.where(F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        typed = typed.where(F.col("ts") <= F.lit(end).cast("timestamp_ntz"))
    return typed.unpivot(["meter_id", "ts"], MEASURES, "measure", "value")


def meter_long_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The week of 12–18 January 2026 in long form."""
    return long_form(readings(spark, tables_dir), "2026-01-12 00:00:00", "2026-01-18 23:59:00")


def meter_resample_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 2-hour sums and observation counts per meter, measure and bucket."""
    s = bucket_series(spark, tables_dir)
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"),
                              F.col(f"n_{m}").alias("n_obs")) for m in MEASURES])
    return s.select("meter_id", "bucket", F.inline(rows)).select(
        "meter_id", "measure", "bucket", "value", F.col("n_obs").cast("long").alias("n_obs"))


def meter_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = active_power(spark, tables_dir)
    d = difference(s, ["meter_id"], "bucket", ["value"], first="drop")
    return d.select("meter_id", "bucket", F.col("value").alias("diff"))


def meter_lag_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two lags and the current value of active and reactive power, zeros before the start."""
    s = bucket_series(spark, tables_dir, ["global_active_power", "global_reactive_power"])
    s = s.select("meter_id", "bucket", "global_active_power", "global_reactive_power")
    return lag_matrix(s, ["meter_id"], "bucket",
                      {"global_active_power": "gap", "global_reactive_power": "grp"}, 2)


def meter_seasonal_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = active_power(spark, tables_dir)
    return seasonal_lags(s, ["meter_id"], "bucket", "value",
                         {"lag_day": 12, "lag_week": 84, "lag_month": 360})


def split_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_fraction_split(active_power(spark, tables_dir), ["meter_id"], "bucket")


def meter_split_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fit / validation / test labels by 70 % and then 80 % of the training part."""
    return split_labels(spark, tables_dir).select("meter_id", "bucket", "split")


def meter_minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differenced active power scaled to [-1, 1] with training-only min and max."""
    s = split_labels(spark, tables_dir)
    w = Window.partitionBy("meter_id").orderBy("bucket")
    s = s.withColumn("diff", F.col("value") - F.lag("value").over(w)).where(F.col("_pos") >= 1)
    train = F.col("split") != "test"
    wall = Window.partitionBy("meter_id")
    lo = F.min(F.when(train, F.col("diff"))).over(wall)
    hi = F.max(F.when(train, F.col("diff"))).over(wall)
    return s.select("meter_id", "bucket", "diff", minmax_expr(F.col("diff"), lo, hi).alias("scaled"))


def meter_future_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """84 future 2-hour timestamps after each meter's last bucket."""
    last = readings(spark, tables_dir).groupBy("meter_id").agg(F.max("ts").alias("last_ts"))
    last = last.select("meter_id", F.window("last_ts", FREQ).start.alias("last_bucket"))
    return future_index(last, ["meter_id"], "last_bucket", FREQ_HOURS, HORIZON)


def meter_forecast_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History (one week before) and horizon (one week from) windows for every weekly origin.

    A bucket lies in the windows of exactly two candidate Mondays, so each grid row is
    emitted at most twice and no join against an origins table is needed.
    """
    s = active_power(spark, tables_dir)
    wall = Window.partitionBy("meter_id")
    s = s.withColumn("_first", F.min("bucket").over(wall)).withColumn("_last", F.max("bucket").over(wall))
    # latest Monday 00:00 at or before bucket + 168 h, and the Monday a week before it
    ahead = F.timestamp_add("HOUR", F.lit(168), F.col("bucket"))
    m1 = F.trunc(F.to_date(ahead), "week").cast("timestamp_ntz")
    m0 = F.timestamp_add("HOUR", F.lit(-168), m1)
    s = s.select("*", F.explode(F.array(m0, m1)).alias("origin"))
    min_origin = F.timestamp_add("HOUR", F.lit(HORIZON * FREQ_HOURS), F.col("_first"))
    step = ((wall_seconds(F.col("bucket")) - wall_seconds(F.col("origin"))) / (FREQ_HOURS * 3600)).cast("int")
    s = s.where((F.col("origin") >= min_origin) & (F.col("origin") <= F.col("_last")))
    s = s.where((F.col("bucket") >= F.timestamp_add("HOUR", F.lit(-168), F.col("origin")))
                & (F.col("bucket") < F.timestamp_add("HOUR", F.lit(168), F.col("origin"))))
    return s.select("meter_id", "origin", "bucket",
                    F.when(F.col("bucket") < F.col("origin"), "history").otherwise("horizon").alias("role"),
                    step.alias("step"), "value")


def packed_series(series: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """Pack each series into ``start`` and an ordered ``target`` array (NULLs kept)."""
    g = series.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("t"), F.col(value).alias("v")))).alias("_p"))
    return g.select(*keys, F.col("_p")[0]["t"].alias("start"),
                    F.transform("_p", lambda e: e["v"]).alias("target"))


def meter_request_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast request body per meter for its last 84 buckets."""
    s = position_and_count(active_power(spark, tables_dir), ["meter_id"], "bucket")
    s = s.where(F.col("_pos") >= F.col("_n") - HORIZON)
    p = packed_series(s, ["meter_id"], "bucket", "value")
    start = F.date_format("start", "yyyy-MM-dd HH:mm:ss")
    return p.select("meter_id", start.alias("start"), F.size("target").cast("int").alias("n_target"),
                    encode_request(start, F.col("target"), None, 100, ["0.1", "0.5", "0.9"],
                                   ["quantiles"]).alias("body"))


def training_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and measure, the 'test' series and, if long enough, the 'train' copy cut
    ``6 × 84 - 1`` buckets before the end (the cutoff bucket itself stays in train)."""
    s = bucket_series(spark, tables_dir)
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])
    long = s.select("meter_id", "bucket", F.inline(rows))
    p = packed_series(long, ["meter_id", "measure"], "bucket", "value")
    n = F.size("target")
    holdout = 6 * HORIZON - 1
    chans = F.array(
        F.struct(F.lit("train").alias("channel"),
                 F.when(n >= holdout + 1, F.slice("target", 1, n - holdout)).alias("target")),
        F.struct(F.lit("test").alias("channel"), F.col("target").alias("target")))
    out = p.select("meter_id", "measure", "start", F.inline(chans)).where(F.col("target").isNotNull())
    return out.select("meter_id", "measure", "channel", "start", "target",
                      F.size("target").cast("int").alias("length"))


def meter_training_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training channels, also written as JSON Lines."""
    channels = settle(training_channels(spark, tables_dir), "training-channels")
    write_training_channels(channels, new_subdir(spark, "training-files"))
    return channels


def write_training_channels(channels: DataFrame, folder: str) -> None:
    """Write ``train/`` and ``test/`` JSON Lines folders, one series per line, start as
    ``yyyy-MM-dd HH:mm:ss`` and non-finite values as the string "NaN"."""
    line = series_json(F.date_format("start", "yyyy-MM-dd HH:mm:ss"), F.col("target"), None)
    for name in ("train", "test"):
        channels.where(F.col("channel") == name).select(line.alias("value")).write.text(f"{folder}/{name}")


def meter_ar_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-lag autoregression on differenced active power, per meter, scored on the last 30 %."""
    s = active_power(spark, tables_dir)
    train = F.col("_pos") < fraction_cut(F.col("_n"), 7, 10)
    return ar1_on_differences(s, ["meter_id"], "bucket", "value", train)


def meter_group_mean_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training-mean forecaster fitted per meter through the bring-your-own-model runner;
    a meter without training rows gets an error reason instead of failing the job."""
    from sparkcast.models.per_group import MEAN_MODEL, fit_per_group, training_mean
    s = position_and_count(active_power(spark, tables_dir), ["meter_id"], "bucket")
    s = s.select("meter_id", "value", (F.col("_pos") < fraction_cut(F.col("_n"), 7, 10)).alias("is_train"))
    m = fit_per_group(s, ["meter_id"], training_mean, MEAN_MODEL)
    return settle(m.select("meter_id", "n_train", "mean", "error"), "group-means")


def ar1_fit_full(series: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """One-lag autoregression on differences over the whole series, with the residual
    standard deviation and the last observed state needed to continue the recursion."""
    w = Window.partitionBy(*keys).orderBy(order)
    wall = Window.partitionBy(*keys)
    s = series.withColumn("_d", F.col(value) - F.lag(value).over(w))
    s = s.withColumn("_x", F.lag("_d").over(w))
    ok = F.col("_d").isNotNull() & F.col("_x").isNotNull()
    var_x = F.var_pop(F.when(ok, F.col("_x"))).over(wall)
    s = (s.withColumn("_b", F.when(var_x > 0, F.regr_slope(F.when(ok, F.col("_d")), F.when(ok, F.col("_x"))).over(wall)))
         .withColumn("_a", F.when(var_x > 0, F.regr_intercept(F.when(ok, F.col("_d")), F.when(ok, F.col("_x"))).over(wall))))
    s = s.withColumn("_a", F.coalesce("_a", F.avg("_d").over(wall), F.lit(0.0))).withColumn("_b", F.coalesce("_b", F.lit(0.0)))
    resid = F.col("_d") - (F.col("_a") + F.col("_b") * F.coalesce(F.col("_x"), F.lit(0.0)))
    return s.groupBy(*keys).agg(
        F.first("_b").alias("slope"), F.first("_a").alias("intercept"),
        F.coalesce(F.sqrt(F.avg(resid * resid)), F.lit(0.0)).alias("sigma"),
        F.max_by(value, order).alias("last_value"),
        F.coalesce(F.max_by("_d", order), F.lit(0.0)).alias("last_diff"),
        F.max(order).alias("last_ts"))


def meter_sample_paths(spark: SparkSession, tables_dir: str, num_samples: int = 100, seed: int = 0) -> DataFrame:
    """100 sample paths of the next 84 buckets per meter from a one-lag autoregression on
    differences with Gaussian noise; each drawn value is the next step's input."""
    from sparkcast.models.sampling import ar1_sample_paths
    fit = ar1_fit_full(active_power(spark, tables_dir), ["meter_id"], "bucket", "value")
    fit = fit.withColumn("freq_hours", F.lit(FREQ_HOURS))
    return ar1_sample_paths(fit, ["meter_id"], HORIZON, num_samples, seed)


def weekly_backtest(raw: DataFrame, archive: DataFrame) -> DataFrame:
    """Forecasts of every meter from six past weekly origins, beside what was then consumed."""
    return seasonal_backtest(whole_history(raw, archive))


def meter_usage_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_outlook(read_table(spark, tables_dir, "meter_readings"), read_table(spark, tables_dir, "meter_archive"))


def usage_outlook(raw: DataFrame, archive: DataFrame, seed: int = 0) -> DataFrame:
    """What every meter was to use over the next day and week, seen from six past weekly origins.

    Sums are rounded first, so that the order in which Spark adds up readings can't change a path.
    """
    return seasonal_outlook(whole_history(raw, archive).withColumn("value", F.round("value", 6)), seed)


def whole_history(raw: DataFrame, archive: DataFrame) -> DataFrame:
    """Every meter's 2-hour consumption (``meter_id, bucket, value``) without gaps.

    ``raw`` has readings as exported, ``archive`` older 2-hour sums (``meter_id, bucket, active``).
    Where both have a bucket the readings count; a bucket that neither has is 0.
    """
    read = parse_meter_readings(raw).groupBy("meter_id", F.window("ts", FREQ).start.alias("bucket")).agg(
        F.coalesce(F.sum("global_active_power"), F.lit(0.0)).alias("read"))
    old = archive.groupBy("meter_id", "bucket").agg(F.max("active").alias("archived"))
    both = read.join(old, ["meter_id", "bucket"], "full").select(
        "meter_id", "bucket", F.coalesce("read", "archived", F.lit(0.0)).alias("value"))
    return fill_grid_gaps(both, ["meter_id"], "bucket", FREQ, {"value": F.lit(0.0)})
