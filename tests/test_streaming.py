"""Streams fed in several files, stopped and restarted, end equal to the batch results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window, functions as F
from sparkcast.sources.meter import RAW_SCHEMA, parse_meter_readings
from sparkcast.streaming import buckets

from conftest import assert_same_rows


def split_by_time(df, order_col, parts):
    """Rows cut into ``parts`` consecutive time slices, as successive deliveries."""
    w = df.withColumn("_p", F.ntile(parts).over(Window.orderBy(order_col)))
    return [w.where(F.col("_p") == p).drop("_p", *(["_o"] if "_o" in df.columns else [])) for p in range(1, parts + 1)]


def deliver(slices, folder, start=0):
    """Write each slice as one file in ``folder`` (file names sort in delivery order)."""
    for i, sl in enumerate(slices, start):
        tmp = tempfile.mkdtemp(prefix="slice-")
        sl.coalesce(1).write.mode("overwrite").parquet(f"{tmp}/out")
        f = [x for x in os.listdir(f"{tmp}/out") if x.endswith(".parquet")][0]
        os.link(f"{tmp}/out/{f}", os.path.join(folder, f"d{i:03d}.parquet"))
        os.utime(os.path.join(folder, f"d{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))


def newest_first(raw):
    order = F.concat(F.substring_index("date", "/", -1), F.lpad(F.split("date", "/")[1], 2, "0"),
                     F.lpad(F.split("date", "/")[0], 2, "0"), "time")
    return split_by_time(raw.withColumn("_o", order), "_o", 4)[::-1]


@pytest.mark.parametrize("deliveries", [newest_first, lambda raw: split_by_time(raw, "meter_id", 4)])
def test_meter_stream_equals_batch_across_restart(spark, data_root, deliveries):
    tables = f"{data_root}/sf0.01"
    raw = spark.read.parquet(f"{tables}/meter_readings.parquet")
    slices = deliveries(raw)
    src = tempfile.mkdtemp(prefix="meter-src-")
    base = tempfile.mkdtemp(prefix="meter-stream-")
    deliver(slices[:2], src)
    buckets.run_to_end(buckets.start_meter_bucket_sums(spark, src, f"{base}/sink", f"{base}/ckpt", max_files=1))
    # the query stopped; two more deliveries arrive, and it restarts from its checkpoint
    deliver(slices[2:], src, start=2)
    buckets.run_to_end(buckets.start_meter_bucket_sums(spark, src, f"{base}/sink", f"{base}/ckpt", max_files=1))
    got = buckets.meter_bucket_sums_table(spark, f"{base}/sink")
    typed = parse_meter_readings(raw)
    exp = typed.groupBy("meter_id", F.window("ts", "2 hours").start.alias("bucket")).agg(
        F.coalesce(F.sum("global_active_power"), F.lit(0.0)).alias("active"), F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("global_active_power").isNull(), 1)).alias("n_missing"))
    assert_same_rows(got, exp.toPandas())


def test_stream_scoring_matches_batch_scoring(spark, data_root):
    from sparkcast.plans import tabular
    from sparkcast.streaming.scoring import tabular_stream_scoring
    tables = f"{data_root}/sf0.01"
    got = tabular_stream_scoring(spark, tables)
    exp = tabular.tabular_batch_scoring(spark, tables)
    assert_same_rows(got, exp.toPandas())


def test_stream_forecast_values_match_the_batch_grid(spark, data_root):
    from sparkcast.plans import meter
    from sparkcast.streaming.forecast import meter_stream_forecast
    tables = f"{data_root}/sf0.01"
    got = meter_stream_forecast(spark, tables).select("meter_id", "bucket", "value")
    grid = meter.active_power(spark, tables)
    j = got.join(grid.withColumnRenamed("value", "batch"), ["meter_id", "bucket"], "left")
    assert j.count() > 0
    assert j.where("batch IS NULL OR abs(value - batch) > 1e-9").count() == 0


def test_forecasts_do_not_depend_on_deliveries(spark, data_root):
    """All readings at once, and in four deliveries, newest first, with a restart, end in the same forecasts."""
    from sparkcast.plans.meter import active_power, ar1_fit_full
    from sparkcast.streaming.forecast import meter_forecasts, start_meter_forecasts
    tables = f"{data_root}/sf0.001"
    raw = spark.read.parquet(f"{tables}/meter_readings.parquet")
    params = ar1_fit_full(spark.read.parquet(f"{tables}/meter_archive.parquet"), ["meter_id"], "bucket", "active")
    source, one, many = (tempfile.mkdtemp(prefix="forecast-") for _ in range(3))
    buckets.run_to_end(start_meter_forecasts(spark, f"{tables}/meter_readings.parquet", one, params))
    slices = newest_first(raw)
    deliver(slices[:2], source)
    buckets.run_to_end(start_meter_forecasts(spark, source, many, params, max_files=1))
    deliver(slices[2:], source, start=2)
    buckets.run_to_end(start_meter_forecasts(spark, source, many, params, max_files=1))
    whole = meter_forecasts(spark, one)
    assert_same_rows(meter_forecasts(spark, many), whole.toPandas())
    assert whole.count() == active_power(spark, tables).count() > 0
