"""Streaming forecasts of the next 2-hour bucket of each meter, and the next minute of each venue.

A batch first corrects the sums of the buckets that its rows fall into, whenever they arrive.
Then the series that it touched are forecast anew from their sums, so a late row also changes the
forecasts that depend on it. What is kept between batches is one sum per bucket, not the rows' order:
any way of delivering the same rows ends in the same forecasts.

The model is a one-lag autoregression on differences, fitted in batch on what came before the
streamed rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sparkcast.operators.resample import fill_grid_gaps
from sparkcast.session import new_subdir
from sparkcast.sources.meter import RAW_SCHEMA
from sparkcast.streaming import correcting_sink, latest_per_key, run_to_end, table_stream
from sparkcast.streaming.buckets import bucket_sums, meter_rows, minute_volumes, valid_bins


def forecast_next(sums: DataFrame, params: DataFrame, series: list[str], time: str, value: str, freq: str) -> DataFrame:
    """``series, time, value, forecast_<time>, forecast``: what each bucket says about the next one.

    Buckets without rows between a series' first and last one are 0. ``params`` has ``slope`` and
    ``intercept`` per first column of ``series``; without them, the last value is the forecast.
    """
    dense = fill_grid_gaps(sums.select(*series, time, F.col(value).cast("double").alias(value)), series, time, freq, {value: F.lit(0.0)})
    change = F.coalesce(F.col(value) - F.lag(value).over(Window.partitionBy(*series).orderBy(time)), F.lit(0.0))
    d = dense.withColumn("change", change).join(params.select(series[0], "slope", "intercept"), series[0], "left")
    step = F.coalesce("intercept", F.lit(0.0)) + F.coalesce("slope", F.lit(0.0)) * F.col("change")
    return d.select(*series, time, value, (F.col(time) + F.expr(f"INTERVAL {freq}")).alias(f"forecast_{time}"),
                    (F.col(value) + step).alias("forecast"))


def forecasting_sink(folder: str, prepare, keys: list[str], day: Column, summarize, series: list[str], forecast):
    """foreachBatch writer that keeps sums per ``keys`` and the ``forecast`` of each series that they belong to.

    A batch that is replayed after a restart replaces its own sums and forecasts.
    """
    write_sums = correcting_sink(f"{folder}/rows", f"{folder}/sums", prepare, keys, day, summarize)

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        write_sums(df, batch_id)
        touched = spark.read.parquet(f"{folder}/sums/batch_id={batch_id}")
        touched = with_day(touched, series).select(*series).distinct()
        sums = with_day(latest_per_key(spark, f"{folder}/sums", keys), series)
        (forecast(sums.join(touched, series, "left_semi"))
         .write.mode("overwrite").parquet(f"{folder}/forecasts/batch_id={batch_id}"))
    return write


def with_day(sums: DataFrame, series: list[str]) -> DataFrame:
    """Add the trade date where each day is a series of its own."""
    return sums.withColumn("trade_date", F.to_date("ts")) if "trade_date" in series else sums


def start_meter_forecasts(spark: SparkSession, source: str, folder: str, params: DataFrame, max_files: int | None = None):
    """Forecast each meter's next bucket as readings arrive; see ``meter_forecasts`` for the result."""
    write = forecasting_sink(
        folder, meter_rows, ["meter_id", "bucket"], F.to_date("bucket"), bucket_sums, ["meter_id"],
        lambda sums: forecast_next(sums.withColumnRenamed("active", "value"), params, ["meter_id"], "bucket", "value", "2 hours"))
    return (table_stream(spark, source, RAW_SCHEMA, max_files).writeStream.option("checkpointLocation", f"{folder}/checkpoint")
            .foreachBatch(write).trigger(availableNow=True).start())


def meter_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return latest_per_key(spark, f"{folder}/forecasts", ["meter_id", "bucket"])


def meter_stream_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-bucket forecasts of every meter, made as its readings stream in. The model is fitted on the
    archived sums from before a meter's readings, so it has seen none of what it forecasts; a
    meter without an archive is forecast to stay at its last sum."""
    from sparkcast.plans.meter import ar1_fit_full
    from sparkcast.session import settle
    from sparkcast.sources import read_table
    params = settle(ar1_fit_full(read_table(spark, tables_dir, "meter_archive"), ["meter_id"], "bucket", "active"), "meter-models")
    folder = new_subdir(spark, "meter-forecast-stream")
    run_to_end(start_meter_forecasts(spark, f"{tables_dir}/meter_readings.parquet", folder, params))
    return meter_forecasts(spark, folder)


def start_volume_forecasts(spark: SparkSession, source: str, folder: str, params: DataFrame, schema, since,
                           max_files: int | None = None):
    """Forecast each venue's next minute as bins from ``since`` on arrive. A market closes overnight, so each day is a series."""
    write = forecasting_sink(
        folder, valid_bins, ["venue", "ts"], F.to_date("ts"), minute_volumes, ["venue", "trade_date"],
        lambda sums: forecast_next(sums, params, ["venue", "trade_date"], "ts", "volume", "1 minute"))
    bins = table_stream(spark, source, schema, max_files).where(F.try_to_date("date") >= F.lit(since))
    return (bins.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(write)
            .trigger(availableNow=True).start())


def trade_stream_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-minute volume forecasts per venue for the later half of the days, as bins stream
    in; the venue's one-lag autoregression on differences is fitted on the earlier half. A venue
    without earlier days is forecast to stay at its last volume."""
    from sparkcast.plans.meter import ar1_fit_full
    from sparkcast.plans.trades import venue_minute_volume
    from sparkcast.session import settle
    past = settle(venue_minute_volume(spark, tables_dir), "minute-volumes")
    first, last = past.agg(F.to_date(F.min("ts")), F.to_date(F.max("ts"))).first()
    cut = first + (last - first) / 2 if first else None
    params = settle(ar1_fit_full(past.where(F.to_date("ts") < F.lit(cut)), ["venue"], "ts", "volume"), "venue-models")
    source, folder = f"{tables_dir}/trade_bins.parquet", new_subdir(spark, "venue-forecast-stream")
    run_to_end(start_volume_forecasts(spark, source, folder, params, spark.read.parquet(source).schema, cut))
    return latest_per_key(spark, f"{folder}/forecasts", ["venue", "ts"]).drop("trade_date")
