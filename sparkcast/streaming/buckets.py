"""Streaming 2-hour meter sums and per-venue minute volumes, equal to the batch results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkcast.session import new_subdir
from sparkcast.sources.meter import MEASURES, RAW_SCHEMA, with_parsed
from sparkcast.sources.trades import PRICES, minute_ts, reject_reason
from sparkcast.streaming import correcting_sink, latest_per_key, run_to_end, table_stream


def meter_rows(readings: DataFrame) -> DataFrame:
    """Parsed readings with the 2-hour bucket that they fall into."""
    start = F.to_date("ts").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("ts") - F.hour("ts") % 2)
    return (with_parsed(readings).where(F.col("ts").isNotNull())
            .select("meter_id", start.alias("bucket"), "ts", *MEASURES))


def bucket_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("meter_id", "bucket").agg(
        F.coalesce(F.sum("global_active_power"), F.lit(0.0)).alias("active"), F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("global_active_power").isNull(), 1)).alias("n_missing"))


def start_meter_bucket_sums(spark: SparkSession, source: str, sink: str, checkpoint: str,
                            max_files: int | None = None, available_now: bool = True):
    """Sum readings per meter and 2 hours as they arrive; late readings correct their bucket."""
    write = correcting_sink(f"{sink}-rows", sink, meter_rows, ["meter_id", "bucket"], F.to_date("bucket"), bucket_sums)
    w = (table_stream(spark, source, RAW_SCHEMA, max_files).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(write))
    return w.trigger(availableNow=True).start() if available_now else w.start()


def meter_bucket_sums_table(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(spark, sink, ["meter_id", "bucket"]).select(
        "meter_id", "bucket", "active", "n_rows", "n_missing")


def meter_stream_bucket_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream over the readings table to its end and return the final buckets."""
    base = new_subdir(spark, "meter-bucket-stream")
    q = start_meter_bucket_sums(spark, f"{tables_dir}/meter_readings.parquet", f"{base}/sink", f"{base}/checkpoint")
    run_to_end(q)
    return meter_bucket_sums_table(spark, f"{base}/sink")


def valid_bins(lines: DataFrame) -> DataFrame:
    """Valid trade bins, with the columns that tell two of them apart."""
    return lines.where(reject_reason(lines).isNull()).select(
        "venue", F.trim(F.col("mnemonic")).alias("mnemonic"), minute_ts(F.col("date"), F.col("time")).alias("ts"),
        *PRICES, "traded_volume", "number_of_trades").where(F.col("ts").isNotNull())


def minute_volumes(bins: DataFrame) -> DataFrame:
    return bins.groupBy("venue", "ts").agg(
        F.sum("traded_volume").alias("volume"), F.sum("number_of_trades").alias("trades"), F.count(F.lit(1)).alias("bins"))


def start_trade_minute_volume(spark: SparkSession, source: str, sink: str, checkpoint: str, schema,
                              max_files: int | None = None):
    """Sum valid bins per venue and minute as files arrive; late bins correct their minute."""
    write = correcting_sink(f"{sink}-rows", sink, valid_bins, ["venue", "ts"], F.to_date("ts"), minute_volumes)
    return (table_stream(spark, source, schema, max_files).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


def trade_minute_volume_table(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(spark, sink, ["venue", "ts"]).select("venue", "ts", "volume", "trades", "bins")


def trade_stream_minute_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = f"{tables_dir}/trade_bins.parquet"
    schema = spark.read.parquet(src).schema
    base = new_subdir(spark, "trade-minute-stream")
    run_to_end(start_trade_minute_volume(spark, src, f"{base}/sink", f"{base}/checkpoint", schema))
    return trade_minute_volume_table(spark, f"{base}/sink")
