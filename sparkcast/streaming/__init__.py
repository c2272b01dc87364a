"""Structured Streaming jobs. Each keeps its state in a checkpoint folder and writes every
micro-batch to a sink folder named by batch id, so a restarted query that replays a batch
overwrites, rather than duplicates, that batch's output."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T


def table_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream a Parquet table: a folder of files, or a single file."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        return r.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return r.parquet(path)


def correcting_sink(rows_dir: str, sink: str, prepare, keys: list[str], day: Column, summarize):
    """foreachBatch writer of sums that any later row can still correct.

    Each batch's ``prepare``d rows are kept by ``day``. The keys that a batch touches are then
    summed anew from all kept rows of those days, each distinct row once, and written as the
    batch's part of the sink. So no row is too late, and the stream needs no state but its
    checkpoint; a replayed batch replaces its own rows and sums.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        rows = prepare(df).distinct().withColumn("day", day)
        rows.write.mode("overwrite").partitionBy("day").parquet(f"{rows_dir}/batch_id={batch_id}")
        schema = T.StructType([*rows.schema.fields, T.StructField("batch_id", T.LongType())])
        kept = df.sparkSession.read.schema(schema).option("basePath", rows_dir).parquet(f"{rows_dir}/batch_id=*")
        own = kept.where(F.col("batch_id") == batch_id)
        days = own.select("day").distinct()
        if kept.where(F.col("batch_id") != batch_id).join(days, "day", "left_semi").isEmpty():
            again = own.drop("batch_id", "day")  # nothing to correct, and each row is there once
        else:
            touched = own.select("day", *keys).distinct()
            again = kept.join(touched, ["day", *keys], "left_semi").drop("batch_id", "day").distinct()
        summarize(again).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def latest_per_key(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Final table of an update-mode sink: for each key, its row from the latest batch."""
    d = spark.read.parquet(sink)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return d.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
