"""Headerless comma-separated panel lines: each field is one series, each line one step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkcast.operators.blocks import join_by_block
from sparkcast.sources.text import numbered_lines


def fields(line) -> "F.Column":
    """Fields of a line as DOUBLE; an empty or non-numeric field is NULL."""
    return F.transform(F.split(line, ",", -1), lambda x: F.trim(x).try_cast("double"))


def wide_lines(raw: DataFrame) -> DataFrame:
    """file_id, step (= line_no - 1), values array<double> in series order."""
    return raw.select("file_id", (F.col("line_no") - 1).alias("step"), fields(F.col("line")).alias("values"))


def long_values(wide: DataFrame) -> DataFrame:
    """file_id, series (0-based field position), step, value."""
    return wide.select("file_id", "step", F.posexplode("values").alias("series", "value")).select(
        "file_id", F.col("series").cast("int").alias("series"), "step", "value")


def with_usual_fields(raw: DataFrame) -> DataFrame:
    """Add ``n_fields`` of each line and ``usual_fields``, the most common count of its file (ties: the larger)."""
    lines = raw.withColumn("n_fields", F.size(F.split(F.col("line"), ",", -1)))
    counts = lines.groupBy("file_id", "n_fields").count()
    usual = counts.groupBy("file_id").agg(F.max(F.struct("count", "n_fields"))["n_fields"].alias("usual_fields"))
    return join_by_block(lines, usual, ["file_id"], "line_no")


def well_formed(raw: DataFrame) -> DataFrame:
    """Lines with their file's usual number of fields."""
    return with_usual_fields(raw).where("n_fields = usual_fields").select(*raw.columns)


def malformed(raw: DataFrame) -> DataFrame:
    """Lines with a wrong field count, for quarantine."""
    return with_usual_fields(raw).where("n_fields != usual_fields").select(
        *raw.columns, F.lit("field count differs from the file's usual count").alias("reason"))


def read_panel_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_id, line_no, line`` of headerless text files that lie in folders ``file_id=<number>``."""
    lines = numbered_lines(spark, folder, "file_id")
    return lines.select(F.col("file_id").cast("long").alias("file_id"), "line_no", "line")
