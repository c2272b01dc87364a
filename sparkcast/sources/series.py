"""Packed series JSON Lines ``{"start", "target", "cat"?, "dynamic_feat"?}`` (2-hour steps)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from sparkcast.functions.wire import JSON_OPTIONS, numbers, parse_start

# Entries are read as text so that numbers, bare NaN and "NaN" all decode alike.
SERIES_SCHEMA = T.StructType([
    T.StructField("start", T.StringType()),
    T.StructField("target", T.ArrayType(T.StringType())),
    T.StructField("cat", T.StringType()),
    T.StructField("dynamic_feat", T.ArrayType(T.ArrayType(T.StringType())))])

STEP_HOURS = 2


def parse_series(lines: DataFrame, body: str = "body") -> DataFrame:
    """Keep the line's identity columns and add start (TIMESTAMP_NTZ), target, cat,
    dynamic_feat and ``reason`` (NULL for a valid series)."""
    j = F.from_json(F.col(body), SERIES_SCHEMA, JSON_OPTIONS)
    others = [c for c in lines.columns if c != body]
    p = lines.select(*others, F.col(body).alias("_body"), j.alias("_j"))
    start = parse_start(F.col("_j.start"))
    target = numbers(F.col("_j.target"))
    reason = (F.when(F.col("_body").isNull() | (F.trim("_body") == ""), "empty")
              .when(F.col("_j").isNull() | (F.col("_j.start").isNull() & F.col("_j.target").isNull()
                                            & F.col("_j.cat").isNull() & F.col("_j.dynamic_feat").isNull()),
                    "unparsable")
              .when(start.isNull(), "no start")
              .when(F.col("_j.target").isNull() | (F.size(F.col("_j.target")) == 0), "empty target"))
    return p.select(*others, start.alias("start"), target.alias("target"),
                    F.col("_j.cat").try_cast("int").alias("cat"),
                    F.transform(F.col("_j.dynamic_feat"), numbers).alias("dynamic_feat"),
                    reason.alias("reason"))


def valid_series(lines: DataFrame) -> DataFrame:
    return parse_series(lines).where(F.col("reason").isNull()).drop("reason")


def step_ts(start: Column, step: Column) -> Column:
    return F.timestamp_add("HOUR", step * STEP_HOURS, start)


def series_long(packed: DataFrame, keys: list[str]) -> DataFrame:
    """keys, step (0-based), ts, value."""
    e = packed.select(*keys, "start", F.posexplode("target").alias("step", "value"))
    return e.select(*keys, F.col("step").cast("int").alias("step"),
                    step_ts(F.col("start"), F.col("step")).alias("ts"), "value")
