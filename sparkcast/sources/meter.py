"""Household meter exports: day-first date and time strings, measures as text, '?' missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

# The seven measure columns of a meter export, in file order.
MEASURES = [
    "global_active_power", "global_reactive_power", "voltage", "global_intensity",
    "sub_metering_1", "sub_metering_2", "sub_metering_3",
]

RAW_SCHEMA = T.StructType(
    [T.StructField("meter_id", T.LongType()), T.StructField("date", T.StringType()),
     T.StructField("time", T.StringType())]
    + [T.StructField(m, T.StringType()) for m in MEASURES])


def parse_day_first(date: Column, time: Column) -> Column:
    """``d/M/yyyy`` plus ``HH:mm:ss`` to TIMESTAMP_NTZ; NULL when either part does not parse.

    Days and months may be unpadded. Invalid calendar dates (31/2) give NULL rather than an
    error, so one bad line cannot fail an ANSI-mode job. Parts are split and cast, not
    matched by regular expressions, to keep the per-row cost low.
    """
    d = F.split(F.trim(date), "/")
    t = F.split(F.trim(time), ":")
    ok = (F.size(d) == 3) & (F.size(t).between(2, 3)) & (F.length(F.get(d, 2)) == 4)
    part = lambda a, i: F.get(a, i).try_cast("int")
    sec = F.when(F.size(t) == 3, part(t, 2)).otherwise(F.lit(0))
    return F.when(ok, F.try_make_timestamp_ntz(part(d, 2), part(d, 1), part(d, 0), part(t, 0), part(t, 1), sec))


def measure_value(c: Column) -> Column:
    """Measure text to DOUBLE: '?' or unparsable text is NULL, and so is NaN."""
    v = F.when(F.trim(c) == "?", F.lit(None)).otherwise(F.trim(c)).try_cast("double")
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def with_parsed(raw: DataFrame) -> DataFrame:
    """Add ``ts`` and typed measures next to the raw columns (no rows removed)."""
    return raw.select(
        "meter_id", F.col("date").alias("raw_date"), F.col("time").alias("raw_time"),
        parse_day_first(F.col("date"), F.col("time")).alias("ts"),
        *[measure_value(F.col(m)).alias(m) for m in MEASURES])


def parse_meter_readings(raw: DataFrame) -> DataFrame:
    """Typed minute table: one row per distinct parsed reading with a valid timestamp.

    Rows that repeat exactly count once; distinct readings sharing meter and minute are all
    kept. The de-duplication is a hash aggregate with map-side combine, so exact repeats
    are removed before the shuffle.
    """
    p = with_parsed(raw).where(F.col("ts").isNotNull())
    return p.select("meter_id", "ts", *MEASURES).distinct()


def rejected_meter_readings(raw: DataFrame) -> DataFrame:
    """Rows whose date or time fails to parse, with a reason."""
    p = with_parsed(raw).where(F.col("ts").isNull())
    return p.select("meter_id", "raw_date", "raw_time",
                    F.lit("unparsable date or time").alias("reason"))


def read_meter_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings of ';'-separated text files with a header; '?' is missing."""
    return spark.read.schema(RAW_SCHEMA).csv(folder, sep=";", header=True, nullValue="?")
