"""What ingest and export jobs write. All rows are made up here."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from sparkcast.plans import meter, panel


def read_lines(folder):
    return [line for p in sorted(folder.rglob("part-*")) for line in p.read_text().splitlines()]


def test_rejected_readings_and_missing_shares_are_written(spark, tmp_path):
    names = ["meter_id", "date", "time", *meter.MEASURES]
    rows = [(1, "1/2/2026", "00:00:00", "1.5", *["?"] * 6), (1, "31/2/2026", "00:00:00", *["1"] * 7)]
    meter.write_meter_ingest(spark.createDataFrame(rows, names), str(tmp_path / "out"))
    typed = spark.read.parquet(str(tmp_path / "out/typed")).collect()
    assert [(r["ts"], r["global_active_power"], r["voltage"]) for r in typed] == [(dt.datetime(2026, 2, 1), 1.5, None)]
    assert [r["raw_date"] for r in spark.read.parquet(str(tmp_path / "out/rejected")).collect()] == ["31/2/2026"]
    missing = {r["measure"]: r["missing_pct"] for r in spark.read.parquet(str(tmp_path / "out/missing")).collect()}
    assert missing["global_active_power"] == 0 and missing["voltage"] == 100


def test_training_channels_are_json_lines(spark, tmp_path):
    rows = [("train", dt.datetime(2026, 1, 2, 4), [1.0, None]), ("test", dt.datetime(2026, 1, 2, 4), [1.0, None, 2.5])]
    channels = spark.createDataFrame(rows, "channel string, start timestamp_ntz, target array<double>")
    meter.write_training_channels(channels, str(tmp_path / "out"))
    assert [json.loads(x) for x in read_lines(tmp_path / "out/train")] == [{"start": "2026-01-02 04:00:00", "target": [1.0, "NaN"]}]
    assert [json.loads(x)["target"] for x in read_lines(tmp_path / "out/test")] == [[1.0, "NaN", 2.5]]


def test_shards_are_written_in_step_order(spark, tmp_path):
    lines = spark.range(1, 1001).select(F.lit(1).cast("long").alias("file_id"), F.col("id").alias("line_no"),
                                        F.concat_ws(",", "id", F.lit("1000")).alias("line")).repartition(7)
    lines.write.parquet(str(tmp_path / "load_panel.parquet"))
    panel.write_panel_shards(panel.panel_shards(spark, str(tmp_path)), str(tmp_path / "out"))
    for name, steps in {"train/shard=0": range(1, 401), "train/shard=1": range(401, 801), "test": range(801, 1001)}.items():
        assert [tuple(map(float, x.split(","))) for x in read_lines(tmp_path / "out" / name)] == [(i / 1000, 1.0) for i in steps]
