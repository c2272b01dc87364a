"""Laws the jobs must keep, checked on the odd tables (nulls, repeats, repeated keys) and
on tables written by the tests."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sparkcast.plans import  meter, panel, series, tabular


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def unique_on(df, keys):
    return df.groupBy(*keys).count().where("count > 1").count() == 0


def test_wide_inverts_long(spark, odd):
    long = panel.load_panel_ingest(spark, odd)
    wide = panel.load_panel_to_wide(spark, odd)
    back = wide.select("file_id", "step", F.posexplode("values").alias("series", "value"))
    back = back.select("file_id", F.col("series").cast("int").alias("series"), "step", "value")
    assert back.exceptAll(long).count() == 0 and long.exceptAll(back).count() == 0


def test_normalised_values_are_at_most_one(spark, odd):
    assert panel.load_max_normalize(spark, odd).where("value > 1").count() == 0


def test_sliding_example_count(spark, odd):
    n = panel.raw_panel(spark, odd).count()
    ex = panel.load_sliding_examples(spark, odd).collect()
    assert len(ex) == max(0, n - 191)
    assert all(len(r["x"]) == 168 for r in ex)


def test_minmax_law(spark, odd):
    s = meter.meter_minmax_scale(spark, odd).collect()
    assert all(r["scaled"] is not None for r in s if r["diff"] is not None)


def test_take_blocks_150_rows_yield_29(spark):
    # made-up labelled rows: one training file of 150 lines
    rows = [("train/a.csv", i + 1, "dune", 1.0, 2.0, 3.0, 4.0) for i in range(150)]
    d = tempfile.mkdtemp(prefix="blocks-")
    spark.createDataFrame(rows, "file_name string, line_no bigint, label string, f1 double, f2 double, f3 double, f4 double") \
        .write.parquet(f"{d}/tabular_rows.parquet")
    assert tabular.tabular_take_blocks(spark, d).count() == 29


def test_empty_training_folder_fails(spark):
    d = tempfile.mkdtemp(prefix="empty-")
    spark.createDataFrame([("score/a.csv", 1, None, 1.0, 1.0, 1.0, 1.0)],
                          "file_name string, line_no bigint, label string, f1 double, f2 double, f3 double, f4 double") \
        .write.parquet(f"{d}/tabular_rows.parquet")
    with pytest.raises(ValueError):
        tabular.tabular_ingest(spark, d)


def test_group_mean_model_records_failures(spark, odd):
    m = meter.meter_group_mean_model(spark, odd).collect()
    assert all((r["error"] is None) == (r["n_train"] > 0) for r in m)


def test_series_quarantine_reasons(spark, odd):
    from sparkcast.sources.series import parse_series
    reasons = {r["reason"] for r in parse_series(series.lines(spark, odd)).collect()}
    assert {"empty", "empty target"} <= reasons


def test_series_lines_accept_both_nan_spellings(spark):
    from sparkcast.plans.series import series_lines_ingest
    # made-up packed-series lines: bare NaN, quoted "NaN", a T separator, a cut-off line,
    # an empty line and an empty target
    bodies = ['{"start": "2026-01-05 00:00:00", "target": [1.5, NaN, 2]}',
              '{"start": "2026-01-05T02:00:00", "target": ["NaN", 3], "cat": 1}',
              '{"start": "2026-01-05 00:00:00", "target": [1.5, 2',
              '',
              '{"start": "2026-01-05 00:00:00", "target": []}']
    d = tempfile.mkdtemp(prefix="series-")
    spark.createDataFrame([("train/a.json", i + 1, b) for i, b in enumerate(bodies)],
                          "file_name string, line_no bigint, body string").write.parquet(f"{d}/series_lines.parquet")
    rows = sorted((r["line_no"], r["step"], r["value"]) for r in series_lines_ingest(spark, d).collect())
    assert rows == [(1, 0, 1.5), (1, 1, None), (1, 2, 2.0), (2, 0, None), (2, 1, 3.0)]
