"""Small hand-worked cases for the operators' rules. All input rows are made up here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkcast.functions import arrays
from sparkcast.functions.metrics import point_error_aggs
from sparkcast.functions.probabilistic import interval_quantiles, sample_quantiles
from sparkcast.operators.features import difference, forward_fill, lag_matrix
from sparkcast.operators.resample import resample_mean, resample_sum
from sparkcast.operators.scaling import minmax_expr, minmax_inverse_expr
from sparkcast.operators.splits import contiguous_shard, fraction_cut


def ts(h, m):
    return dt.datetime(2026, 1, 5, h, m)


@pytest.fixture()
def four_readings(spark):
    rows = [("a", ts(0, 10), 1.0), ("a", ts(1, 59), 2.0), ("a", ts(2, 0), None), ("a", ts(6, 30), 4.0)]
    return spark.createDataFrame(rows, "k string, ts timestamp_ntz, v double")


def test_resample_sum_fills_empty_buckets_with_zero(four_readings):
    r = resample_sum(four_readings, ["k"], "ts", "2 hours", ["v"]).orderBy("bucket").collect()
    assert [x["v"] for x in r] == [3.0, 0.0, 0.0, 4.0]
    assert [x["n_v"] for x in r] == [2, 0, 0, 1]
    assert r[0]["bucket"] == ts(0, 0)


def test_resample_mean_then_forward_fill(four_readings):
    m = resample_mean(four_readings, ["k"], "ts", "2 hours", ["v"])
    assert [x["v"] for x in m.orderBy("bucket").collect()] == [1.5, None, None, 4.0]
    f = forward_fill(m, ["k"], "bucket", ["v"])
    assert [x["v"] for x in f.orderBy("bucket").collect()] == [1.5, 1.5, 1.5, 4.0]


def test_difference_drop_and_zero(spark):
    df = spark.createDataFrame([("a", i, float(v)) for i, v in enumerate([10, 12, 11, 15, 14])], "k string, t int, v double")
    drop = [r["v"] for r in difference(df, ["k"], "t", ["v"], "drop").orderBy("t").collect()]
    zero = [r["v"] for r in difference(df, ["k"], "t", ["v"], "zero").orderBy("t").collect()]
    assert drop == [2, -1, 4, -1]
    assert zero == [0, 2, -1, 4, -1]


def test_lag_matrix_one_lag_zero_filled(spark):
    df = spark.createDataFrame([("a", i, float(v)) for i, v in enumerate([2, -1, 4, -1])], "k string, t int, v double")
    r = lag_matrix(df, ["k"], "t", {"v": "x"}, 1).orderBy("t").collect()
    assert [(x["x_lag1"], x["x_lag0"]) for x in r] == [(0, 2), (2, -1), (-1, 4), (4, -1)]


def test_minmax_fitted_on_first_three_rows(spark):
    rows = [(0.0, 2.0), (2.0, -1.0), (-1.0, 4.0), (4.0, -1.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    lo_a, hi_a, lo_b, hi_b = -1.0, 2.0, -1.0, 4.0
    out = df.select(minmax_expr(F.col("a"), F.lit(lo_a), F.lit(hi_a)).alias("a"),
                    minmax_expr(F.col("b"), F.lit(lo_b), F.lit(hi_b)).alias("b")).collect()
    got = [(round(r["a"], 6), round(r["b"], 6)) for r in out]
    assert got == [(round(-1 / 3, 6), 0.2), (1.0, -1.0), (-1.0, 1.0), (round(7 / 3, 6), -1.0)]


def test_fraction_cut_is_exact(spark):
    df = spark.createDataFrame([(360,), (26304,)], "n long")
    r = df.select(fraction_cut(F.col("n"), 7, 10).alias("a"), fraction_cut(F.col("n"), 4, 5).alias("b")).collect()
    assert (r[0]["a"], r[1]["b"]) == (252, 21043)


def test_contiguous_shards_give_the_extra_row_to_the_later_shard(spark):
    df = spark.range(7).select(contiguous_shard(F.col("id"), F.lit(7), 2).alias("s"))
    sizes = {r["s"]: r["count"] for r in df.groupBy("s").count().collect()}
    assert sizes == {0: 3, 1: 4}


def test_sample_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [1, 2, 3, 4, 5]], "k int, value double")
    r = sample_quantiles(df, ["k"]).orderBy("quantile").collect()
    assert [round(x["value"], 6) for x in r] == [1.4, 3.0, 4.6]


def test_interval_quantiles():
    assert interval_quantiles(80) == (0.1, 0.9)
    for bad in (50, 100):
        with pytest.raises(ValueError):
            interval_quantiles(bad)


def test_point_errors(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 33.0), (40.0, 40.0)], "y double, p double")
    r = df.agg(*point_error_aggs(F.col("y"), F.col("p"))).collect()[0]
    assert round(r["rmse"], 4) == 2.0616
    assert r["median_abs_error"] == 2.0
    assert round(r["nrmse"], 4) == 6.8718
    assert round(r["nmad"], 4) == 6.6667


def test_steps_with_only_null_samples_keep_their_row(spark):
    from sparkcast.functions.probabilistic import prediction_interval, sample_quantiles
    paths = spark.createDataFrame([(1, 0, None), (1, 0, None), (1, 1, 2.0), (1, 1, None)], "call int, step int, value double")
    rows = {(r["step"], r["quantile"]): r["value"] for r in sample_quantiles(paths, ["call", "step"]).collect()}
    assert rows == {(s, q): (2.0 if s else None) for s in (0, 1) for q in (0.1, 0.5, 0.9)}
    got = {r["step"]: (r["lower"], r["median"], r["upper"]) for r in prediction_interval(paths, ["call", "step"]).collect()}
    assert got == {0: (None, None, None), 1: (2.0, 2.0, 2.0)}


def test_array_functions(spark):
    a, b = F.array(*map(F.lit, [3.0, 4.0, 4.0])), F.array(*map(F.lit, [1.0, 0.0, 2.0]))
    row = spark.range(1).select(arrays.top_k_indices(a, 2), arrays.argmax(a), arrays.dot(a, b), arrays.add(a, b),
                                arrays.scale(b, F.lit(2.0)), arrays.norm2(F.slice(a, 1, 2)), arrays.softmax_array(a)).first()
    assert list(row[:6]) == [[1, 2], 1, 11.0, [4.0, 4.0, 6.0], [2.0, 0.0, 4.0], 5.0]
    assert row[6] == pytest.approx([0.1554, 0.4223, 0.4223], abs=1e-4)


def test_scaling_is_undone(spark):
    lo, hi = F.lit(-2.0), F.lit(6.0)
    df = spark.createDataFrame([(-2.0,), (0.0,), (6.0,), (9.0,)], "v double")
    scaled = minmax_expr(F.col("v"), lo, hi)
    rows = df.select("v", scaled, minmax_inverse_expr(scaled, lo, hi)).collect()
    assert [r[1] for r in rows] == [-1.0, -0.5, 1.0, 1.75] and all(r[2] == r[0] for r in rows)
