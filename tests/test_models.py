"""Model checks: analytic gradients, learning on made-up separable data, autoregression
recovery, and reproducible sample paths."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkcast.models.beta import likeliest_beta
from sparkcast.models.sampling import ar1_sample_paths
from sparkcast.models.seasonal import seasonal_outlook
from sparkcast.plans.panel import compare_beta


def numeric_gradient_error(loss_fn, ps, grads, rng, probes=5):
    worst = 0.0
    for pi in range(len(ps)):
        for _ in range(probes):
            idx = tuple(rng.integers(0, s) for s in ps[pi].shape)
            old = ps[pi][idx]
            ps[pi][idx] = old + 1e-6
            lp = loss_fn(ps)
            ps[pi][idx] = old - 1e-6
            lm = loss_fn(ps)
            ps[pi][idx] = old
            num = (lp - lm) / 2e-6
            worst = max(worst, abs(num - grads[pi][idx]) / max(1e-8, abs(num) + abs(grads[pi][idx])))
    return worst


def test_ar1_sample_paths_are_reproducible_and_partition_free(spark):
    p = spark.createDataFrame([(1, 0.5, 0.0, 1.0, 10.0, 0.0, 0)], "k int, slope double, intercept double, sigma double, "
                              "last_value double, last_diff double, freq_hours int")
    p = p.withColumn("last_ts", F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"))
    a = ar1_sample_paths(p, ["k"], 5, 50, seed=3).toPandas().sort_values(["sample_id", "step"]).reset_index(drop=True)
    b = ar1_sample_paths(p.repartition(3), ["k"], 5, 50, seed=3).toPandas().sort_values(["sample_id", "step"]).reset_index(drop=True)
    assert a.value.equals(b.value)
    assert abs(a[a.step == 1].value.mean() - 10.0) < 0.6


def test_beta_parameters_of_made_up_samples_are_recovered():
    rng = np.random.default_rng(3)
    want = np.array([(0.3, 0.4), (2, 5), (60, 20), (1, 1)])
    x = np.stack([rng.beta(a, b, 200_000) for a, b in want])
    a, b = likeliest_beta(np.log(x).mean(1), np.log1p(-x).mean(1), x.mean(1), x.var(1))
    assert np.allclose(np.stack([a, b], 1), want, rtol=0.02)


def test_beta_is_compared_with_gaussian_by_series(spark):
    rng = np.random.default_rng(4)
    n = 500
    # Made-up loads: skewed, constant, nothing at all, and one that has no test values.
    loads = np.column_stack([rng.beta(0.5, 3, n), np.full(n, 0.5), np.full(n, np.nan), np.where(np.arange(n) < 400, rng.beta(2, 2, n), 1)])
    rows = [(1, i, n, [None if np.isnan(v) else float(v) for v in r]) for i, r in enumerate(loads)]
    wide = spark.createDataFrame(rows, "file_id long, step long, steps long, values array<double>").repartition(3)
    got = {r["series"]: r for r in compare_beta(wide).collect()}
    assert [(got[k]["n_train"], got[k]["n_test"]) for k in range(4)] == [(400, 100), (400, 100), (0, 0), (400, 0)]
    assert got[0]["better"] == "beta" and [got[k]["better"] for k in (1, 2, 3)] == [None] * 3
    assert got[1]["alpha"] is None and got[3]["alpha"] is not None and got[3]["beta_loss"] is None
    a, b, test, train = got[0]["alpha"], got[0]["beta"], loads[400:, 0], loads[:400, 0]
    density = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b) - (a - 1) * np.log(test) - (b - 1) * np.log(1 - test)
    assert math.isclose(got[0]["beta_loss"], density.mean(), rel_tol=1e-6)
    normal = np.log(2 * np.pi * train.var()) / 2 + (test - train.mean()) ** 2 / (2 * train.var())
    assert math.isclose(got[0]["gaussian_loss"], normal.mean(), rel_tol=1e-6)

    def loss(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b) - (a - 1) * np.log(train).mean() - (b - 1) * np.log(1 - train).mean()
    assert all(loss(a, b) < loss(a * x, b * y) for x, y in ((1.01, 1), (0.99, 1), (1, 1.01), (1, 0.99)))


def test_usage_outlook_covers_a_made_up_series(spark):
    rng = np.random.default_rng(5)
    n = 2000
    buckets = pd.date_range("2025-01-01", periods=n, freq="2h")
    meters = pd.concat([pd.DataFrame({"meter_id": m, "bucket": buckets, "value": 10 + 3 * np.sin(np.arange(n) * np.pi / 6) + rng.normal(size=n)})
                        for m in range(40)] + [pd.DataFrame({"meter_id": 99, "bucket": buckets[:900], "value": 1.0})])
    series = spark.createDataFrame(meters).withColumn("bucket", F.col("bucket").cast("timestamp_ntz"))
    order = ["meter_id", "origin", "span"]
    got, again = (seasonal_outlook(s).toPandas().sort_values(order, ignore_index=True) for s in (series, series.repartition(5)))
    pd.testing.assert_frame_equal(got, again)
    assert len(got) == 40 * 12 and 99 not in set(got.meter_id)
    assert got.origin.min() == buckets[n - 504] and got.origin.max() == buckets[n - 84]
    last = got[got.origin == buckets[n - 84]]
    assert last[last.span == "week"].actual.isna().all() and last[last.span == "day"].actual.notna().all()
    known = got.dropna()
    assert 0.7 < ((known.lower <= known.actual) & (known.actual <= known.upper)).mean() < 0.9
    one = meters[meters.meter_id == 7].value.to_numpy()
    first = known[(known.meter_id == 7) & (known.origin == buckets[n - 504])].set_index("span").actual
    assert math.isclose(first["day"], one[n - 503:n - 491].sum()) and math.isclose(first["week"], one[n - 503:n - 419].sum())
