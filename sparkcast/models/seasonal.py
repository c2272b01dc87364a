"""A linear model on the values a day, a week and a month ago, tried from several past dates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from sparkcast.session import ship_package

#: Lags in 2-hour buckets, steps of a forecast, and past origins, one horizon apart.
LAGS = (12, 84, 360)
HORIZON = 84
ORIGINS = 6
PATHS = 1000
SPANS = {"day": 12, "week": HORIZON}


def backtest(series: pd.DataFrame) -> pd.DataFrame:
    """Forecasts of one dense series (``meter_id, bucket, value``) from each origin; none if it is too short."""
    series = series.sort_values("bucket")
    v = series["value"].to_numpy(np.float64)
    start = len(v) - ORIGINS * HORIZON
    t = np.arange(max(LAGS), start + 1)
    out = []
    if len(t) >= HORIZON:
        x = np.column_stack([np.ones(len(t)), *[v[t - k] for k in LAGS]])
        weights = np.linalg.lstsq(x, v[t], rcond=None)[0]
        low, high = np.quantile(v[t] - x @ weights, [0.1, 0.9])
        buckets = series["bucket"].iloc[0] + pd.to_timedelta(2 * np.arange(len(v) + 1), unit="h")
        for origin in range(start, len(v), HORIZON):
            path = np.concatenate([v[:origin + 1], np.zeros(HORIZON)])
            for first in range(origin + 1, origin + 1 + HORIZON, min(LAGS)):  # steps that don't need each other
                at = np.arange(first, first + min(LAGS))
                path[at] = weights[0] + sum(w * path[at - k] for w, k in zip(weights[1:], LAGS))
            at = np.arange(origin + 1, origin + 1 + HORIZON)
            out.append(pd.DataFrame({
                "meter_id": series["meter_id"].iloc[0], "origin": buckets[origin], "step": at - origin, "bucket": buckets[at],
                "forecast": path[at], "lower": path[at] + low, "upper": path[at] + high,
                "actual": [v[i] if i < len(v) else None for i in at]}))
    columns = ["meter_id", "origin", "step", "bucket", "forecast", "lower", "upper", "actual"]
    return pd.concat(out) if out else pd.DataFrame(columns=columns)


def seasonal_backtest(series: DataFrame) -> DataFrame:
    """``backtest`` of every meter; a series has one row per 2 hours, so one task holds it easily."""
    ship_package(series.sparkSession)
    return series.select("meter_id", "bucket", "value").groupBy("meter_id").applyInPandas(
        backtest, "meter_id long, origin timestamp_ntz, step int, bucket timestamp_ntz, forecast double, "
                  "lower double, upper double, actual double")


def outlook(series: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Quantiles of what ``PATHS`` possible futures add up to, per origin and span; none if the series is too short.

    Each step of a path is the fitted formula on the path's own values plus an error. Errors come in days: runs
    of 12 successive residuals of the fit, so that a path keeps the errors' course over a day. The
    draws depend on the seed, the meter and the origin alone.
    """
    series = series.sort_values("bucket")
    v = series["value"].to_numpy(np.float64)
    start, day = len(v) - ORIGINS * HORIZON, min(LAGS)
    t = np.arange(max(LAGS), start + 1)
    out = []
    if len(t) >= HORIZON:
        x = np.column_stack([np.ones(len(t)), *[v[t - k] for k in LAGS]])
        weights = np.linalg.lstsq(x, v[t], rcond=None)[0]
        days = np.lib.stride_tricks.sliding_window_view(v[t] - x @ weights, day)
        meter = int(series["meter_id"].iloc[0])
        for number, origin in enumerate(range(start, len(v), HORIZON)):
            rng = np.random.default_rng([seed, abs(meter), int(meter < 0), number])
            past = max(LAGS)
            paths = np.concatenate([np.tile(v[origin + 1 - past:origin + 1], (PATHS, 1)), np.zeros((PATHS, HORIZON))], axis=1)
            for first in range(past, past + HORIZON, day):
                at = np.arange(first, first + day)
                errors = days[rng.integers(len(days), size=PATHS)]
                paths[:, at] = weights[0] + sum(w * paths[:, at - k] for w, k in zip(weights[1:], LAGS)) + errors
            for span, steps in SPANS.items():
                lower, median, upper = np.quantile(paths[:, past:past + steps].sum(1), [0.1, 0.5, 0.9])
                actual = v[origin + 1:origin + 1 + steps]
                out.append((meter, series["bucket"].iloc[origin], span, lower, median, upper,
                            actual.sum() if len(actual) == steps else None))
    return pd.DataFrame(out, columns=["meter_id", "origin", "span", "lower", "median", "upper", "actual"])


def seasonal_outlook(series: DataFrame, seed: int = 0) -> DataFrame:
    """``outlook`` of every meter."""
    ship_package(series.sparkSession)
    return series.select("meter_id", "bucket", "value").groupBy("meter_id").applyInPandas(
        lambda meter: outlook(meter, seed), "meter_id long, origin timestamp_ntz, span string, lower double, median double, "
                                            "upper double, actual double")
