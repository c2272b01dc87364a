"""Sample paths from a fitted one-lag autoregression on differences with Gaussian noise.

Paths are generated in SQL: each (series, sample) row folds over the horizon with
``aggregate``, drawing a standard normal per step from hashed uniforms (Box–Muller), and
feeds each drawn value into the next step. The draws depend only on the series key,
sample id, step and seed, so results do not depend on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F


def _uniform(*parts: Column) -> Column:
    """Uniform in (0, 1) from a 64-bit hash of the parts."""
    h = F.xxhash64(*parts)
    return (F.pmod(h, F.lit(2**52)).cast("double") + 0.5) / float(2**52)


def ar1_sample_paths(params: DataFrame, keys: list[str], horizon: int, num_samples: int,
                     seed: int = 0) -> DataFrame:
    """``params`` has keys, slope, intercept, sigma, last_value, last_diff, last_ts and
    ``freq_hours``. Output: keys, sample_id, step, ts, value."""
    s = params.select("*", F.explode(F.sequence(F.lit(0), F.lit(num_samples - 1))).alias("sample_id"))
    key_cols = [F.col(k) for k in keys]

    def normal(step: Column) -> Column:
        u1 = _uniform(*key_cols, F.col("sample_id"), step, F.lit(seed), F.lit(1))
        u2 = _uniform(*key_cols, F.col("sample_id"), step, F.lit(seed), F.lit(2))
        return F.sqrt(-2.0 * F.log(u1)) * F.cos(2 * math.pi * u2)

    init = F.struct(F.col("last_value").alias("v"), F.col("last_diff").alias("d"),
                    F.array().cast("array<double>").alias("path"))

    def step_fn(acc, h):
        d = F.col("intercept") + F.col("slope") * acc["d"] + F.col("sigma") * normal(h)
        v = acc["v"] + d
        return F.struct(v.alias("v"), d.alias("d"), F.concat(acc["path"], F.array(v)).alias("path"))

    folded = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step_fn)
    s = s.select(*keys, "last_ts", "freq_hours", F.col("sample_id").cast("int").alias("sample_id"),
                 folded["path"].alias("path"))
    e = s.select(*keys, "last_ts", "freq_hours", "sample_id", F.posexplode("path").alias("i", "value"))
    step = (F.col("i") + 1).cast("int")
    return e.select(*keys, "sample_id", step.alias("step"),
                    F.timestamp_add("HOUR", step * F.col("freq_hours"), F.col("last_ts")).alias("ts"), "value")
