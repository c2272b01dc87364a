"""Bring-your-own models fitted per group with ``applyInPandas``.

A user's ``train_fn(pdf, params) -> dict`` sees one group's rows as a pandas frame and
returns the model's fields. An exception is caught and recorded in ``error`` for that group
instead of failing the job. Each group is one task's memory, so use this for per-series
models whose series are bounded (a meter's history, a venue's trading day).
"""

from __future__ import annotations

import traceback

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sparkcast.session import ship_package


class FitError(Exception):
    """Raised by a train function to record a reason without a traceback."""


def fit_per_group(df: DataFrame, keys: list[str], train_fn, model_schema: T.StructType,
                  params: dict | None = None) -> DataFrame:
    """One row per group: keys, the model fields, and ``error`` (NULL on success)."""
    ship_package(df.sparkSession)
    params = dict(params or {})
    out_schema = _fitted_schema(df, keys, model_schema)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        row = {k: pdf[k].iloc[0] for k in keys} | _fields_or_error(lambda: train_fn(pdf, params), model_schema.names)
        return pd.DataFrame([row], columns=out_schema.names)

    return df.groupBy(*keys).applyInPandas(run, out_schema)


def _fitted_schema(df: DataFrame, keys: list[str], model_schema: T.StructType) -> T.StructType:
    return T.StructType([df.schema[k] for k in keys] + list(model_schema.fields) + [T.StructField("error", T.StringType())])


def _fields_or_error(fit, names: list[str]) -> dict:
    """A model's fields, or the reason why ``fit`` failed."""
    try:
        fields = fit()
        return {n: fields.get(n) for n in names} | {"error": fields.get("error")}
    except FitError as e:
        error = str(e)
    except Exception as e:  # a user model's failure is data, not a job failure
        error = f"{type(e).__name__}: {e}\n{traceback.format_exc(limit=3)}"
    return dict.fromkeys(names) | {"error": error}


def predict_per_group(models: DataFrame, df: DataFrame, keys: list[str], predict_fn,
                      out_schema: T.StructType) -> DataFrame:
    """Score each group's rows with its own model row (``cogroup`` on the keys)."""
    ship_package(df.sparkSession)

    def run(model_pdf: pd.DataFrame, rows_pdf: pd.DataFrame) -> pd.DataFrame:
        if rows_pdf.empty:
            return pd.DataFrame(columns=[f.name for f in out_schema.fields])
        model = model_pdf.iloc[0].to_dict() if not model_pdf.empty else None
        return predict_fn(model, rows_pdf)

    return models.groupBy(*keys).cogroup(df.groupBy(*keys)).applyInPandas(run, out_schema)


def training_mean(pdf: pd.DataFrame, params: dict) -> dict:
    """A training-mean forecaster: the mean of the rows flagged as training."""
    train = pdf[pdf[params.get("train_col", "is_train")].astype(bool)]
    if train.empty:
        return {"n_train": 0, "mean": None, "error": "no training rows"}
    return {"n_train": int(len(train)), "mean": float(train[params.get("value_col", "value")].mean())}


MEAN_MODEL = T.StructType([T.StructField("n_train", T.LongType()), T.StructField("mean", T.DoubleType())])


def fit_from_sums(df: DataFrame, keys: list[str], sums: dict[str, Column], finish, model_schema: T.StructType) -> DataFrame:
    """Models that need only sums over a group's rows: keys, the model fields, and ``error`` (NULL on success).

    Spark sums up each group in all tasks, so a group may be of any size. ``finish(row) -> dict``
    makes a model of a group's ``sums``; a failure is recorded for its group as in ``fit_per_group``.
    The sums of many groups go to Python together.
    """
    ship_package(df.sparkSession)
    schema = _fitted_schema(df, keys, model_schema)

    def run(batches):
        for b in batches:
            rows = b.to_pylist()
            models = [{k: row[k] for k in keys} | _fields_or_error(lambda: finish(row), model_schema.names) for row in rows]
            yield pa.RecordBatch.from_pylist(models, to_arrow_schema(schema))

    return df.groupBy(*keys).agg(*[c.alias(name) for name, c in sums.items()]).mapInArrow(run, schema)


def predict_with_models(models: DataFrame, df: DataFrame, keys: list[str], predict: Column, missing: str = "no model") -> DataFrame:
    """``df`` with ``predicted`` and ``reason``: each row by its group's row of ``models``.

    ``predict`` may use the columns of both. Without a prediction, ``reason`` is the model's
    ``error``, or ``missing`` for a group that has no model. Rows of a group stay spread over tasks.
    """
    m = models.withColumn("_fitted", F.lit(True))
    same = [df[k].eqNullSafe(m[k]) for k in keys]
    fields = [m[c] for c in m.columns if c not in keys]
    found = df.join(m, same, "left").select(*[df[c] for c in df.columns], *fields)
    reason = F.when(F.col("_fitted").isNull(), missing).otherwise(F.col("error"))
    return found.withColumn("reason", reason).withColumn("predicted", F.when(F.col("reason").isNull(), predict)) \
        .select(*df.columns, "predicted", "reason")


LINE_MODEL = T.StructType([T.StructField("intercept", T.DoubleType()), T.StructField("slope", T.DoubleType())])


def line_sums(x: str, y: str) -> dict[str, Column]:
    """Exact sums of whole numbers for ``least_squares_line``."""
    a, b = F.col(x).cast("decimal(18,0)"), F.col(y).cast("decimal(18,0)")
    return {"n": F.count(F.lit(1)), "x": F.sum(a), "y": F.sum(b), "xx": F.sum(a * a), "xy": F.sum(a * b)}


def least_squares_line(s: dict) -> dict:
    """A line through a group's points; it needs two different ``x``."""
    n, x, y, xx, xy = (int(s[k]) for k in ("n", "x", "y", "xx", "xy"))
    if n * xx == x * x:
        raise FitError("not fitted")
    slope = (n * xy - x * y) / (n * xx - x * x)
    return {"slope": slope, "intercept": (y - slope * x) / n}
