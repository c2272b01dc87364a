"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import math
import os
import tempfile

import pandas as pd
import pytest

from sparkcast.session import build_session

TABLES = ["meter_readings", "trade_bins", "load_panel", "series_lines", "endpoint_calls", "images",
          "class_names", "tabular_rows", "training_runs", "trainer_log"]


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="sparkcast-test-ckpt-")
    s = build_session("local[*]", 8, "sparkcast-tests", {"spark.checkpoint.dir": ckpt})
    yield s
    s.stop()


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-6):
    cols = spark_df.columns
    got = spark_df.toPandas()
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, rb)
            else:
                assert x == y, (ra, rb)
