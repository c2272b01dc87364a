"""Jobs that begin with raw text files. All files and rows are made up here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from sparkcast.operators.blocks import join_by_block
from sparkcast.plans import meter, panel, tabular
from sparkcast.sources.meter import read_meter_files
from sparkcast.sources.panel import read_panel_files
from sparkcast.sources.text import numbered_lines

QUOTED = '"low, wet"'


def put(folder, name, lines):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(f"{x}\n" for x in lines), encoding="utf-8")


def test_line_numbers_hold_across_parts_and_splits(spark, tmp_path):
    wanted = {}
    for file, sizes in {"a": [300, 1, 200], "b": [7]}.items():
        lines = [f"{file} {i} {'x' * (i % 40)}" for i in range(sum(sizes))]
        wanted |= {(file, i): line for i, line in enumerate(lines, 1)}
        for part, size in enumerate(sizes):
            put(tmp_path / f"name={file}", f"part-{part:05}.txt", lines[:size])
            lines = lines[size:]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        got = numbered_lines(spark, str(tmp_path), "name").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {(r["name"], r["line_no"]): r["line"] for r in got} == wanted and len(got) == len(wanted)


def test_small_tables_join_without_a_hot_key(spark):
    rows = spark.createDataFrame([(1, i) for i in range(50)] + [(2, None), (3, 0)], "k int, step long")
    small = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    got = join_by_block(rows, small, ["k"], "step", 10).groupBy("k", "v").count().collect()
    assert {tuple(r) for r in got} == {(1, "a", 50), (2, "b", 1)}


def test_panel_forecasts_equal_least_squares(spark, tmp_path):
    rng = np.random.default_rng(3)
    data = {1: rng.integers(1, 99, (130, 3)).astype(float), 2: rng.integers(1, 99, (90, 3)).astype(float)}
    data[1][:, 2] = 0  # a series without a maximum has no forecast
    broken = 120
    for file, values in data.items():
        lines = [",".join(map(str, v)) for v in values]
        if file == 1:
            lines[broken] = "1,2"
        put(tmp_path / f"file_id={file}", "lines.txt", lines)
    data[1][broken] = np.nan
    x, y = [], []
    scaled = {f: v / np.where(np.nanmax(v, 0) > 0, np.nanmax(v, 0), np.nan) for f, v in data.items()}
    for v in scaled.values():
        for s in range(3):
            for t in range(24, len(v) * 4 // 5):
                row = [1.0, *v[t - 24:t, s][::-1]]
                if not np.isnan([*row, v[t, s]]).any():
                    x.append(row)
                    y.append(v[t, s])
    w = np.linalg.lstsq(np.array(x), np.array(y), rcond=None)[0]
    wanted = {(f, s, t): (data[f][t, s], (w[0] + w[1:] @ v[t - 24:t, s][::-1]) * np.nanmax(data[f][:, s]))
              for f, v in scaled.items() for s in range(3) for t in range(len(v) * 4 // 5, len(v)) if (f, t) != (1, broken)}
    got = panel.forecast_panel(read_panel_files(spark, str(tmp_path))).collect()
    assert len(got) == len(wanted)
    for r in got:
        actual, forecast = wanted[r["file_id"], r["series"], r["step"]]
        assert r["actual"] == actual
        assert (r["forecast"] is None) == math.isnan(forecast)
        assert r["forecast"] is None or math.isclose(r["forecast"], forecast, rel_tol=1e-6)


def test_weekly_backtest_equals_plain_recursion(spark, tmp_path):
    n, first = 1000, dt.datetime(2026, 1, 1)
    v = np.random.default_rng(5).random(n) * 9 + np.arange(n) % 12
    v[900] = 0
    at = [first + dt.timedelta(hours=2 * i) for i in range(n)]
    archive = spark.createDataFrame([(1, at[i], float(v[i])) for i in range(990)] + [(2, at[0], 1.0)],
                                    "meter_id long, bucket timestamp_ntz, active double").where(f"bucket != timestamp_ntz'{at[900]}'")
    v[985] = 4.0  # readings count before the archive
    rest = ["?"] * 6
    put(tmp_path, "readings.txt", ["meter_id;date;time;" + ";".join(meter.MEASURES)] + [
        ";".join(["1", f"{at[i].day}/{at[i].month}/{at[i].year}", f"{at[i]:%H}:07:00", repr(float(v[i])), *rest]) for i in [985, *range(990, n)]])
    got = meter.weekly_backtest(read_meter_files(spark, str(tmp_path)), archive).collect()
    t = range(360, n - 504 + 1)
    x, y = np.array([[1, v[i - 12], v[i - 84], v[i - 360]] for i in t]), v[360:n - 503]
    w = np.linalg.lstsq(x, y, rcond=None)[0]
    low, high = np.quantile(y - x @ w, [0.1, 0.9])
    rows = {(r["origin"], r["step"]): r for r in got}
    assert len(rows) == len(got) == 6 * 84
    for k in range(6):
        origin = n - 504 + 84 * k
        path = list(v[:origin + 1])
        for step in range(1, 85):
            path.append(w @ [1, path[-12], path[-84], path[-360]])
            r = rows[at[origin], step]
            assert r["bucket"] == first + dt.timedelta(hours=2 * (origin + step))
            assert np.allclose([r["forecast"], r["lower"], r["upper"]], [path[-1], path[-1] + low, path[-1] + high])
            assert r["actual"] == (v[origin + step] if origin + step < n else None)


def test_tree_predicts_rows_it_has_not_seen(spark, tmp_path):
    lines = [f"{QUOTED if i % 3 else 'high'},{i % 3 * 5 + i % 2},1,2,{i % 7}" for i in range(150)]
    lines[42] = ",1,1,1,1"
    put(tmp_path / "file_name=train%2Fa.csv", "lines.txt", lines)
    got = tabular.tree_holdout(tabular.read_labelled_files(spark, str(tmp_path))).collect()
    assert {r["line_no"] for r in got} == {i + 1 for i in range(149) if i % 50 >= 40} - {43}
    assert all(r["file_name"] == "train/a.csv" and r["label"] == r["prediction"] for r in got)
    with pytest.raises(ValueError):
        tabular.tree_holdout(spark.createDataFrame([], "file_name string, line_no long, label string, f1 double"))
