"""Models fitted, saved and used per group, runs side by side, and image files."""

from __future__ import annotations

import struct
import zlib
from datetime import datetime, timedelta

import numpy as np

from sparkcast.models.per_group import LINE_MODEL, fit_from_sums, least_squares_line, line_sums


def png(pixels: np.ndarray) -> bytes:
    height, width, channels = pixels.shape
    lines = b"".join(b"\0" + line.tobytes() for line in pixels)
    header = struct.pack(">IIBBBBB", width, height, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + b"".join(struct.pack(">I", len(d)) + k + d + struct.pack(">I", zlib.crc32(k + d)) for k, d in (
        (b"IHDR", header), (b"IDAT", zlib.compress(lines)), (b"IEND", b"")))


def test_models_from_sums_are_made_for_many_groups_together(spark):
    df = spark.range(40).selectExpr("id % 20 AS g", "id AS x", "2 * id + 1 AS y")
    models = fit_from_sums(df, ["g"], line_sums("x", "y"), least_squares_line, LINE_MODEL)
    assert "FlatMapGroups" not in models._jdf.queryExecution().toString()  # one call of Python per group
    assert {(r["slope"], r["intercept"], r["error"]) for r in models.collect()} == {(2.0, 1.0, None)}
