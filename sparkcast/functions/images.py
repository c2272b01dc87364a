"""Image tensor expressions over HWC pixel arrays (index arithmetic, no Python per row)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F, types as T

# Channel statistics used to normalise inputs: grey images, and RGB images for networks
# pretrained on natural photographs.
GREY_MEAN, GREY_STD = [0.13], [0.31]
RGB_MEAN, RGB_STD = [0.485, 0.456, 0.406], [0.229, 0.224, 0.225]


def chw_values(pixels: Column, h: Column, w: Column, c: Column, fn=None) -> Column:
    """Values in channel, row, column order from HWC pixels; ``fn(value, channel)`` maps each."""
    hw = h * w

    def at(i):
        ch = F.floor(i / hw).cast("int")
        src = (i - ch * hw) * c + ch
        v = F.get(pixels, src).cast("double")
        return fn(v, ch) if fn is not None else v / 255.0
    return F.transform(F.sequence(F.lit(0), hw * c - 1), at)


def to_tensor(pixels: Column, h: Column, w: Column, c: Column) -> Column:
    return chw_values(pixels, h, w, c)


def normalize(pixels: Column, h: Column, w: Column, c: Column) -> Column:
    """``(x/255 - mean) / std`` per channel, with the grey pair for one channel and the RGB
    triple for three."""
    grey = F.when(c == 1, F.lit(True)).otherwise(F.lit(False))
    means = F.when(grey, F.array(*[F.lit(x) for x in GREY_MEAN])).otherwise(F.array(*[F.lit(x) for x in RGB_MEAN]))
    stds = F.when(grey, F.array(*[F.lit(x) for x in GREY_STD])).otherwise(F.array(*[F.lit(x) for x in RGB_STD]))
    return chw_values(pixels, h, w, c, lambda v, ch: (v / 255.0 - F.get(means, ch)) / F.get(stds, ch))


def center_crop(pixels: Column, h: Column, w: Column, c: Column, size: int) -> Column:
    """Central ``size × size`` window in HWC order; top/left = floor((edge - size) / 2)."""
    top = F.floor((h - size) / 2).cast("int")
    left = F.floor((w - size) / 2).cast("int")
    row_len = c * size

    def at(i):
        r = F.floor(i / row_len).cast("int")
        rem = i - r * row_len
        col = F.floor(rem / c).cast("int")
        ch = rem - col * c
        return F.get(pixels, ((top + r) * w + left + col) * c + ch)
    return F.transform(F.sequence(F.lit(0), row_len * size - 1), at)


def resize_short_shape(h: int, w: int, size: int) -> tuple[int, int]:
    """Output shape when the shorter edge is scaled to ``size`` (aspect ratio kept)."""
    if h <= w:
        return size, max(1, int(round(w * size / h)))
    return max(1, int(round(h * size / w))), size


def bilinear_resize(img: np.ndarray, oh: int, ow: int) -> np.ndarray:
    """Bilinear resampling of an H × W × C array with half-pixel centres."""
    h, w, _ = img.shape
    ys = np.clip((np.arange(oh) + 0.5) * h / oh - 0.5, 0, h - 1)
    xs = np.clip((np.arange(ow) + 0.5) * w / ow - 0.5, 0, w - 1)
    y0 = np.floor(ys).astype(int)
    x0 = np.floor(xs).astype(int)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    wy = (ys - y0)[:, None, None]
    wx = (xs - x0)[None, :, None]
    a = img[y0][:, x0]
    b = img[y0][:, x1]
    cc = img[y1][:, x0]
    d = img[y1][:, x1]
    return (a * (1 - wy) * (1 - wx) + b * (1 - wy) * wx + cc * wy * (1 - wx) + d * wy * wx)


RESIZED = T.StructType([T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
                        T.StructField("pixels", T.ArrayType(T.IntegerType()))])


def resize_short_udf(size: int):
    """Pandas UDF ``(pixels, height, width, channels) -> struct<height, width, pixels>``."""
    @F.pandas_udf(RESIZED)
    def resize(pixels: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.DataFrame:
        out_h, out_w, out_p = [], [], []
        for px, hh, ww, cc in zip(pixels, h, w, c):
            img = np.asarray(px, dtype=np.float64).reshape(int(hh), int(ww), int(cc))
            oh, ow = resize_short_shape(int(hh), int(ww), size)
            r = np.clip(np.rint(bilinear_resize(img, oh, ow)), 0, 255).astype(np.int32)
            out_h.append(oh)
            out_w.append(ow)
            out_p.append(r.reshape(-1))
        return pd.DataFrame({"height": out_h, "width": out_w, "pixels": out_p})
    return resize
