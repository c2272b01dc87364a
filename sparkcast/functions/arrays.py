"""Array column helpers: softmax, argmax, top-k and elementwise arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def softmax_array(a: Column) -> Column:
    """Numerically stable softmax of a numeric array."""
    m = F.array_max(a)
    e = F.transform(a, lambda v: F.exp(v - m))
    s = F.aggregate(e, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(e, lambda v: v / s)


def argmax(a: Column) -> Column:
    """Zero-based index of the first largest entry."""
    return F.array_position(a, F.array_max(a)) - 1


def top_k_indices(a: Column, k: int) -> Column:
    """Indices of the ``k`` largest entries, largest first; ties go to the smaller index."""
    idx = F.transform(a, lambda v, i: F.struct((-v).alias("s"), i.alias("i")))
    return F.transform(F.slice(F.array_sort(idx), 1, k), lambda e: e["i"])


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def norm2(a: Column) -> Column:
    return F.sqrt(dot(a, a))


def scale(a: Column, s: Column) -> Column:
    return F.transform(a, lambda v: v * s)


def add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)
