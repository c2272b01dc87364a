"""Exact copies of texts, found by an extendible-hash index in the shared folder.

Texts are hashed to 64-bit keys. The index's directory is indexed by the first bits of a key;
it doubles until no bucket holds too much text, and only overfull buckets are split. Each
bucket, a range of keys, belongs to one task. It chains different texts with the same key and
tells them apart by their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcast.llm.words import table
from sparkcast.session import settle, ship_package

KEYS = "doc_id long, key long, digest binary, size long"
ENTRIES = "bucket int, key long, text binary, n long, last long"
INDEX = "bucket int, key long, chained int, digest binary, group_size long, keep_id long"


@dataclass(frozen=True)
class IndexSettings:
    """``bucket_bytes``: text in a bucket before it is split. ``most_bits``: the directory doubles so often
    at most, since the driver holds it; beyond that buckets grow, which costs time but no memory.
    ``held_bytes``: text that a task holds to recognise copies before they leave it.
    ``key_bits``: bits of a key that may differ; fewer make collisions likely, for tests."""

    bucket_bytes: int = 32 << 20
    most_bits: int = 16
    held_bytes: int = 32 << 20
    key_bits: int = 64


def key_of(text: bytes, st: IndexSettings) -> int:
    """Key of a text; its first bits choose the bucket."""
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(text) >> (64 - st.key_bits) << (64 - st.key_bits)


def signed(keys: list[int]) -> pa.Array:
    return pa.array(np.array(keys, np.uint64).view(np.int64))


def text_keys(docs: DataFrame, st: IndexSettings) -> DataFrame:
    """``doc_id, key, digest, size`` of every row's text in lower case (A-Z only)."""
    def run(batches):
        for b in batches:
            texts = [(t or b"").lower() for t in b.column("text").to_pylist()]  # on bytes, it touches ASCII only
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), signed([key_of(t, st) for t in texts]),
                 pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()), pa.array(map(len, texts), pa.int64())],
                ["doc_id", "key", "digest", "size"])

    return docs.mapInArrow(run, KEYS)


def split_buckets(sizes: np.ndarray, most: int) -> np.ndarray:
    """The directory: for each prefix of the finest depth, the number of its bucket, in the order of keys.

    ``sizes`` has the bytes below each such prefix. Starts with one bucket and doubles while one is overfull.
    """
    finest = int(log2(len(sizes)))
    begins, depth = {0: 0}, 0  # first prefix of each bucket, and the bits that its keys share
    while depth < finest:
        span = len(sizes) >> depth
        overfull = [p for p, d in begins.items() if d == depth and sizes[p:p + span].sum() > most]
        if not overfull:
            break
        depth += 1
        for p in overfull:
            begins[p] = begins[p + span // 2] = depth
    starts = np.zeros(len(sizes), np.int32)
    starts[[p for p in begins if p]] = 1
    return np.cumsum(starts, dtype=np.int32)


def grow_directory(keys: DataFrame, st: IndexSettings) -> np.ndarray:
    """Directory for the texts of ``keys`` (``key, size``); copies count once."""
    texts = settle(keys.groupBy("key").agg(F.max("size").alias("size")), "text-sizes")
    total = texts.agg(F.sum("size")).first()[0] or 0
    bits = min(st.most_bits, 3 + max(0, ceil(log2(max(total, 1) / st.bucket_bytes))))
    sizes = np.zeros(1 << bits, np.int64)
    prefix = F.shiftrightunsigned("key", 64 - bits).alias("prefix")
    for r in texts.groupBy(prefix).agg(F.sum("size").alias("size")).collect():
        sizes[r["prefix"]] = r["size"]
    return split_buckets(sizes, st.bucket_bytes)


def distinct_texts(docs: DataFrame, directory: np.ndarray, st: IndexSettings) -> DataFrame:
    """Entries for the index: each task's different texts, with their number and largest id.

    A text that is repeated everywhere leaves a task once for each ``held_bytes`` of other texts.
    """
    shift = 64 - int(log2(len(directory)))

    def entries(held: dict[bytes, list]) -> pa.RecordBatch:
        keys = [key_of(t, st) for t in held]
        buckets = directory[(np.array(keys, np.uint64) >> np.uint64(shift)).astype(np.int64)]
        n, last = zip(*held.values())
        return pa.RecordBatch.from_arrays(
            [pa.array(buckets, pa.int32()), signed(keys), pa.array(list(held), pa.binary()), pa.array(n, pa.int64()),
             pa.array(last, pa.int64())], ["bucket", "key", "text", "n", "last"])

    def run(batches):
        held, size = {}, 0
        for b in batches:
            for doc, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()):
                text = (text or b"").lower()
                if text in held:
                    add(held[text], 1, doc)
                else:
                    held[text] = [1, doc]
                    size += len(text) + 100
                if size > st.held_bytes:
                    yield entries(held)
                    held, size = {}, 0
        if held:
            yield entries(held)

    return docs.mapInArrow(run, ENTRIES)


def add(entry: list, n: int, last: int | None) -> None:
    """Count ``n`` more copies in an entry of their number and largest id."""
    entry[0] += n
    if last is not None and (entry[1] is None or last > entry[1]):
        entry[1] = last


def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows of entries sorted by key. Texts with the same key are held and compared byte by byte."""
    now, texts, rows = None, {}, []

    def closed() -> list[tuple]:
        return [(*now, i, hashlib.sha256(t).digest(), *entry) for i, (t, entry) in enumerate(texts.items())]

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64()))],
            [c.split()[0] for c in INDEX.split(", ")])

    for b in batches:
        for bucket, key, text, n, last in zip(*(b.column(c).to_pylist() for c in ("bucket", "key", "text", "n", "last"))):
            if (bucket, key) != now:
                rows += closed() if now else []
                now, texts = (bucket, key), {}
            if text in texts:
                add(texts[text], n, last)
            else:
                texts[text] = [n, last]
            if len(rows) >= 10_000:
                yield batch()
                rows = []
    rows += closed() if now else []
    if rows:
        yield batch()


def build_index(docs: DataFrame, keys: DataFrame, st: IndexSettings) -> DataFrame:
    """The written index: a row for each different text, ``bucket, key, chained`` (its place among texts
    with the same key), ``digest, group_size, keep_id``. A file holds one bucket in the order of keys."""
    directory = grow_directory(keys, st)
    entries = distinct_texts(docs, directory, st).repartitionById(int(directory[-1]) + 1, "bucket")
    return settle(entries.sortWithinPartitions("bucket", "key").mapInArrow(chain, INDEX), "text-index")


def find_copies(docs: DataFrame, settings: IndexSettings | None = None) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs`` (``doc_id, text``).

    Texts are equal if they are identical after A-Z were lower-cased; null counts as empty. Of
    equal texts, the row with the largest ``doc_id`` stays. Rows that repeat an id and its text
    stay or go together and count each. A null id is smaller than any other; in a group without
    ids, all rows stay. An empty table gives an empty result.
    """
    st = settings or IndexSettings()
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    keys = settle(text_keys(docs, st), "text-keys")
    found = keys.join(build_index(docs, keys, st).drop("bucket", "chained"), ["key", "digest"])
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and whether it stays."""
    return find_copies(table(spark, folder, "documents"))
