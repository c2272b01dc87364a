"""Find documents that hold benchmark items, also when their passages were reordered.

Greedy string tiling: runs of words that a document shares with an item are marked longest
first and never overlap; an item has leaked if marked runs cover enough of it. Shared runs
start from seeds, windows of a few words found by a rolling (Karp-Rabin) hash. Items are
sent to the documents in blocks of bounded size, so no document is shuffled and a larger
benchmark only takes more passes.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcast.llm.words import table
from sparkcast.session import settle, ship_package

WORDS = re.compile(r"\w+")
BASE = 1_000_003
PAIRS = "doc_id long, item_id long, shared_words int, item_words int, coverage double"


def rolling_hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """Hash of each window of ``width`` ids."""
    n = len(ids) - width + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(width if n > 0 else 0):
        out = out * np.uint64(BASE) + ids[k:k + n].astype(np.uint64)
    return out


def tile(doc: np.ndarray, item: np.ndarray, width: int) -> int:
    """Words of ``item`` that greedy string tiling covers by runs of at least ``width`` words of ``doc``."""
    places: dict[bytes, list[int]] = {}
    for j in range(len(item) - width + 1):
        places.setdefault(item[j:j + width].tobytes(), []).append(j)
    hits = np.flatnonzero(np.isin(rolling_hashes(doc, width), rolling_hashes(item, width)))
    runs: dict[int, tuple[int, int]] = {}  # by diagonal: start in doc, end of the run so far
    found = []
    for i in hits.tolist():
        for j in places.get(doc[i:i + width].tobytes(), ()):
            start, end = runs.get(i - j, (i, -1))
            if end != i + width - 1:
                if end >= 0:
                    found.append((start - end, start, start - (i - j)))
                start = i
            runs[i - j] = (start, i + width)
    found += [(start - end, start, start - d) for d, (start, end) in runs.items()]
    heapq.heapify(found)
    in_doc, in_item, covered = set(), np.zeros(len(item), bool), 0
    while found and len(item) - covered >= width:
        size, i, j = heapq.heappop(found)
        free, parts = 0, []
        for k in range(-size + 1):
            if k < -size and i + k not in in_doc and not in_item[j + k]:
                free += 1
            else:
                if free >= width:
                    parts.append((-free, i + k - free, j + k - free))
                free = 0
        if parts and parts[0][0] == size:
            in_doc.update(range(i, i - size))
            in_item[j:j - size] = True
            covered -= size
        else:
            for part in parts:
                heapq.heappush(found, part)
    return covered


class Items:
    """A block of benchmark items, ready to be looked for."""

    def __init__(self, items: list[tuple[int, str]], width: int, least: float):
        self.width, self.least, self.words = width, least, {}
        self.items = []
        for item, text in items:
            words = WORDS.findall(text.lower())
            if len(words) >= width:
                self.items.append((item, np.array([self.words.setdefault(w, len(self.words) + 1) for w in words])))
        self.sizes = np.array([len(x) for _, x in self.items], np.int64)
        begins = np.concatenate([[0], np.cumsum(self.sizes)])
        self.owner = np.repeat(np.arange(len(self.items)), self.sizes)
        hashes = [rolling_hashes(x, width) for _, x in self.items]
        at = [b + np.arange(len(h)) for b, h in zip(begins, hashes)]
        hashes, at = np.concatenate([*hashes, np.zeros(0, np.uint64)]), np.concatenate([*at, np.zeros(0, np.int64)])
        order = np.argsort(hashes, kind="stable")
        self.at = at[order].astype(np.int64)
        self.seeds, self.first, self.count = np.unique(hashes[order], return_index=True, return_counts=True)

    def leaks(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Items that enough of is in the text: id, covered words, all words."""
        words = WORDS.findall(text.lower())
        if len(words) < self.width or not len(self.seeds):
            return
        ids = np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words))
        hashes = rolling_hashes(ids, self.width)
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        hashes = np.unique(hashes[unknown[self.width:] == unknown[:-self.width]])
        place = np.minimum(np.searchsorted(self.seeds, hashes), len(self.seeds) - 1)
        place = place[self.seeds[place] == hashes]
        if not len(place):
            return
        # words of each item in any shared window: tiles can't cover more
        at = np.concatenate([self.at[self.first[p]:self.first[p] + self.count[p]] for p in place])
        most = np.bincount(self.owner[np.unique(at[:, None] + np.arange(self.width))], minlength=len(self.items))
        for k in np.flatnonzero(most >= self.least * self.sizes).tolist():
            item, wanted = self.items[k]
            covered = tile(ids, wanted, self.width)
            if covered >= self.least * len(wanted):
                yield item, covered, len(wanted)


def item_blocks(benchmark: DataFrame, most_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of at most ``most_chars`` characters, or one longer item."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where(F.col("text").isNotNull()).toLocalIterator():
        if block and size + len(row["text"]) > most_chars:
            yield block
            block, size = [], 0
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
    yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.8,
               most_chars: int = 16_000_000) -> DataFrame:
    """``doc_id, item_id, shared_words, item_words, coverage`` for each document that holds an item.

    ``docs`` needs ``doc_id, text``; ``benchmark`` needs ``item_id, text``. Case and punctuation
    are ignored. Runs of at least ``width`` words must cover ``least`` of the item's words.
    Items shorter than ``width`` words can't be told from chance and match nothing; null and
    empty texts hold nothing; repeated rows are judged each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    result = None
    for block in item_blocks(benchmark, most_chars):
        sent = spark.sparkContext.broadcast(block)

        def run(batches, sent=sent):
            items = Items(sent.value, width, least)
            for b in batches:
                rows = [(doc, *leak) for doc, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist())
                        if text for leak in items.leaks(text)]
                if rows:
                    docs_, found, shared, of = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs_, pa.int64()), pa.array(found, pa.int64()), pa.array(shared, pa.int32()),
                         pa.array(of, pa.int32()), pa.array([s / n for s, n in zip(shared, of)], pa.float64())],
                        ["doc_id", "item_id", "shared_words", "item_words", "coverage"])

        found = settle(docs.select("doc_id", "text").mapInArrow(run, PAIRS), "leaks")
        sent.unpersist()
        result = found if result is None else result.unionByName(found)
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.8,
                  most_chars: int = 16_000_000) -> DataFrame:
    """``docs`` less the rows whose text holds a benchmark item, as ``find_leaks`` tells. Each row is judged by its
    own text, whatever its id."""
    spark = docs.sparkSession
    ship_package(spark)
    for block in item_blocks(benchmark, most_chars):
        sent = spark.sparkContext.broadcast(block)

        def run(batches, sent=sent):
            items = Items(sent.value, width, least)
            for b in batches:
                clean = [not t or next(items.leaks(t), None) is None for t in b.column("text").to_pylist()]
                yield b.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
