"""Near-duplicates by SimHash fingerprints that differ in few bits.

The search follows the generalised pigeonhole principle. The 64 bits are grouped into parts
``i`` with thresholds ``t_i`` that sum to ``distance - parts + 1``; two fingerprints within the
distance then differ by at most ``t_i`` bits in at least one part. Parts with threshold -1 are
never searched. Bits that tend to agree go into the same part, and the thresholds are chosen
by dynamic programming on the number of candidate pairs and search keys that they cost.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcast.llm.components import connected_components, spanning_links
from sparkcast.llm.words import table
from sparkcast.session import settle, ship_package

BITS = 64
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int, seed: int) -> int:
    """The SimHash of a text: a bit is set if over half of the shingles' hashes set it."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    if len(words) <= shingle_words:
        hashes = [xxh64_intdigest(b" ".join(words), seed)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = list(map(xxh64_intdigest, shingles, repeat(seed)))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), BLOCK):
        part = np.array(hashes[i:i + BLOCK], dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a long) for every row; null and empty texts give 0."""
    ship_package(docs.sparkSession)

    def run(batches):
        for b in batches:
            prints = np.array([fingerprint(t, shingle_words, seed) for t in b.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long")


@dataclass(frozen=True)
class Part:
    """Bits that are searched together, and how many of them may differ."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return sum(1 << b for b in self.bits)


def signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def bit_agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each two bits the count in which both are set."""

    def run(batches):
        both = np.zeros((BITS, BITS), np.int64)
        n = 0
        for b in batches:
            x = np.unpackbits(b["fingerprint"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").astype(np.float32)
            both += (x.T @ x).astype(np.int64)
            n += len(b)
        yield pd.DataFrame({"cell": np.arange(-1, BITS * BITS), "n": np.concatenate([[n], both.ravel()])})

    rows = prints.select("fingerprint").mapInPandas(run, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = {r["cell"]: r["n"] for r in rows.collect()}
    return found.get(-1, 0), np.array([found.get(i, 0) for i in range(BITS * BITS)], float).reshape(BITS, BITS)


def plan_parts(n: int, both: np.ndarray, distance: int, candidate_cost: float = 0.05) -> list[Part]:
    """Choose parts and thresholds for ``n`` fingerprints.

    A search key costs 1 and a candidate pair ``candidate_cost``. Candidates are estimated
    from how often two fingerprints agree in each bit.
    """
    p = np.diag(both) / max(n, 1)
    cov = both / max(n, 1) - np.outer(p, p)
    spread = np.sqrt(np.maximum(np.diag(cov), 1e-9))
    corr = np.abs(cov / np.outer(spread, spread))
    differ = np.clip(2 * p * (1 - p), 1e-6, 0.5)
    best: tuple[float, list[Part]] = (float("inf"), [])
    for m in range(1, distance + 2):
        left, groups = set(range(BITS)), []
        for i in range(m):  # start with the bit that is most tied to others, then add its closest
            size = len(left) // (m - i)
            pool = sorted(left)
            group = [max(pool, key=lambda b: (corr[b, pool].sum(), -b))]
            while len(group) < size:
                pool = sorted(left - set(group))
                group.append(max(pool, key=lambda b: (corr[b, group].sum(), -b)))
            left -= set(group)
            groups.append(tuple(sorted(group)))
        total = distance - m + 1
        costs = []
        for g in groups:
            at = np.zeros(distance + 1)  # chance that two fingerprints differ in k bits of the part
            at[0] = 1.0
            for b in g:
                at[1:] = at[1:] * (1 - differ[b]) + at[:-1] * differ[b]
                at[0] *= 1 - differ[b]
            keys = np.cumsum([comb(len(g), k) for k in range(distance + 1)])
            costs.append([0.0] + [n * (1.0 + keys[t]) + candidate_cost * n * n / 2 * at[:t + 1].sum()
                                  for t in range(distance + 1)])
        # by dynamic programming: cheapest thresholds from -1 up whose sum is the total
        table_: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for c in costs:
            nxt: dict[int, tuple[float, tuple[int, ...]]] = {}
            for s, (cost, ts) in table_.items():
                for t in range(-1, distance + 1):
                    new = (cost + c[t + 1], ts + (t,))
                    if s + t not in nxt or new < nxt[s + t]:
                        nxt[s + t] = new
            table_ = nxt
        cost, ts = table_[total]
        if cost < best[0]:
            best = (cost, [Part(g, t) for g, t in zip(groups, ts) if t >= 0])
    return best[1]


def changed_keys(part: int, key: Column, changes: list[int]) -> Column:
    """An array with the part's key after each of the changes."""
    return F.transform(F.lit(np.array(changes, np.int64)),
                       lambda c: F.struct(F.lit(part).alias("part"), key.bitwiseXOR(c).alias("key")))


def close_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a < b`` that tie together all fingerprints that differ in at most ``distance`` bits.

    Pairs that other links already tie together are left out where they are found, so a large
    group of near-copies gives about as many links as fingerprints. ``prints`` has one row per fingerprint. One side of the search is keyed by each part's
    bits, the other by those bits with up to the part's threshold of them changed.
    """
    n, both = bit_agreement(prints)
    if n < 2:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    keyed, probes = [], []
    for i, part in enumerate(plan_parts(n, both, distance)):
        key = F.col("fingerprint").bitwiseAND(F.lit(signed(part.mask)))
        changes = [signed(sum(1 << b for b in c)) for k in range(part.threshold + 1) for c in combinations(part.bits, k)]
        keyed.append(F.struct(F.lit(i).alias("part"), key.alias("key")))
        probes.append(changed_keys(i, key, changes))
    left = prints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*keyed)).alias("at"))
    right = prints.select(F.col("fingerprint").alias("b"), F.explode(F.concat(*probes)).alias("at"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = (left.select("a", "at.*").join(right.select("b", "at.*"), ["part", "key"])
             .where((F.col("a") != F.col("b")) & near)
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    # Which links a task keeps depends on the order of its rows, so a repeated task may choose others.
    # Written first, each task's links come from one attempt.
    return settle(spanning_links(pairs), "close-links").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id that can be reached over links between fingerprints
    that differ in at most ``distance`` bits; equal fingerprints always link, those of empty
    texts (0) too. A group of copies is one fingerprint in the search, however large it is.
    A null id is smaller than none: it gets its group's smallest id, or null in a group without ids.
    """
    prints = settle(fingerprints(docs, shingle_words, seed), "fingerprints")
    groups = settle(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-groups")
    found = connected_components(close_links(groups, distance))
    members = groups.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = members.groupBy("component").agg(F.min("first").alias("component_id"))
    members = members.join(firsts, "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` without near-duplicates: of each group the row that comes first in the table stays, whatever the ids."""
    rows = settle(docs.select(F.monotonically_increasing_id().alias("at"), F.struct(*[docs[c] for c in docs.columns]).alias("row")), "rows")
    found = near_duplicates(rows.select(F.col("at").alias("doc_id"), "row.text"), shingle_words, distance)
    extra = found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("at"))
    return rows.join(extra, "at", "left_anti").select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: 4-word shingles, fingerprints at most 4 bits apart."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
