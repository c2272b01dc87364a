"""Operators on documents against plain Python versions, over small rows that include odd ones."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkcast.llm import decontaminate, mixing, ranking, rules, simhash
from sparkcast.llm.components import connected_components
from sparkcast.llm.words import table

DOCS = "doc_id long, text string, lang string, source string, size long, key string"


def filler(seed: int, n: int, vocabulary: int = 400) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in rng.integers(0, vocabulary, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up for these tests; the columns size and key clash with names used inside."""
    texts = {1: None, 2: "", 3: "one", 4: "a b\xa0c\x0bd", 5: "same line\nsame line\n\n \nother", 6: filler(6, 30_000),
             7: "x y z u v " * 40, 8: "$%& ### <b>|"}
    texts |= {i: filler(i, 20 + i) for i in range(10, 60)}
    texts |= {i: filler(7, 300) + (f" w{i}" if i > 63 else "") for i in range(60, 70)}
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 5}", i, "k") for i, t in texts.items()]
    return spark.createDataFrame([*rows, (None, "no id here", None, "s1", 1, None), (3, "one", None, "s3", 1, "k")], DOCS)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shared_targets(sizes: dict, weights: dict, most: float) -> dict:
    """Share by weight, bound, and share the excess again until none is above its bound."""
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        total = sum(weights[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else left * weights[s] / total for s in sizes}
        above = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def test_mix_targets_and_blocks(spark, docs):
    sized = docs.withColumn("size", mixing.word_count(docs["text"]))
    st = mixing.MixSettings(block_words=16, shard_blocks=100)
    plan = mixing.plan_mix(sized, mixing.cycled_weights(sized), st).toPandas()
    sizes = Counter()
    for r in docs.collect():
        sizes[r["source"]] += len(words(r["text"]))
    order = sorted(sizes, key=lambda s: (s is None, s))
    want = shared_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(order)}, 3)
    plan["source"] = [r["source"] for r in plan["row"]]
    for source, rows in plan.groupby("source", dropna=False):
        source = source if isinstance(source, str) else None
        assert math.isclose(rows["target"].iloc[0], want[source], rel_tol=1e-9)
        assert abs(rows["taken"].sum() - want[source]) <= 16 * 2
    assert all(t <= 3 * r["size"] for t, r in zip(plan["taken"], plan["row"]))
    drawn = mixing.draw_documents(mixing.plan_mix(sized, mixing.cycled_weights(sized), st)).toPandas()
    assert list(drawn.columns) == sized.columns
    texts = {r["text"] for r in docs.collect()}
    assert set(drawn["text"]) <= texts  # whole ones only
    for source, rows in plan.groupby("source", dropna=False):
        mine = drawn[drawn["source"].isna() if not isinstance(source, str) else drawn["source"] == source]
        assert abs(sum(len(words(t)) for t in mine["text"]) - rows["taken"].sum()) <= max(r["size"] for r in rows["row"]) / 2


def test_blocks_go_to_highest_quotients(spark):
    targets = {"=a": 531.0, "=b": 240.0, "=c": 96.0, "=d": 13.0, "=e": 3.0}
    df = spark.createDataFrame([(k, v) for k, v in targets.items()], "key string, target double")
    got = mixing.deal_blocks(df, mixing.MixSettings(block_words=4, shard_blocks=50)).toPandas()
    held = Counter()
    for shard in range(got["shard"].max() + 1):
        dealt = Counter()
        for _ in range(min(50, math.ceil(sum(targets.values()) / 4) - 50 * shard)):
            best = max(targets, key=lambda k: (targets[k] / (2 * held[k] + 1), [-ord(c) for c in k]))
            held[best] += 1
            dealt[best] += 1
        rows = got[got["shard"] == shard]
        assert {k: t - f for k, f, t in zip(rows["key"], rows["from_block"], rows["to_block"]) if t > f} == dict(dealt)


def test_counts_of_quality_rules(docs, spark):
    trusted = spark.createDataFrame([(i,) for i in range(10, 40)], "doc_id long")
    for r in rules.judge(docs, trusted).collect():
        text, w = r["row"]["text"] or "", words(r["row"]["text"])
        lines = [x for x in text.split("\n") if words(x)]
        seen, covered = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)), set()
        for i in range(len(w) - 4):
            if seen[tuple(w[i:i + 5])] > 1:
                covered |= set(range(i, i + 5))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(w) < 10 or 100 * len(covered) > 20 * len(w))
        assert not (r["kept"] and r["base_failed"])


def test_ratio_against_plain_counts(spark):
    rows = [(1, "good words here"), (2, "good words there"), (3, "bad noise"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    st = rules.RuleSettings(buckets=1 << 16)
    got = {r["row"]["doc_id"]: r["ratio"] for r in rules.judge(docs, docs.where("doc_id < 3").select("doc_id"), st).collect()}
    grams = {i: (w := words(t)) + list(zip(w, w[1:])) for i, t in rows}
    good, every = Counter(grams[1] + grams[2]), Counter(g for x in grams.values() for g in x)
    scale = math.log((sum(every.values()) + st.buckets) / (sum(good.values()) + st.buckets))
    for i, g in grams.items():
        want = sum(math.log((good[x] + 1) / (every[x] + 1)) + scale for x in g) / len(g) if g else 0
        assert math.isclose(got[i], want, abs_tol=1e-9)


def test_trusted_ids_that_are_not_sent_count_the_same(spark, docs, monkeypatch):
    trusted = docs.where("doc_id % 3 = 0").select("doc_id")

    def judged():
        return sorted((str(r["row"]), round(r["ratio"], 5), r["kept"]) for r in rules.judge(docs, trusted).collect())

    sent = judged()
    monkeypatch.setattr(rules, "MOST_SENT", 0)
    assert judged() == sent


def test_bad_documents_are_rejected_at_every_size(spark, data_root):
    shares = []
    for size in ("sf0.01", "sf0.1"):
        docs, labels = (table(spark, f"{data_root}/{size}", t) for t in ("documents", "labels"))
        judged = rules.judge(docs.select("doc_id", "text").repartition(8), rules.trusted_labels(labels))
        kept = judged.where("not base_failed").select("row.doc_id", F.col("kept").cast("int").alias("kept")).join(labels, "doc_id")
        shares.append({r["quality"]: r["kept"] for r in kept.groupBy("quality").agg(F.avg("kept").alias("kept")).collect()})
    assert all(s[0] < 0.1 and s[1] > 0.98 for s in shares)


def test_near_duplicates_against_all_pairs(docs):
    got = simhash.near_duplicates(docs).collect()
    prints = {r["fingerprint"] for r in got}
    near = {p: {q for q in prints if ((p ^ q) & (2 ** 64 - 1)).bit_count() <= 4} for p in prints}
    ids = {p: [r["doc_id"] for r in got if r["fingerprint"] == p and r["doc_id"] is not None] for p in prints}
    for r in got:
        reached, edge = set(), {r["fingerprint"]}
        while edge:
            reached |= edge
            edge = set().union(*(near[p] for p in edge)) - reached
        assert r["component_id"] == min((i for p in reached for i in ids[p]), default=None)
    assert {r["component_id"] for r in got if r["doc_id"] in range(60, 64)} == {60}
    assert {r["fingerprint"] for r in got if r["doc_id"] in (1, 2)} == {0}


def test_thinned_links_are_written_before_they_are_shuffled(spark):
    links = simhash.close_links(spark.createDataFrame([(1,), (3,), (7,), (1 << 40,)], "fingerprint long"))
    assert "MapInArrow" not in links._jdf.queryExecution().toString()
    assert {x for r in links.collect() for x in r} == {1, 3, 7, 1 << 40}


def test_parts_find_every_close_fingerprint():
    rng = np.random.default_rng(5)
    both = np.full((64, 64), 250.0) + 250 * np.eye(64)
    for n in (10, 10_000, 10_000_000, 10_000_000_000):
        parts = simhash.plan_parts(n, both * n / 1000, 4)
        for _ in range(300):
            flipped = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
            assert any((flipped & p.mask).bit_count() <= p.threshold for p in parts)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (1, None), (260, 259)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(200, 261)}, 7: 7, 5: 5}
    assert got == want


def test_leaks_are_found_also_when_reordered(spark):
    item = "The first part of this question is long, and the second part of it follows. Which one is it now?"
    rows = [(1, f"Before. {item} After."), (2, "which one is IT now the second part of it follows x y the first part of this question is long and"),
            (3, "the first part of this question is short"), (4, None), (5, ""), (6, filler(1, 5000) + " " + item), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(9, item), (10, "too short"), (11, None)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, bench).collect()}
    assert got == {(1, 9), (2, 9), (6, 9), (None, 9)}
    blocks = decontaminate.find_leaks(docs, bench.union(bench), most_chars=10)
    assert {(r["doc_id"], r["item_id"]) for r in blocks.collect()} == got
    assert [r["doc_id"] for r in decontaminate.without_leaks(docs, bench).orderBy("doc_id").collect()] == [3, 4, 5]


def test_tiling_against_search_for_the_longest_match():
    rng = np.random.default_rng(3)

    def tiled(doc, item, width):
        used, marked = set(), set()
        while True:
            best = (width - 1, 0, 0)
            for i in range(len(doc)):
                for j in range(len(item)):
                    n = 0
                    while (i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n]
                           and i + n not in used and j + n not in marked):
                        n += 1
                    best = max(best, (n, -i, -j))
            if best[0] < width:
                return len(marked)
            used |= set(range(-best[1], -best[1] + best[0]))
            marked |= set(range(-best[2], -best[2] + best[0]))

    for _ in range(60):
        doc, item = rng.integers(1, 4, 30), rng.integers(1, 4, 15)
        assert decontaminate.tile(doc, item, 3) == tiled(doc.tolist(), item.tolist(), 3)


def test_preferences_rank_held_out_documents(spark):
    rows = [(i, filler(i, 60) if i % 3 else " | ".join(filler(i, 40).split())) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 3 > 0) for i in range(200)] + [(201, None)], "doc_id long, good boolean")
    got = {r["doc_id"]: r["score"] for r in ranking.score_quality(docs, labels).collect()}
    assert len(got) == 302 and all(0 <= x <= 1 for x in got.values())
    held = [(got[i] >= 0.3) == (i % 3 > 0) for i in range(200, 300)]
    assert sum(held) >= 95
    same = ranking.score_quality(docs, labels.where("good")).collect()
    assert {r["score"] for r in same} == {0.5}


def test_preferences_count_every_pair(spark):
    """Weights from sums by score are those of all pairs, each counted once; every labelled document is one of them."""
    rng = np.random.default_rng(5)
    good = np.arange(400) % 4 > 0
    x = rng.normal(size=(400, 3)) + good[:, None] * [1.0, 0.5, 0.0]
    known = spark.createDataFrame([(bool(g), v.tolist()) for g, v in zip(good, x)], "good boolean, x array<double>").repartition(3)
    st = ranking.RankSettings()
    got = ranking.fit_preferences(known, np.zeros(3), np.ones(3), st)
    d = (x[good][:, None] - x[~good]).reshape(-1, 3)
    p = 1 / (1 + np.exp(-d @ got))
    assert np.abs(d.T @ (p - 1) / len(d) + st.ridge * got).max() < 1e-3  # the slope of the loss of all pairs
    assert {kind: a[:, 0].sum() for kind, a in ranking.sum_by_score(known, got, np.zeros(3), np.ones(3), st.width).items()} == {True: 300, False: 100}


def test_empty_tables(spark, docs):
    none, no_ids = docs.limit(0), spark.createDataFrame([], "doc_id long")
    assert rules.judge(none, no_ids).isEmpty()
    assert simhash.near_duplicates(none).isEmpty()
    assert mixing.plan_mix(none, mixing.cycled_weights(none)).isEmpty()
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_leaks(docs, bench).isEmpty()


def test_filters_judge_each_row_by_its_text(spark):
    """Rows without an id, repeated rows, and different texts under one id."""
    a, b = filler(3, 200), filler(4, 200)
    docs = spark.createDataFrame([(None, a), (None, a), (1, a), (1, b), (2, b), (2, b)], "doc_id long, text string").coalesce(1)
    assert sorted(r["text"] for r in simhash.keep_one_per_group(docs).collect()) == sorted([a, b])
    bench = spark.createDataFrame([(9, a)], "item_id long, text string")
    assert sorted(r["text"] for r in decontaminate.without_leaks(docs, bench).collect()) == [b, b, b]
