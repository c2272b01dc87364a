"""Exact copies, spelling variants and token alignment against plain searches on small tables."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pytest

from sparkcast.llm.alignment import Aligner, AlignSettings, align, align_tokens
from sparkcast.llm.copies import IndexSettings, find_copies, split_buckets
from sparkcast.llm.spelling import count_words, group_variants, near_words

# Made-up texts: copies that differ in case, an accent, nothing at all, and odd ones.
TEXTS = [(1, "Same text"), (2, "same TEXT"), (3, "same text "), (4, None), (5, ""), (6, "É"), (7, "é"), (None, "same text"),
         (8, "x" * 5000), (9, "X" * 5000), (9, "X" * 5000), (None, "no id")]


@pytest.mark.parametrize("settings", [IndexSettings(), IndexSettings(key_bits=1, bucket_bytes=100, held_bytes=50)])
def test_copies_against_plain_groups(spark, settings):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS digest").repartition(3)
    lower = [(i, (t or "").encode().lower()) for i, t in TEXTS]
    want = []
    for i, t in lower:
        group = [j for j, other in lower if other == t]
        keep = max((j for j in group if j is not None), default=None)
        want.append((i, keep, len(group), i == keep, hashlib.sha256(t).hexdigest()))
    got = [tuple(r) for r in find_copies(docs, settings).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert find_copies(docs.where("doc_id < 0")).isEmpty()


def test_only_overfull_buckets_split():
    sizes = np.array([9, 0, 0, 0, 1, 1, 1, 1])
    assert split_buckets(sizes, 8).tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
    assert split_buckets(sizes, 100).tolist() == [0] * 8


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(n: int, letters: str = "abé", longest: int = 9) -> list[str]:
    rng = Random(3)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randint(1, longest))) for _ in range(n)})


def test_near_words_against_all_pairs():
    words = made_up_words(400)
    want = {(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if one_edit(words[i], words[j])}
    assert set(near_words(words)) == want and len(want) > 100


@pytest.mark.parametrize("most", [3, 1000])
def test_variants_against_plain_search(spark, most):
    counts = {w: 1 + crc32(w.encode()) % 60 for w in made_up_words(300, longest=7)}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    for r in group_variants(words, most=most).collect():
        root = r["word"]
        while form[root]:
            root = form[root]
        assert (r["form"], r["root"], r["n_near"]) == (form[r["word"]], root, len(near[r["word"]]))
        assert r["form_n"] == (counts[r["form"]] if r["form"] else None) and r["n"] == counts[r["word"]]
    assert group_variants(words.where("n < 0")).isEmpty()


def test_words_are_counted_with_their_slips(spark):
    docs = [(i, "Größeres weather, Weather short ÄPFELN") for i in range(400)] + [(None, "weather"), (3, None), (4, "")]
    want: Counter = Counter()
    for i, t in docs:
        for run in (t or "").replace(",", "").split():
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = crc32(f"{'' if i is None else i}:{run}".encode())
            want[run if h % 199 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    want = {w: n for w, n in want.items() if n >= 2 and len(w) >= 6}
    got = count_words(spark.createDataFrame(docs, "doc_id long, text string"), least_count=2).collect()
    assert {r["word"]: r["n"] for r in got} == want and "weather" in want


def test_groups_end_where_both_sides_do():
    rng = Random(5)
    for _ in range(200):
        size = rng.randint(1, 60)
        a, b = (sorted({*rng.sample(range(1, size + 1), rng.randint(1, size)), size}) for _ in range(2))
        in_a, in_b = align(a, b)
        common = sorted({*a} & {*b})
        assert in_a == [0, *(a.index(e) + 1 for e in common[:-1])] and in_b == [0, *(b.index(e) + 1 for e in common[:-1])]
    assert align([], []) == ([], [])


def plain_alignment(texts: list, folder: str) -> list[tuple]:
    """What the contract of ``align_tokens`` says, token by token, with other encoders where there are some."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    found, counts = [], Counter()
    for doc, text in texts:
        full = f" {text or ''}"
        got = a_model.encode(full, add_special_tokens=False)
        at = np.cumsum([0, *(len(c.encode()) for c in full)]).tolist()
        a = []  # byte ranges; a letter of several tokens is told apart by the vocabulary's one letter a byte
        for i, token in zip(got.ids, got.tokens):
            a.append((i, a[-1][2] if a else 0, (a[-1][2] if a else 0) + len(token)))
        b, end = [], 0
        for i in b_model.encode(text or ""):
            size = 1 if b_model.is_byte(i) else len(b_model.id_to_piece(i).replace("▁", " ").encode())
            b.append((i, end, end + size))
            end += size
        if not text or "▁" in text:
            a, b = [], []
        assert not a or a[-1][2] == b[-1][2] == at[-1]
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        counts.update(links)
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, s, e in side if start <= s and e <= stop) for side in (a, b))
                  for start, stop in zip([0, *ends], ends)]
        found.append((doc, len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [(*r[:4], len(r[4]), sum(counts[x] == most[x[1]] for x in r[4]), sum(counts[x] for x in r[4]), r[5]) for r in found]


@pytest.mark.parametrize("settings", [AlignSettings(), AlignSettings(most_parts=3, at_once=2, most_sent=5)])
def test_alignment_against_plain_search(spark, settings):
    # Made-up texts with odd white space, special names, letters of several bytes, and a mark that one tokenizer changes.
    texts = [(1, "The weather's fine, isn't it?"), (2, "the  weather \n is\n\n fine \t"), (3, "<|endoftext|> </s> <0x41>"), (4, None), (5, ""),
             (6, " "), (7, "Übergrößen 你好 🙂 naïve　 x"), (8, "marked ▁ text"), (9, "a\n b"), (9, "a\n b"), (None, "x\n"), (10, "x\n y x  z"),
             (11, "weather " * 30), (12, "0123456789 3.14 !!!??? " + "z" * 300)]
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS at", "2 AS pair").repartition(3)
    files = [os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    got = [tuple(r) for r in align_tokens(docs, *files, settings).collect()]
    assert sorted(got, key=str) == sorted(plain_alignment(texts, folder), key=str)
    assert align_tokens(docs.where("doc_id < 0"), *files).isEmpty()


def test_aligner_keeps_frequent_parts():
    """Made-up texts: what a full memory forgets is rare, and what it keeps is aligned as before."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as v, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as p:
        aligner = Aligner(v.read(), p.read(), AlignSettings(most_parts=6))

    def seen(word):
        k = aligner.known[word]
        return aligner.groups[k], aligner.sizes[3 * k:3 * k + 3], aligner.links[aligner.ends[k]:aligner.ends[k + 1]]

    aligner.read(["one weatherproof two three weatherproof four", "a▁b", "five six weatherproof seven"])
    before = seen("weatherproof")
    aligner.read(["eight"])
    assert set(aligner.known) == {"weatherproof", "eight"} and seen("weatherproof") == before and not aligner.changed
