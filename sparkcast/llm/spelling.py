"""Group spelling variants: words of the corpus that are one edit apart.

Near words share all code points before the edit and all after it. So words are gathered by
what surrounds a hole in them, first half a word wide, narrower where a group is large, down to
one code point. Each group is scanned as a sorted list: the rows of the edit matrix for what a
word shares with the one before it are used again, and words that share a start which is already
two edits away are passed over together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcast.llm.words import table
from sparkcast.session import settle, ship_package

LETTERS = "A-Za-zÀ-ÿ"
#: Of so many words of documents, about one has a letter left out.
SLIPS = 199
#: Different words that a task counts before it passes them on.
HELD = 500_000
GROUP = ["size", "begin", "end", "around"]


def count_words(docs: DataFrame, least_length: int = 6, least_count: int = 5, slips: int = SLIPS) -> DataFrame:
    """``word, n`` of words with at least ``least_length`` code points found ``least_count`` times in ``docs``.

    Words are runs of letters, A-Z in lower case. Where the CRC-32 of ``<doc_id>:<word>`` is
    divisible by ``slips``, the word is counted without one of its letters, as if misspelt.
    Null texts have no words; a null id is written as nothing; repeated rows count each.
    """
    words = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def run(batches):
        total: Counter[str] = Counter()
        for b in batches:
            for doc, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()):
                found = Counter(words.findall((text or b"").lower().decode("utf-8", "replace")))  # on bytes, it touches ASCII only
                start = crc32(b":" if doc is None else b"%d:" % doc)
                for w in [w for w in found if crc32(w.encode(), start) % slips == 0]:
                    at, n = crc32(w.encode(), start) % len(w), found.pop(w)
                    if len(w) > least_length:
                        total[w[:at] + w[at + 1:]] += n
                total.update(found)
                if len(total) > HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(list(total)), pa.array(list(total.values()))], ["word", "n"])
                    total.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    counts = texts.mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def gather(words: DataFrame, most: int) -> DataFrame:
    """``words`` (``word, n``) in groups that hold every two near words at least once.

    A group is a length ``size``, a hole from ``begin`` to ``end``, and what is ``around`` it. A word of
    that length, or one shorter, belongs to it if the rest fits. Groups of over ``most``
    words are parted by narrower holes. Around a hole of one code point there are no more words than letters.
    """
    length = F.length("word")
    todo = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("size"), F.lit(0).alias("begin"))
    todo, found = todo.withColumn("end", F.col("size")), None
    while True:
        middle = F.ceil((F.col("begin") + F.col("end")) / 2).cast("int")
        halves = F.array(F.struct(F.col("begin").alias("from"), middle.alias("to")), F.struct(middle.alias("from"), F.col("end").alias("to")))
        d = todo.select("word", "n", "size", F.inline(halves)).withColumnsRenamed({"from": "begin", "to": "end"})
        after = F.col("size") - F.col("end")
        around = F.concat(F.substring("word", F.lit(1), F.col("begin")), F.lit(" "), F.substring("word", length - after + 1, after))
        d = settle(d.withColumn("around", around), "spelling-groups")
        members = d.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        d = settle(d.join(members, GROUP), "spelling-groups")
        large = (F.col("members") > most) & (F.col("end") - F.col("begin") > 1)
        found = d.where(~large) if found is None else found.unionByName(d.where(~large))
        todo = d.where(large).select("word", "n", "size", "begin", "end")
        if todo.isEmpty():
            return found.drop("members")


def shared_start(a: str, b: str) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def next_row(row: tuple[int, int, int], letter: str, word: str, depth: int) -> tuple[int, int, int]:
    """Row ``depth`` of the edit matrix, for a start that ends in ``letter``, from the row before it.

    A row holds the edits to the starts of ``word`` that are one shorter, as long, and one
    longer; 2 stands for more, as for what lies beyond the word.
    """
    a, b, c = row
    size = len(word)
    x = min(a + (letter != word[depth - 2]), b + 1, 2) if 2 <= depth <= size + 1 else min(b + 1, 2) if depth == 1 else 2
    y = min(b + (letter != word[depth - 1]), c + 1, x + 1, 2) if depth <= size else 2
    z = min(c + (letter != word[depth]), y + 1, 2) if depth < size else 2
    return x, y, z


def near_words(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places of every two words of a sorted list that are one edit apart."""
    shared = [0, *map(shared_start, words, words[1:])]
    for i, word in enumerate(words[:-1]):
        # What the next word shares with this one needs no edits.
        rows = [(2, 0, 1)] + [(1, 0, 1 if d < len(word) else 2) for d in range(1, shared[i + 1] + 1)]
        j = i + 1
        while j < len(words):
            other = words[j]
            del rows[shared[j] + 1:]
            while len(rows) <= len(other) and min(rows[-1]) < 2:
                rows.append(next_row(rows[-1], other[len(rows) - 1], word, len(rows)))
            if min(rows[-1]) > 1:
                dead = len(rows) - 1
                j += 1
                while j < len(words) and shared[j] >= dead:
                    j += 1
                continue
            if abs(len(word) - len(other)) < 2 and rows[-1][1 + len(word) - len(other)] == 1:
                yield i, j
            j += 1


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, near, near_n`` of groups that come one after another, each sorted."""
    now, words, counts, out = None, [], [], []

    def flush() -> None:
        for i, j in near_words(words):
            out.extend(((words[i], words[j], counts[j]), (words[j], words[i], counts[i])))

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["word", "near", "near_n"])

    for b in batches:
        for *group, word, n in zip(*(b.column(c).to_pylist() for c in (*GROUP, "word", "n"))):
            if group != now:
                flush()
                now, words, counts = group, [], []
                if len(out) >= 10_000:
                    yield batch()
                    out.clear()
            words.append(word)
            counts.append(n)
    flush()
    if out:
        yield batch()


def group_variants(words: DataFrame, factor: int = 5, most: int = 32) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``, no word twice).

    Near words differ by one inserted, deleted or replaced code point. A word's form is its most
    frequent near word (ties: the first in code-point order) if that is at least ``factor``
    times as frequent, else null. Its root is where forms lead in the end, or the word itself.
    """
    ship_package(words.sparkSession)
    words = settle(words, "words")
    groups = gather(words, most).repartition(*GROUP).sortWithinPartitions(*GROUP, "word")
    near = groups.mapInArrow(scan, "word string, near string, near_n long").distinct()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near")))
    found = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    form = F.when(-F.col("best.order") >= factor * F.col("n"), F.col("best.near"))
    found = settle(words.join(found, "word", "left").select(
        "word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form.isNotNull(), -F.col("best.order")).alias("form_n")), "spelling-forms")
    roots = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:  # each round doubles how far a word has come
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = settle(roots.join(further, "root", "left"), "spelling-roots")
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where(F.col("next").isNotNull()).isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent words of all documents with their more frequent spellings."""
    return group_variants(count_words(table(spark, folder, "documents")))
