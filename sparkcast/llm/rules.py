"""Quality rules: plain counts of each text, then how much it reads like trusted text.

Trusted documents and the whole corpus are each summed up as a multinomial over hashed word
unigrams and bigrams. A document's score is the log-likelihood ratio of the two, divided by
its number of n-grams; documents far below what trusted text has on average are rejected.
All of it is DataFrame functions: no Python runs on the rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcast.llm.words import SPACES, WORD, table
from sparkcast.session import settle

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Size of the n-gram tables of corpora of up to ``SMALL`` characters.
LEAST_BUCKETS = 1 << 16
SMALL = 2_500_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: More trusted ids than these (32 MB) are not sent to every task.
MOST_SENT = 4_000_000


@dataclass(frozen=True)
class RuleSettings:
    """``least_words`` and ``most_repeated`` (a share of the words) are the plain rules.
    ``buckets``: size of the hashed n-gram tables; if None, it grows as the corpus to the power
    ``growth``: half a million for 1 GB, 22 million (below 1 GB) for 100 TB.
    ``below``: a document is rejected if its ratio lies so many standard deviations below what
    trusted text has on average. Both come from the tables, so the verdict is as strict with full buckets,
    whose ratios draw near 0, as with sparse ones. ``prior``: n-grams added to each bucket of both tables."""

    least_words: int = 10
    most_repeated: float = 0.2
    buckets: int | None = None
    growth: float = 1 / 3
    below: float = 1.0
    prior: float = 1.0


def runs(hashes: Column, more: Column, words: int) -> Column:
    """Hashes of longer runs of words: those of ``hashes``, each with the one that starts where it ends
    in ``more``. ``words`` is the length of a run of ``hashes``; runs over the text's end come last."""
    return F.zip_with(hashes, F.slice(more, words + 1, F.size(more)), lambda a, b: F.xxhash64(a, b))


def but_last(values: Column, n: int) -> Column:
    return F.slice(values, 1, F.greatest(F.size(values) - n, F.lit(0)))


def repeated_words(windows: Column) -> Column:
    """Words that lie in a five-word window found twice or more; ``windows`` has a hash of each.

    Only texts with a repeated window are sorted. Then each window equal to a neighbour in
    sorted order is repeated, and the words that those windows cover are counted from left
    to right.
    """
    none = F.lit(0).cast("long")
    at = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = F.get(F.transform(F.array(at), lambda a: F.zip_with(a, F.slice(a, 2, F.size(a)), lambda x, y: F.when(
        x["h"] == y["h"], F.array(x["i"], y["i"])))), F.lit(0))
    starts = F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    begin = F.struct(none.alias("words"), none.alias("end"))
    covered = F.aggregate(starts, begin, lambda a, s: F.struct(
        (a["words"] + WINDOW - F.greatest(a["end"] - s, none)).alias("words"),
        (s + WINDOW).cast("long").alias("end")), lambda a: a["words"])
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), none).otherwise(covered)


def text_key(text: Column) -> list[Column]:
    """128 bits that stand for a text, in columns ``k1, k2``; null counts as empty."""
    t = F.coalesce(text, F.lit(""))
    return [F.xxhash64(t).alias("k1"), F.xxhash64(F.lit(1), t).alias("k2")]


def with_counts(texts: DataFrame) -> DataFrame:
    """The key of each ``text``, its counts, and its words' hashes."""
    d = texts.select(*text_key(F.col("text")), F.coalesce("text", F.lit("")).alias("text"))
    d = with_hashes(d)
    d = d.withColumn("fours", runs(F.col("pairs"), F.col("pairs"), 2))
    d = d.withColumn("windows", but_last(runs(F.col("fours"), F.col("hashes"), 4), WINDOW - 1))
    d = d.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)))
    return d.select(
        "k1", "k2", "hashes", "pairs", F.size("hashes").cast("long").alias("n_words"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).alias("n_repeat_words"))


def with_hashes(texts: DataFrame) -> DataFrame:
    """``texts`` with a hash of each word, and of each two words in a row (the last is of one word)."""
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    d = texts.withColumn("hashes", F.transform(words, lambda w: F.xxhash64(w)))
    return d.withColumn("pairs", runs(F.col("hashes"), F.col("hashes"), 1))


def with_buckets(hashed: DataFrame, buckets: int) -> DataFrame:
    """A row for the ``bucket`` of each word and of each two words; a null one for a text without words."""
    grams = F.explode_outer(F.concat("hashes", but_last(F.col("pairs"), 1)))
    return hashed.withColumn("gram", grams).withColumn("bucket", F.pmod("gram", F.lit(buckets))).drop("gram", "hashes", "pairs")


def table_size(docs: DataFrame, st: RuleSettings, text: str = "text") -> int:
    """Buckets for the n-grams of ``docs``."""
    if st.buckets is not None:
        return st.buckets
    chars = docs.agg(F.sum(F.length(docs[text]))).first()[0] or 0
    return int(LEAST_BUCKETS * max(1.0, chars / SMALL) ** st.growth)


def marked(docs: DataFrame, trusted: DataFrame, text: str) -> DataFrame:
    """``text, good``: every text, and 1 if its ``doc_id`` is in ``trusted``, else 0.

    Texts stay where they are unless the ids are too many to send to every task.
    """
    ids = settle(trusted.select(F.col("doc_id").alias("trusted_id")).where(F.col("trusted_id").isNotNull()).distinct(), "trusted-ids")
    if ids.count() <= MOST_SENT:
        ids = F.broadcast(ids)
    d = docs.select(docs["doc_id"].alias("id"), docs[text].alias("text")).join(ids, F.col("id") == F.col("trusted_id"), "left")
    return d.select("text", F.col("trusted_id").isNotNull().cast("long").alias("good"))


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int, prior: float, text: str = "text") -> DataFrame:
    """``bucket, ratio, share`` for every bucket: the log of trusted over corpus probability, and
    the trusted probability.

    The corpus table counts every document, the trusted table those whose ``doc_id`` is in ``trusted``.
    """
    grams = with_buckets(with_hashes(marked(docs, trusted, text)).drop("text"), buckets).where(F.col("bucket").isNotNull())
    grams = grams.select("bucket", F.lit(1).cast("long").alias("n"), "good")
    none = F.lit(0).cast("long")
    every = docs.sparkSession.range(buckets).select(F.col("id").alias("bucket"), none.alias("n"), none.alias("good"))
    counts = settle(grams.unionByName(every).groupBy("bucket").agg(
        *[(F.sum(c) + prior).alias(c) for c in ("n", "good")]), "ngram-counts")
    n, good = counts.agg(F.sum("n"), F.sum("good")).first()
    return counts.select("bucket", (F.log(F.col("good") / F.col("n")) + log(n / good)).alias("ratio"),
                         (F.col("good") / good).alias("share"))


def judge_texts(texts: DataFrame, ratios: DataFrame | None, buckets: int) -> DataFrame:
    """One row for each distinct ``text``: its key, counts and mean ratio (0 without words or ``ratios``).

    The ratios go to all tasks, and each task sums them up for its own texts. A text's n-grams thus
    never leave their task, and a text that is repeated everywhere is one row of each task.
    """
    d = with_counts(texts)
    if ratios is None:
        d = d.withColumn("ratio", F.lit(0.0))
    else:
        d = with_buckets(d, buckets).join(F.broadcast(ratios.select("bucket", "ratio")), "bucket", "left")
    return d.groupBy("k1", "k2").agg(*[F.first(c).alias(c) for c in COUNTS], F.coalesce(F.avg("ratio"), F.lit(0.0)).alias("ratio"))


def judge(docs: DataFrame, trusted: DataFrame, settings: RuleSettings | None = None, text: str = "text") -> DataFrame:
    """Judge every document of ``docs`` (``doc_id`` and a text).

    Returns for each row ``row`` (a struct of its columns), ``n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words``, ``base_failed``, ``ratio`` (0 for a text without words) and
    ``kept``. A null text counts as empty and fails the plain rules. Without trusted
    documents only the plain rules reject.
    """
    st = settings or RuleSettings()
    ratios, buckets, least = None, 0, 0.0
    if not trusted.where(F.col("doc_id").isNotNull()).isEmpty():
        buckets = table_size(docs, st, text)
        ratios = log_ratios(docs, trusted, buckets, st.prior, text)
        mean, square = ratios.agg(F.sum(F.col("share") * F.col("ratio")), F.sum(F.col("share") * F.col("ratio") ** 2)).first()
        least = mean - st.below * max(square - mean * mean, 0.0) ** 0.5
    found = settle(judge_texts(docs.select(docs[text].alias("text")), ratios, buckets), "judged-texts")
    failed = (F.col("n_words") < st.least_words) | (100 * F.col("n_repeat_words") > round(100 * st.most_repeated) * F.col("n_words"))
    found = found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *text_key(docs[text]))
    return rows.join(found, ["k1", "k2"]).drop("k1", "k2")


def trusted_labels(labels: DataFrame) -> DataFrame:
    """Documents labelled good and not toxic."""
    return labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    judged = judge(docs, trusted_labels(table(spark, folder, "labels")))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "ratio")
