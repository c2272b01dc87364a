"""Quality scores learned from preferences: which of two documents is the better one.

A Bradley-Terry model gives each document a score such that the chance of one being preferred
to another is the logistic function of the difference of their scores. Scores are linear in a
few measures of the text, so scoring all documents is plain DataFrame work.

The model learns from every pair of a good and a bad labelled document. A pair counts by the difference of
its scores alone, so documents are summed up by kind and by narrow ranges of score, and only these
sums are paired.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcast.llm.words import SPACES, table, word_count
from sparkcast.session import settle, ship_package


@dataclass(frozen=True)
class RankSettings:
    """``width``: of the ranges of score that labelled documents are summed up by. ``cut``: the score
    given at the quantile that parts good from bad."""

    width: float = 0.05
    ridge: float = 1e-3
    rounds: int = 30
    cut: float = 0.3


def measures(text: Column) -> dict[str, Column]:
    """What a text is measured by. Each is defined for null and empty texts."""
    t = F.coalesce(text, F.lit(""))

    def share(chars: str) -> Column:
        """Square root of the share of such characters: small shares tell most."""
        return F.sqrt((F.length(t) - F.length(F.translate(t, chars, ""))) / F.greatest(F.length(t), F.lit(1)))

    words = F.greatest(word_count(t), F.lit(1))
    return {
        "length": F.log1p(F.length(t)), "word length": F.log1p(F.length(t) / words),
        "marks": share("#*$%&<>"), "bars": share("|"), "digits": share(string.digits), "stops": share(".,;:!?"),
        "capitals": share(string.ascii_uppercase), "breaks": share("\n"), "spaces": share(SPACES),
        "short words": F.regexp_count(t, F.lit(r"(?<![^\s])[^\s]{1,3}(?![^\s])")) / words,
        "few words": F.exp(-word_count(t) / 10.0),
    }


def sum_by_score(known: DataFrame, weights: np.ndarray, mean: np.ndarray, spread: np.ndarray, width: float) -> dict[bool, np.ndarray]:
    """For good and for bad documents, one row per range of score: their number, the sum of their
    standardised measures, and of these measures' products with each other."""
    def run(frames):
        for pdf in frames:
            if not len(pdf):
                continue
            x = (np.stack(pdf["x"].to_numpy()) - mean) / spread
            place = pd.DataFrame({"good": pdf["good"].to_numpy(bool), "range": np.floor(x @ weights / width).astype(np.int64)})
            terms = np.concatenate([np.ones((len(x), 1)), x, (x[:, :, None] * x[:, None]).reshape(len(x), -1)], 1)
            sums = pd.DataFrame(terms).groupby([place["good"], place["range"]]).sum()
            yield sums.index.to_frame(index=False).assign(sums=list(sums.to_numpy()))

    parts = known.select("good", "x").mapInPandas(run, "good boolean, range long, sums array<double>")
    found = parts.groupBy("good", "range").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).orderBy("good", "range").toPandas()
    return {kind: np.stack(found["sums"][found["good"] == kind].to_numpy()) for kind in (True, False)}


def fit_preferences(known: DataFrame, mean: np.ndarray, spread: np.ndarray, st: RankSettings) -> np.ndarray:
    """Weights of the standardised measures, by Newton's method on the logistic loss of all pairs of a good and a bad document."""
    k = len(mean)
    w = np.zeros(k)
    for _ in range(st.rounds):
        sums = sum_by_score(known, w, mean, spread, st.width)
        (n, x, xx), (m, y, yy) = ((a[:, 0], a[:, 1:k + 1], a[:, k + 1:]) for a in (sums[True], sums[False]))
        p = 1 / (1 + np.exp(-np.clip((x @ w / n)[:, None] - (y @ w / m), -30, 30)))
        pairs = n.sum() * m.sum()
        slope = ((p - 1) @ m @ x - n @ (p - 1) @ y) / pairs + st.ridge * w
        q = p * (1 - p)
        across = x.T @ q @ y
        bend = ((q @ m @ xx + n @ q @ yy).reshape(k, k) - across - across.T) / pairs + st.ridge * np.eye(k)
        step = np.linalg.solve(bend, slope)
        w = w - step
        if np.abs(step).max() < 1e-3:
            break
    return w


def score_quality(docs: DataFrame, labels: DataFrame, settings: RankSettings | None = None) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id, text``); higher is better.

    ``labels`` has ``doc_id, good`` (boolean; null is passed over) of the documents to learn
    from, all of which are used; one with different labels counts as bad. If they are not of both kinds, every score is 0.5. Empty
    and null texts are scored like others; repeated rows are scored each.
    """
    st = settings or RankSettings()
    ship_package(docs.sparkSession)
    traits = measures(docs["text"])
    measured = settle(docs.select("doc_id", F.array(*[c.cast("double") for c in traits.values()]).alias("x")), "text-measures")
    labelled = labels.where(F.col("good").isNotNull()).groupBy("doc_id").agg(F.min("good").alias("good"))
    known = settle(measured.join(labelled, "doc_id").select("good", "x"), "labelled-measures")
    each = [F.get("x", F.lit(i)) for i in range(len(traits))]
    totals = known.agg(F.count(F.lit(1)), F.count(F.when(~F.col("good"), 1)), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    n, bad = totals[:2]
    if bad in (0, n):
        return measured.select("doc_id", F.lit(0.5).alias("score"))
    mean, spread = np.array(totals[2:], float).reshape(2, -1)
    spread = np.maximum(spread, 1e-6)
    weights = fit_preferences(known, mean, spread, st) / spread
    total = sum((c * float(weight) for c, weight in zip(each, weights)), F.lit(0.0))
    middle = known.agg(F.percentile_approx(total, bad / n, 100_000)).first()[0]  # below it lies the share of bad documents
    total = total + float(log(st.cut / (1 - st.cut)) - middle)
    return measured.select("doc_id", (1 / (1 + F.exp(-F.greatest(F.least(total, F.lit(30.0)), F.lit(-30.0))))).alias("score"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labels of four in five ids and tried on the fifth."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    fifth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    known = labels.where(~fifth).select("doc_id", (F.col("quality") == 1).alias("good"))
    st = RankSettings()
    return score_quality(docs, known, st).select(
        "doc_id", F.coalesce(fifth, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= st.cut).cast("int").alias("predicted"))
