"""Synchronous data-parallel training over DataFrame partitions.

Each round broadcasts the current weights; every partition runs local mini-batch steps
(SGD with momentum or Adam, optional gradient-norm clipping) over its own rows and
returns its weights scaled by its row count, cut into fixed-size chunks. The chunks are
summed by a Spark aggregate, so the driver receives one weight vector per round no matter
how many partitions there are. Validation loss and accuracy are distributed sums too.
Early stopping keeps the weights of the best validation epoch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, functions as F, types as T

from sparkcast.models.nn import flatten, softmax_xent, unflatten
from sparkcast.session import ship_package

CHUNK = 4096
#: Rows that are evaluated at once.
EVALUATED = 256
_PART_SCHEMA = T.StructType([T.StructField("chunk", T.IntegerType()), T.StructField("w", T.ArrayType(T.DoubleType())),
                             T.StructField("n", T.LongType()), T.StructField("loss", T.DoubleType()),
                             T.StructField("correct", T.LongType())])


@dataclass
class TrainConfig:
    epochs: int = 10
    batch_size: int = 256
    lr: float = 0.01
    optimizer: str = "adam"      # 'adam', 'sgd' or 'momentum'
    momentum: float = 0.9
    clip: float | None = None     # maximum gradient L2 norm per step
    patience: int | None = None   # stop after this many epochs without a better validation loss
    seed: int = 0
    history: list = field(default_factory=list)


def _batches(frames, features: str, label: str, size: int, rng: np.random.Generator | None = None):
    """Mini-batches ``x, y`` of a partition, read frame by frame; shuffled within a frame if ``rng`` is given."""
    for pdf in frames:
        order = np.arange(len(pdf)) if rng is None else rng.permutation(len(pdf))
        for s in range(0, len(pdf), size):
            b = pdf.iloc[order[s:s + size]]
            yield np.stack(b[features].to_numpy()).astype(np.float64), b[label].to_numpy().astype(np.int64)


def _local_round(net, template_shapes, cfg: TrainConfig, bc, epoch: int, features: str, label: str):
    def run(it):
        from pyspark import TaskContext
        like = [np.zeros(s) for s in template_shapes]
        ps = unflatten(bc.value.copy(), like)
        part = TaskContext.get().partitionId() if TaskContext.get() else 0
        rng = np.random.default_rng([cfg.seed, epoch, part])
        m = [np.zeros_like(p) for p in ps]
        v = [np.zeros_like(p) for p in ps]
        t = 0
        n, loss_sum, correct = 0, 0.0, 0
        for x, y in _batches(it, features, label, cfg.batch_size, rng):
            loss, corr, g = net.loss_grad(ps, x, y)
            n += len(y)
            loss_sum += loss
            correct += corr
            g = [gi / len(y) for gi in g]
            if cfg.clip:
                norm = np.sqrt(sum(float((gi * gi).sum()) for gi in g))
                if norm > cfg.clip:
                    g = [gi * (cfg.clip / norm) for gi in g]
            t += 1
            for i in range(len(ps)):
                if cfg.optimizer == "adam":
                    m[i] = 0.9 * m[i] + 0.1 * g[i]
                    v[i] = 0.999 * v[i] + 0.001 * g[i] * g[i]
                    mh = m[i] / (1 - 0.9 ** t)
                    vh = v[i] / (1 - 0.999 ** t)
                    ps[i] = ps[i] - cfg.lr * mh / (np.sqrt(vh) + 1e-8)
                elif cfg.optimizer == "momentum":
                    m[i] = cfg.momentum * m[i] + g[i]
                    ps[i] = ps[i] - cfg.lr * m[i]
                else:
                    ps[i] = ps[i] - cfg.lr * g[i]
        if not n:
            return
        w = flatten(ps) * n
        chunks = range(0, len(w), CHUNK)
        yield pd.DataFrame({"chunk": [i // CHUNK for i in chunks], "w": [w[i:i + CHUNK] for i in chunks],
                            "n": [n] * len(chunks), "loss": [loss_sum] + [0.0] * (len(chunks) - 1),
                            "correct": [correct] + [0] * (len(chunks) - 1)})
    return run


def _sum_chunks(parts: DataFrame):
    """Elementwise sum of the partitions' chunks; a task never holds more than one sum per chunk."""
    summed = parts.groupBy("chunk").agg(
        vector_to_array(Summarizer.sum(array_to_vector("w"))).alias("w"),
        F.sum(F.when(F.col("chunk") == 0, F.col("n"))).alias("n"), F.sum("loss").alias("loss"),
        F.sum("correct").alias("correct"))
    rows = sorted(summed.collect(), key=lambda r: r["chunk"])
    w = np.concatenate([np.asarray(r["w"]) for r in rows])
    r0 = rows[0]
    return w, int(r0["n"]), float(sum(r["loss"] for r in rows)), int(sum(r["correct"] for r in rows))


def evaluate(net, params, df: DataFrame, features: str = "features", label: str = "label"):
    """(rows, mean loss, accuracy) of ``params`` on ``df``, summed over partitions."""
    bc = df.sparkSession.sparkContext.broadcast(flatten(params))
    shapes = [p.shape for p in params]

    def run(it):
        ps = unflatten(bc.value, [np.zeros(s) for s in shapes])
        for x, y in _batches(it, features, label, EVALUATED):
            loss, corr, _ = softmax_xent(net.predict(ps, x), y)
            yield pd.DataFrame({"n": [len(y)], "loss": [loss], "correct": [corr]})
    r = df.mapInPandas(run, "n long, loss double, correct long").agg(
        F.sum("n").alias("n"), F.sum("loss").alias("loss"), F.sum("correct").alias("correct")).collect()[0]
    bc.unpersist()
    if not r["n"]:
        return 0, None, None
    return int(r["n"]), float(r["loss"]) / r["n"], float(r["correct"]) / r["n"]


def fit_data_parallel(net, train: DataFrame, cfg: TrainConfig, val: DataFrame | None = None,
                      params: list[np.ndarray] | None = None, features: str = "features", label: str = "label"):
    """Train ``net`` and return (best params, history rows). ``params`` continues training."""
    spark = train.sparkSession
    ship_package(spark)
    # Dealt and ordered by a hash once, so that every mini-batch is a mix of the whole table.
    draw = F.xxhash64(F.lit(cfg.seed), features, label)
    train = train.select(features, label).repartition(draw).sortWithinPartitions(draw).cache()
    if val is not None:
        val = val.select(features, label).cache()
    params = params if params is not None else net.init(cfg.seed)
    shapes = [p.shape for p in params]
    best, best_loss, since = params, None, 0
    history = []
    for epoch in range(cfg.epochs):
        bc = spark.sparkContext.broadcast(flatten(params))
        parts = train.mapInPandas(_local_round(net, shapes, cfg, bc, epoch, features, label), _PART_SCHEMA)
        w, n, loss, correct = _sum_chunks(parts)
        bc.unpersist()
        params = unflatten(w / n, params)
        row = {"epoch": epoch, "train_rows": n, "train_loss": loss / n, "train_accuracy": correct / n,
               "val_loss": None, "val_accuracy": None}
        if val is not None:
            _, row["val_loss"], row["val_accuracy"] = evaluate(net, params, val, features, label)
        history.append(row)
        score = row["val_loss"] if row["val_loss"] is not None else row["train_loss"]
        if best_loss is None or score < best_loss:
            best, best_loss, since = params, score, 0
        else:
            since += 1
            if cfg.patience is not None and since >= cfg.patience:
                break
    train.unpersist()
    if val is not None:
        val.unpersist()
    return best, history


HISTORY_SCHEMA = ("epoch int, train_rows bigint, train_loss double, train_accuracy double, "
                  "val_loss double, val_accuracy double")


def save_params(spark, params: list[np.ndarray], path: str, name: str) -> None:
    """Model frame as Parquet: name, layer, shape, weights."""
    rows = [(name, i, list(p.shape), p.ravel().tolist()) for i, p in enumerate(params)]
    spark.createDataFrame(rows, "name string, layer int, shape array<int>, weights array<double>") \
        .write.mode("overwrite").parquet(path)


def load_params(spark, path: str) -> list[np.ndarray]:
    rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["layer"])
    return [np.asarray(r["weights"], dtype=np.float64).reshape(r["shape"]) for r in rows]
