"""Neural classifiers trained data-parallel: a dense network on image or tabular vectors
and a small convolutional network on grey images; saving and reloading their weights."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkcast.models.data_parallel import (HISTORY_SCHEMA, TrainConfig, evaluate, fit_data_parallel,
                                            load_params, save_params)
from sparkcast.models.nn import DenseNet, LeNet
from sparkcast.plans.tabular import FEATURES, complete, rows
from sparkcast.session import new_subdir
from sparkcast.sources import read_table
from sparkcast.sources.images import valid_grey


def grey_examples(spark: SparkSession, tables_dir: str, split: str) -> DataFrame:
    g = valid_grey(read_table(spark, tables_dir, "images")).where((F.col("split") == split) & F.col("label").isNotNull())
    return g.select(F.transform("pixels", lambda p: p / 255.0).alias("features"), F.col("label").cast("int").alias("label"))


def grey_tensors(spark: SparkSession, tables_dir: str, split: str) -> DataFrame:
    """Grey images normalised with the grey mean and deviation, as network inputs."""
    g = valid_grey(read_table(spark, tables_dir, "images")).where((F.col("split") == split) & F.col("label").isNotNull())
    return g.select(F.transform("pixels", lambda p: (p / 255.0 - 0.13) / 0.31).alias("features"),
                    F.col("label").cast("int").alias("label"))


def tabular_examples(spark: SparkSession, tables_dir: str):
    """Complete training rows; labels indexed alphabetically; one row in five (by a hash of
    the row's file and line) held out for validation."""
    t = rows(spark, tables_dir).where(F.col("file_name").startswith("train/") & complete())
    labels = sorted(r["label"] for r in t.select("label").distinct().collect())
    idx = F.array_position(F.array(*[F.lit(l) for l in labels]), F.col("label")) - 1
    held = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(5)) == 0
    ex = t.select(F.array(*FEATURES).alias("features"), idx.cast("int").alias("label"), held.alias("_held"))
    return ex.where(~F.col("_held")).drop("_held"), ex.where("_held").drop("_held"), labels


def dense_classifier_training(spark: SparkSession, tables_dir: str, epochs: int = 10) -> DataFrame:
    """Two hidden ReLU layers (64 and 32 units) trained with data-parallel Adam rounds on
    the grey images and, separately, on the tabular rows; one history row per data set and
    epoch."""
    out = []
    tr, va = grey_examples(spark, tables_dir, "train"), grey_examples(spark, tables_dir, "test")
    _, hist = fit_data_parallel(DenseNet([784, 64, 32, 10]), tr, TrainConfig(epochs=epochs, batch_size=32, lr=0.005), va)
    out += [("images", *h.values()) for h in hist]
    ttr, tva, labels = tabular_examples(spark, tables_dir)
    _, hist = fit_data_parallel(DenseNet([4, 64, 32, len(labels)]), ttr, TrainConfig(epochs=epochs, batch_size=32, lr=0.01), tva)
    out += [("tabular", *h.values()) for h in hist]
    return spark.createDataFrame(out, "dataset string, " + HISTORY_SCHEMA)


def image_classifier_training(spark: SparkSession, tables_dir: str, epochs: int = 10) -> DataFrame:
    """LeNet-style network (6 × 5×5 and 16 × 3×3 convolutions, 120-84-10 dense) trained for
    ten epochs with SGD at learning rate 0.1 and batches of 256; loss and accuracy per epoch
    on the training images and on the labelled test images."""
    tr, va = grey_tensors(spark, tables_dir, "train"), grey_tensors(spark, tables_dir, "test")
    _, hist = fit_data_parallel(LeNet(), tr, TrainConfig(epochs=epochs, batch_size=256, lr=0.1, optimizer="sgd"), va)
    return spark.createDataFrame([tuple(h.values()) for h in hist], HISTORY_SCHEMA)


def dense_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a trained dense network, reload it, check identical scores on every labelled
    image, and continue training from the reloaded weights for one more epoch."""
    net = DenseNet([784, 64, 32, 10])
    tr, va = grey_examples(spark, tables_dir, "train"), grey_examples(spark, tables_dir, "test")
    params, _ = fit_data_parallel(net, tr, TrainConfig(epochs=3, batch_size=32, lr=0.005), va)
    path = new_subdir(spark, "dense-model")
    save_params(spark, params, path, "dense")
    loaded = load_params(spark, path)
    same = all(np.array_equal(a, b) for a, b in zip(params, loaded))
    n, loss_a, acc_a = evaluate(net, params, tr.unionByName(va))
    _, loss_b, acc_b = evaluate(net, loaded, tr.unionByName(va))
    _, more = fit_data_parallel(net, tr, TrainConfig(epochs=1, batch_size=32, lr=0.005, seed=1), va, params=loaded)
    return spark.createDataFrame(
        [("dense", n, same and loss_a == loss_b and acc_a == acc_b, loss_a, loss_b, more[0]["train_loss"])],
        "model string, n_rows bigint, identical boolean, loss_before double, loss_after_reload double, "
        "continued_train_loss double")


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both model kinds: a decision tree on the tabular rows (reloaded predictions compared
    on every row) and a dense network on the images (reloaded, compared, then trained on)."""
    from sparkcast.plans.tabular import tree_save_load
    t = tree_save_load(spark, tables_dir).select(
        "model", "n_rows", "identical", F.lit(None).cast("double").alias("continued_train_loss"))
    d = dense_save_load(spark, tables_dir).select("model", "n_rows", "identical", "continued_train_loss")
    return t.unionByName(d)
