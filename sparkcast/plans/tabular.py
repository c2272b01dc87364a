"""Labelled measurement rows: ingest with quarantine, positional blocks, class summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkcast.models.best_first import grow_tree, predict_leaves, save_nodes
from sparkcast.models.tree import depth_for_leaves, fit_tree, load, save, score
from sparkcast.operators.blocks import join_by_block
from sparkcast.session import new_subdir, settle
from sparkcast.sources import read_table
from sparkcast.sources.text import numbered_lines

FEATURES = ["f1", "f2", "f3", "f4"]


def rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tabular_rows")


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows(spark, tables_dir).where(F.col("file_name").startswith("train/"))


def scoring_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows(spark, tables_dir).where(F.col("file_name").startswith("score/"))


def complete() -> "F.Column":
    c = F.col("label").isNotNull()
    for f in FEATURES:
        c = c & F.col(f).isNotNull()
    return c


def tabular_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete training rows as (label, features), written with the incomplete ones and read back;
    fails when the training folder is empty."""
    t = training_rows(spark, tables_dir)
    if not t.select("line_no").head(1):
        raise ValueError("the training folder holds no rows")
    folder = new_subdir(spark, "labelled-rows")
    quarantined_rows(t).write.parquet(f"{folder}/rejected")
    t.where(complete()).select("file_name", "line_no", "label", F.array(*FEATURES).alias("features")).write.parquet(f"{folder}/complete")
    return spark.read.parquet(f"{folder}/complete")


def quarantined_rows(table: DataFrame) -> DataFrame:
    return table.where(~complete()).withColumn(
        "reason", F.when(F.col("label").isNull(), "no label").otherwise("missing feature"))


def tabular_take_blocks(spark: SparkSession, tables_dir: str, stride: int = 50, offset: int = 40,
                        length: int = 10) -> DataFrame:
    """Rows at positions ``offset .. offset+length-1`` of every ``stride`` rows per file, minus
    the file's last kept row."""
    t = with_positions(training_rows(spark, tables_dir))
    r = F.pmod(F.col("_pos"), F.lit(stride))
    k = settle(t.where((r >= offset) & (r < offset + length)), "blocks")
    last = k.groupBy("file_name").agg(F.max("_pos").alias("_last"))
    return k.join(last, "file_name").where(F.col("_pos") < F.col("_last")).select("file_name", "line_no", "label", *FEATURES)


def with_positions(table: DataFrame, block: int = 100_000) -> DataFrame:
    """Add ``_pos``, each row's 0-based position in its file. Blocks of lines are numbered apart, and
    the rows of the blocks before them are added from a small table."""
    t = table.withColumn("_block", F.floor(F.col("line_no") / block))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = t.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select("file_name", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("file_name", "_block").orderBy("line_no"))
    t = t.withColumn("_pos", inside - 1).join(sizes, ["file_name", "_block"])
    return t.withColumn("_pos", F.col("_pos") + F.col("_before")).drop("_block", "_before")


def tabular_class_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = training_rows(spark, tables_dir)
    return t.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"),
                                  *[F.avg(f).alias(f"mean_{f}") for f in FEATURES])


def tree_budget(spark: SparkSession, tables_dir: str) -> tuple[int | None, int | None]:
    """(run_id, max_leaf_nodes) of the latest valid decision-tree run, or (None, None)."""
    from sparkcast.plans.runs import tree_settings
    runs_df = read_table(spark, tables_dir, "training_runs")
    s = tree_settings(runs_df).where("valid").join(runs_df.select("run_id", "submitted_at"), "run_id")
    best = s.orderBy(F.col("submitted_at").desc(), F.col("run_id").desc()).limit(1).collect()
    if not best:
        return None, None
    return best[0]["run_id"], best[0]["max_leaf_nodes"]


def fit_tree_job(spark: SparkSession, tables_dir: str):
    run_id, leaves = tree_budget(spark, tables_dir)
    train = training_rows(spark, tables_dir).where(complete())
    return run_id, leaves, fit_tree(train, "label", FEATURES, leaves), train


def tabular_tree_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a tree with the latest valid run's leaf budget, save it, and report it."""
    run_id, leaves, model, train = fit_tree_job(spark, tables_dir)
    path = new_subdir(spark, "tree-model")
    save(model, path)
    tree = model.stages[2]
    acc = score(model, train, ["label"]).agg(F.avg((F.col("label") == F.col("predicted_label")).cast("double"))).collect()[0][0]
    return spark.createDataFrame(
        [(run_id, leaves, depth_for_leaves(leaves), tree.depth, tree.numNodes, float(acc), path)],
        "run_id bigint, max_leaf_nodes int, max_depth int, depth int, num_nodes int, train_accuracy double, model_path string")


def tabular_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every scoring row with the saved tree: file_name, line_no, predicted_label.

    The loaded model's tree is broadcast with the task closure, so each executor holds one
    copy however many rows it scores.
    """
    _run, _leaves, model, _train = fit_tree_job(spark, tables_dir)
    path = new_subdir(spark, "tree-model")
    save(model, path)
    return score(load(path), scoring_rows(spark, tables_dir), ["file_name", "line_no"])


def tree_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a fitted tree, reload it and compare its predictions with the original's on
    every training and scoring row."""
    _run, _leaves, model, _train = fit_tree_job(spark, tables_dir)
    path = new_subdir(spark, "tree-model")
    save(model, path)
    everything = rows(spark, tables_dir)
    a = score(model, everything, ["file_name", "line_no"]).withColumnRenamed("predicted_label", "a")
    b = score(load(path), everything, ["file_name", "line_no"]).withColumnRenamed("predicted_label", "b")
    j = a.join(b, ["file_name", "line_no"], "full")
    same = F.col("a").eqNullSafe(F.col("b"))
    return j.agg(F.lit("decision_tree").alias("model"), F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(same, 1)).alias("n_identical")).withColumn(
        "identical", F.col("n_rows") == F.col("n_identical"))


def read_labelled_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, label, f1 ... f4`` of headerless CSV files in folders ``file_name=<name>``."""
    schema = ", ".join(["label string", *[f"{f} double" for f in FEATURES]])
    lines = numbered_lines(spark, folder, "file_name")
    return lines.select("file_name", "line_no", F.from_csv("line", schema).alias("r")).select("file_name", "line_no", "r.*")


def tree_holdout(table: DataFrame, stride: int = 50, offset: int = 40) -> DataFrame:
    """``file_name, line_no, label, prediction`` of complete rows that the tree has not seen.

    Held out are the lines from position ``offset`` on of every ``stride`` lines, except the
    last such line of a file. The tree is saved, and its reloaded copy predicts.
    """
    table = settle(table, "labelled-rows")
    if table.isEmpty():
        raise ValueError("the folder holds no rows")
    drawn = F.pmod(F.col("line_no") - 1, F.lit(stride)) >= offset
    last = table.groupBy("file_name").agg(F.max(F.when(drawn, F.col("line_no"))).alias("last"))
    table = join_by_block(table, last, ["file_name"], "line_no")
    held = drawn & (F.col("line_no") < F.col("last"))
    path = new_subdir(table.sparkSession, "tree-model")
    save(fit_tree(table.where(~held & complete()), "label", FEATURES), path)
    return score(load(path), table.where(held & complete()), ["file_name", "line_no", "label"]) \
        .withColumnRenamed("predicted_label", "prediction")


def compare_budgets(budgets: DataFrame, fitting: DataFrame, unseen: DataFrame, folder: str) -> DataFrame:
    """``run_id, max_leaf_nodes, leaves, fit_errors, n_holdout, holdout_accuracy`` for each row of ``budgets``.

    All trees are beginnings of one, grown best split first up to the largest budget. Each is saved
    in ``folder`` and read again to predict the ``unseen`` rows; both tables have ``label`` and the features.
    """
    spark = budgets.sparkSession
    sizes = [r[0] for r in budgets.select("max_leaf_nodes").distinct().collect()]
    schema = "max_leaf_nodes int, leaves int, fit_errors long, n_holdout long, holdout_accuracy double"
    found = []
    if sizes:
        vectors = [t.select("label", F.array(*FEATURES).alias("features")) for t in (fitting, unseen)]
        tree = grow_tree(vectors[0], max(sizes))
        for size in sorted(sizes):
            save_nodes(spark, tree.cut(size), f"{folder}/max_leaf_nodes={size}")
            hits = predict_leaves(spark.read.parquet(f"{folder}/max_leaf_nodes={size}"), vectors[1])
            n, right = hits.agg(F.count(F.lit(1)), F.avg((F.col("label") == F.col("predicted_label")).cast("double"))).first()
            found.append((size, *tree.cut(size).score(), n, right))
    return budgets.join(F.broadcast(spark.createDataFrame(found, schema)), "max_leaf_nodes").select("run_id", *[c.split()[0] for c in schema.split(", ")])


def tabular_budget_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tree within the leaf budget of every submitted run, tried on rows that it has not seen."""
    from sparkcast.plans.runs import tree_settings
    budgets = tree_settings(read_table(spark, tables_dir, "training_runs")).where(F.col("max_leaf_nodes").isNotNull())
    held = tabular_take_blocks(spark, tables_dir).select("file_name", "line_no", F.lit(True).alias("held"))
    table = settle(training_rows(spark, tables_dir).where(complete()).join(held, ["file_name", "line_no"], "left"), "labelled-rows")
    return compare_budgets(budgets.select("run_id", "max_leaf_nodes"), table.where(F.col("held").isNull()), table.where("held"),
                           new_subdir(spark, "trees"))
