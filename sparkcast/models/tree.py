"""Decision trees with MLlib: fitting with a leaf budget, saving, loading and scoring."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame


def depth_for_leaves(max_leaf_nodes: int | None) -> int:
    """MLlib bounds depth, not leaves: depth floor(log2(leaves)) never exceeds the budget.
    Without a budget the tree may grow to MLlib's deepest setting."""
    if max_leaf_nodes is None:
        return 30
    return max(1, min(30, int(math.floor(math.log2(max_leaf_nodes)))))


def fit_tree(df: DataFrame, label: str, features: list[str], max_leaf_nodes: int | None = None,
             seed: int = 0) -> PipelineModel:
    """Pipeline: label indexer, feature assembler, tree, and index-to-label for predictions."""
    idx = StringIndexer(inputCol=label, outputCol="_label_idx", handleInvalid="skip", stringOrderType="alphabetAsc")
    asm = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep")
    tree = DecisionTreeClassifier(labelCol="_label_idx", featuresCol="_features", predictionCol="_pred_idx",
                                  maxDepth=depth_for_leaves(max_leaf_nodes), seed=seed)
    idx_model = idx.fit(df)
    back = IndexToString(inputCol="_pred_idx", outputCol="predicted_label", labels=idx_model.labels)
    return Pipeline(stages=[idx_model, asm, tree, back]).fit(df)


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """One predicted label per input row (rows without a label are scored too)."""
    asm, tree, back = model.stages[1], model.stages[2], model.stages[3]
    out = back.transform(tree.transform(asm.transform(df)))
    return out.select(*keep, "predicted_label")


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
