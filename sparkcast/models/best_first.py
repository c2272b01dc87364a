"""Decision trees that grow best split first, up to a number of leaves.

The rows stay in Spark. For each leaf and feature, labels are counted by value and summed up in the
order of the values, which gives the impurity of every possible split. The driver only sees one
best split a leaf and picks which leaf to split next. A leaf's best split doesn't depend on the
others, so the leaves that may still be split are tried together, in about as many jobs as the tree is deep.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkcast.session import settle

NODES = "node int, feature int, threshold double, left int, right int, label string"


@dataclass
class Node:
    """Rows by label. ``split`` is the best one: how much it lowers the impurity, feature and
    threshold, or () if none does, or None if not tried yet. ``below`` are its two nodes once rows were parted."""

    counts: dict[str, int]
    split: tuple | None = None
    below: tuple[int, int] | None = None

    @property
    def label(self) -> str | None:
        return min(self.counts, key=lambda k: (-self.counts[k], k), default=None)


@dataclass
class Tree:
    """``order`` has the nodes that were split, in that order; a smaller budget stops earlier."""

    nodes: list[Node]
    order: list[int] = field(default_factory=list)

    def cut(self, most_leaves: int) -> Tree:
        return Tree(self.nodes, self.order[:most_leaves - 1])

    def leaves(self) -> list[int]:
        """Leaves, in the order in which they were made."""
        found = [0]
        for k in self.order:
            found.remove(k)
            found += self.nodes[k].below
        return found

    def score(self) -> tuple[int, int]:
        """Number of leaves, and of fitted rows that they predict wrongly."""
        leaves = [self.nodes[k].counts.values() for k in self.leaves()]
        return len(leaves), sum(sum(c) - max(c, default=0) for c in leaves)


def best_splits(rows: DataFrame, labels: list[str]) -> dict[int, tuple]:
    """For each ``leaf`` of ``rows`` (``leaf, label, features``) the split that most lowers the sum of
    rows times Gini impurity; ties go to the lower feature, then the lower threshold.

    Values are cut into ranges that are summed up apart, each starting from the totals of those before it.
    """
    counts = [f"c{i}" for i in range(len(labels))]
    group = ["leaf", "feature"]
    values = rows.select("leaf", "label", F.posexplode("features").alias("feature", "value")).groupBy(*group, "value").agg(
        *[F.count(F.when(F.col("label") == name, 1)).alias(c) for c, name in zip(counts, labels)])
    values = settle(values.repartitionByRange(*group, "value").withColumn("part", F.spark_partition_id()), "tree-values")
    parts = values.groupBy(*group, "part").agg(F.min("value").alias("first"), *[F.sum(c).alias(c) for c in counts])
    w = Window.partitionBy(*group)
    before = w.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*group, "part", F.lead("first").over(w.orderBy("part")).alias("following"),
                         *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"before_{c}") for c in counts],
                         *[F.sum(c).over(w).alias(f"all_{c}") for c in counts])
    inside = Window.partitionBy(*group, "part").orderBy("value")
    d = values.select(*group, "part", "value", F.lead("value").over(inside).alias("next"),
                      *[F.sum(c).over(inside).alias(c) for c in counts]).join(parts, [*group, "part"])
    left = [F.col(c) + F.col(f"before_{c}") for c in counts]
    right = [F.col(f"all_{c}") - x for c, x in zip(counts, left)]
    every = [F.col(f"all_{c}") for c in counts]

    def purity(side: list) -> F.Column:
        return sum((x * x for x in side), F.lit(0)) / sum(side, F.lit(0))

    following = F.coalesce("next", "following")
    d = d.where(following.isNotNull()).select(
        "leaf", "feature", F.round(purity(left) + purity(right) - purity(every), 8).alias("gain"),
        (F.col("value") + (following - F.col("value")) / 2).alias("threshold"))
    best = F.min(F.struct((-F.col("gain")).alias("loss"), "feature", "threshold")).alias("best")
    return {r["leaf"]: (-r["best"]["loss"], r["best"]["feature"], r["best"]["threshold"])
            for r in d.where("gain > 0").groupBy("leaf").agg(best).collect()}


def part_rows(rows: DataFrame, splits: DataFrame) -> DataFrame:
    """``rows`` with ``leaf`` moved on to the left or right node of its split, if it has one."""
    d = rows.join(F.broadcast(splits), rows["leaf"] == F.col("node"), "left")
    low = F.get("features", F.col("feature")) <= F.col("threshold")
    return d.withColumn("leaf", F.when(F.col("feature").isNull(), F.col("leaf")).when(low, F.col("left")).otherwise(F.col("right"))) \
        .select(*rows.columns)


def grow_tree(rows: DataFrame, most_leaves: int) -> Tree:
    """Grow a tree on ``rows`` (``label, features``, none null). Of equally good splits, the leaf made earlier is
    split first, the left of two before the right."""
    spark = rows.sparkSession
    rows = settle(rows.select("label", "features", F.lit(0).alias("leaf")), "tree-rows")
    tree = Tree([Node({r["label"]: r["count"] for r in rows.groupBy("label").count().collect()})])
    labels = sorted(tree.nodes[0].counts)
    made, open_ = [0], [0]  # current leaves; leaves of the rows as far as they are parted
    while len(made) < most_leaves:
        if any(tree.nodes[k].split is None for k in made):
            untried = [k for k in open_ if tree.nodes[k].split is None]
            found = best_splits(rows.where(F.col("leaf").isin(untried)), labels)
            for k in untried:
                tree.nodes[k].split = found.get(k, ())
        best = max((k for k in made if tree.nodes[k].split), key=lambda k: (tree.nodes[k].split[0], -made.index(k)), default=None)
        if best is None:
            break
        if tree.nodes[best].below is None:
            likely = sorted((k for k in open_ if tree.nodes[k].split), key=lambda k: -tree.nodes[k].split[0])
            likely = {best, *likely[:most_leaves - len(made)]}
            for k in sorted(likely):
                tree.nodes[k].below = len(tree.nodes), len(tree.nodes) + 1
                tree.nodes += [Node({}), Node({})]
            rows = settle(part_rows(rows, node_table(spark, tree, likely)), "tree-rows")
            open_ = [k for k in open_ if k not in likely] + [b for k in sorted(likely) for b in tree.nodes[k].below]
            for r in rows.groupBy("leaf", "label").count().collect():
                tree.nodes[r["leaf"]].counts[r["label"]] = r["count"]
        made.remove(best)
        made += tree.nodes[best].below
        tree.order.append(best)
    return tree


def node_table(spark: SparkSession, tree: Tree, inner) -> DataFrame:
    """The splits of the ``inner`` nodes as a table."""
    rows = [(k, *tree.nodes[k].split[1:], *tree.nodes[k].below, None) for k in sorted(inner)]
    return spark.createDataFrame(rows, NODES).drop("label")


def save_nodes(spark: SparkSession, tree: Tree, path: str) -> None:
    """Write a tree as a small table: splits of its inner nodes, labels of its leaves."""
    inner = [(k, *tree.nodes[k].split[1:], *tree.nodes[k].below, None) for k in tree.order]
    leaves = [(k, None, None, None, None, tree.nodes[k].label) for k in tree.leaves()]
    spark.createDataFrame(inner + leaves, NODES).coalesce(1).write.parquet(path)


def predict_leaves(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (with ``features``) and the ``predicted_label`` of a saved tree. Rows go down the tree one level a step."""
    inner = {r["node"]: (r["left"], r["right"]) for r in nodes.where("feature is not null").collect()}
    d, level = rows.withColumn("leaf", F.lit(0)), [0]
    while level := [b for k in level if k in inner for b in inner[k]]:
        d = part_rows(d, nodes.drop("label"))
    labels = nodes.where("feature is null").select(F.col("node").alias("leaf"), F.col("label").alias("predicted_label"))
    return d.join(F.broadcast(labels), "leaf").drop("leaf")
