"""Connected components of a graph that is never gathered in one place."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcast.session import settle


def spanning_links(links: DataFrame, most_nodes: int = 500_000) -> DataFrame:
    """Fewer links ``a, b`` with the same connected components.

    A task passes a link on only if it ties together what its earlier links left apart, so many
    links among few nodes shrink to less than one per node. A task that has met ``most_nodes``
    nodes forgets them and starts anew, which costs some links more and loses none.
    """
    def run(batches):
        above: dict = {}

        def top(x):
            while (up := above.setdefault(x, x)) != x:
                above[x] = x = above[up]
            return x

        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
                x, y = top(a), top(b)
                keep.append(x != y)
                above[x] = y
            yield batch.filter(pa.array(keep, pa.bool_()))
            if len(above) > most_nodes:
                above.clear()

    return links.select("a", "b").mapInArrow(run, links.select("a", "b").schema)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is its smallest node.

    Each round gives a node the smallest label among its neighbours, then the label of that
    label, which doubles how far labels have come. Minima are taken before rows are shuffled,
    so a node with very many links costs its task no more than others. Links to null and
    links of a node with itself join nothing; nodes that only such links name are returned alone.
    """
    links = links.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = settle(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = settle(both.groupBy(F.col("a").alias("node"))
                    .agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        step = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("root"))
        step = settle(step.join(jump, "component", "left")
                      .select("node", "old", F.least("component", "root").alias("component")), "labels")
        labels = step.select("node", "component")
        if step.where(F.col("old") != F.col("component")).isEmpty():
            return labels
