"""Trees with a leaf budget against a plain search that tries every split."""

from __future__ import annotations

from random import Random

import pytest

from sparkcast.models.best_first import grow_tree, predict_leaves, save_nodes
from sparkcast.session import new_subdir


def impurity(rows):
    labels = [r[0] for r in rows]
    return len(rows) - sum(labels.count(x) ** 2 for x in {*labels}) / len(rows)


def plain_tree(rows, most):
    """Leaves as lists of rows, always making the best split of all."""
    leaves = [rows]
    while len(leaves) < most:
        tries = []
        for k, leaf in enumerate(leaves):
            for f in range(2):
                values = sorted({r[1][f] for r in leaf})
                for a, b in zip(values, values[1:]):
                    t = (a + b) / 2
                    sides = [r for r in leaf if r[1][f] <= t], [r for r in leaf if r[1][f] > t]
                    tries.append((-round(impurity(leaf) - sum(map(impurity, sides)), 8), k, f, t, sides))
        best = min(tries, key=lambda x: x[:4], default=(0,))
        if best[0] >= 0:
            break
        leaves = leaves[:best[1]] + leaves[best[1] + 1:] + list(best[4])
    return leaves


@pytest.mark.parametrize("most", [1, 2, 5, 9, 100])
def test_tree_equals_plain_best_first_search(spark, most):
    rng = Random(1)
    rows = [(rng.choice("aab") if x > 3 else "c" if y > 5 else "b", [float(x), float(y)])
            for x, y in ((rng.randint(0, 9), rng.randint(0, 9)) for _ in range(60))]
    want = plain_tree(rows, most)
    data = spark.createDataFrame(rows, "label string, features array<double>").repartition(3)
    tree = grow_tree(data, 100).cut(most)
    errors = sum(len(x) - max([r[0] for r in x].count(c) for c in "abc") for x in want)
    assert tree.score() == (len(want), errors) and len(want) <= most
    path = new_subdir(spark, "tree")
    save_nodes(spark, tree, path)
    label = {tuple(r[1]): min("abc", key=lambda c, x=x: (-[r[0] for r in x].count(c), c)) for x in want for r in x}
    got = predict_leaves(spark.read.parquet(path), data).collect()
    assert len(got) == len(rows) and all(r["predicted_label"] == label[tuple(r["features"])] for r in got)
