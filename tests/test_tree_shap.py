"""Shapley values of trees against their definition, over all subsets of variables."""

from itertools import combinations
from math import factorial

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from surveylake.operators import tree_shap

# Two indicators of one coded variable, and two numbers.
SLOTS = [("job", "1"), ("job", "2"), ("age", None), ("hours", None)]


@pytest.fixture(scope="module")
def records(spark):
    rng = np.random.default_rng(3)
    job, age, hours = rng.integers(0, 3, 300), rng.integers(14, 70, 300), rng.normal(40, 9, 300)
    label = (job == 1) ^ (age > 30) | (hours > 50) & (rng.random(300) > 0.2)
    rows = [(i, float(y), Vectors.dense([j == 1, j == 2, a, h])) for i, (y, j, a, h) in enumerate(zip(label, job, age, hours))]
    return spark.createDataFrame(rows, ["id", "label", "features"])


def known_mean(nodes, node, x, known, boosted):
    """Score of a tree where only the variables in ``known`` are; other splits are passed in proportion."""
    if node.leftChild < 0:
        return node.prediction if boosted else node.impurityStats[1] / sum(node.impurityStats)
    left, right = nodes[node.leftChild], nodes[node.rightChild]
    below = [known_mean(nodes, child, x, known, boosted) for child in (left, right)]
    if SLOTS[node.split.featureIndex][0] in known:
        return below[int(x[node.split.featureIndex] > node.split.leftCategoriesOrThreshold[0])]
    return (below[0] * left.rawCount + below[1] * right.rawCount) / node.rawCount


@pytest.mark.parametrize("boosted", [False, True])
def test_attributions_match_the_definition(spark, records, tmp_path, boosted):
    estimator = GBTClassifier(maxIter=4, maxDepth=4, seed=1) if boosted else RandomForestClassifier(numTrees=5, maxDepth=5, seed=1)
    model = estimator.fit(records)
    paths = tree_shap.leaf_paths(spark, model, SLOTS, str(tmp_path / "model"))
    some = records.where("id < 12")
    found = {(r["id"], r["variable"]): r["phi"] for r in tree_shap.attributions(some, paths, ["id"]).collect()}

    trees = {}
    for row in spark.read.parquet(str(tmp_path / "model" / "data")).collect():
        trees.setdefault(row.treeID, {})[row.nodeData.id] = row.nodeData
    weights = [2 * w for w in model.treeWeights] if boosted else [1 / 5] * 5
    names = ["job", "age", "hours"]
    for record in some.collect():
        score = {
            known: sum(w * known_mean(trees[t], trees[t][0], record.features, known, boosted) for t, w in enumerate(weights))
            for n in range(4) for known in map(frozenset, combinations(names, n))
        }
        for name in names:
            want = sum(
                factorial(len(s)) * factorial(2 - len(s)) / 6 * (score[s | {name}] - score[s]) for s in score if name not in s
            )
            assert found[record.id, name] == pytest.approx(want, abs=1e-12)
        assert paths.base == pytest.approx(score[frozenset()])


@pytest.mark.parametrize("boosted", [False, True])
def test_attributions_add_up_to_the_score(spark, records, tmp_path, boosted):
    model = (GBTClassifier(maxIter=6) if boosted else RandomForestClassifier(maxDepth=8)).fit(records)
    paths = tree_shap.leaf_paths(spark, model, SLOTS, str(tmp_path / "model"))
    sums = tree_shap.attributions(records, paths, ["id"]).groupBy("id").agg(F.sum("phi").alias("phi"))
    p = vector_to_array("probability")[1]
    scored = model.transform(records).select("id", (F.log(p / (1 - p)) if boosted else p).alias("score"))
    worst = sums.join(scored, "id").agg(F.max(F.abs(F.col("phi") + paths.base - F.col("score")))).first()[0]
    assert worst < 1e-9
