"""Exact Shapley values of tree ensembles, one pass over the records.

A record's score with only some variables known is the mean over the training
rows that reach each leaf when splits on unknown variables are passed in
proportion. A leaf then contributes a product over the variables on its path,
and the Shapley sum over all subsets of a product is an integral over one
number, which a few points give exactly (Gauss-Legendre). All indicators of a
coded variable count as that variable.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

ROWS_AT_ONCE = 64


@dataclass(frozen=True)
class LeafPaths:
    """All leaves of an ensemble. A pair is a leaf with a variable on its path;
    it holds the ranges in which the variable's features lead to the leaf."""

    variables: tuple[str, ...]
    base: float
    values: np.ndarray  # of each leaf
    first_pairs: np.ndarray  # of each leaf
    pair_variables: np.ndarray
    shares: np.ndarray  # training rows that go on towards the leaf at the pair's splits
    first_ranges: np.ndarray  # of each pair
    features: np.ndarray  # of each range
    above: np.ndarray
    up_to: np.ndarray

    def attribute(self, rows: np.ndarray) -> np.ndarray:
        """Shapley values of feature vectors: a row each, a column for each variable."""
        found = np.zeros((len(rows), len(self.variables)))
        if not len(self.pair_variables):
            return found
        x = rows[:, self.features]
        known = np.logical_and.reduceat((x > self.above) & (x <= self.up_to), self.first_ranges, axis=1).astype(float)
        pairs = np.diff(np.append(self.first_pairs, len(self.pair_variables)))
        of_variable = np.eye(len(self.variables))[self.pair_variables]
        points, weights = np.polynomial.legendre.leggauss(pairs.max() // 2 + 1)
        total = np.zeros_like(known)
        for t, weight in zip((points + 1) / 2, weights / 2):
            factors = self.shares * (1 - t) + known * t
            total += weight * np.repeat(np.multiply.reduceat(factors, self.first_pairs, axis=1), pairs, axis=1) / factors
        return (total * (known - self.shares) * np.repeat(self.values, pairs)) @ of_variable


def _sides(split: Row) -> tuple[int, tuple[float, float], tuple[float, float]]:
    """Feature of a split and the ranges that go left and right."""
    low, high = (-np.inf, 0.5), (0.5, np.inf)
    limits = list(split["leftCategoriesOrThreshold"])
    if split["numCategories"] == -1:
        low, high = (-np.inf, limits[0]), (limits[0], np.inf)
    elif split["numCategories"] != 2:
        raise ValueError("splits on more than two categories are not supported; use indicators")
    elif limits == [1.0]:
        low, high = high, low
    return split["featureIndex"], low, high


def leaf_paths(spark: SparkSession, model, slots: Sequence[tuple[str, str | None]], path: str) -> LeafPaths:
    """Paths of a fitted random forest (its probability of class 1) or of gradient-boosted trees (its log-odds).

    ``slots`` names each feature's variable. The model is saved at ``path``,
    replacing an older one, and its nodes are read from there.
    """
    model.write().overwrite().save(path)
    boosted = isinstance(model, GBTClassificationModel)
    trees: dict[int, dict[int, Row]] = {}
    for row in spark.read.parquet(f"{path}/data").collect():
        trees.setdefault(row["treeID"], {})[row["nodeData"]["id"]] = row["nodeData"]
    tree_weights = [2 * w for w in model.treeWeights] if boosted else [1 / len(model.treeWeights)] * len(model.treeWeights)
    variables = tuple(dict.fromkeys(name for name, _ in slots))
    number = {name: i for i, name in enumerate(variables)}
    base, values, first_pairs, pair_variables, shares, first_ranges, ranges = 0.0, [], [], [], [], [], []
    for tree, nodes in trees.items():
        todo = [(nodes[0], {})]
        while todo:
            node, on_path = todo.pop()
            if node["leftChild"] >= 0:
                feature, *sides = _sides(node["split"])
                variable = number[slots[feature][0]]
                for child, (above, up_to) in zip((nodes[node["leftChild"]], nodes[node["rightChild"]]), sides):
                    share, limits = on_path.get(variable, (1.0, {}))
                    before = limits.get(feature, (-np.inf, np.inf))
                    limits = limits | {feature: (max(above, before[0]), min(up_to, before[1]))}
                    todo.append((child, on_path | {variable: (share * child["rawCount"] / node["rawCount"], limits)}))
                continue
            stats = node["impurityStats"]
            value = tree_weights[tree] * (node["prediction"] if boosted else stats[1] / sum(stats))
            base += value * float(np.prod([share for share, _ in on_path.values()]))
            if on_path:
                values.append(value)
                first_pairs.append(len(pair_variables))
            for variable, (share, limits) in on_path.items():
                pair_variables.append(variable)
                shares.append(share)
                first_ranges.append(len(ranges))
                ranges += [(feature, *limit) for feature, limit in limits.items()]
    whole = lambda numbers: np.array(numbers, np.int64)
    features, above, up_to = zip(*ranges) if ranges else ((), (), ())
    return LeafPaths(
        variables, base, np.array(values), whole(first_pairs), whole(pair_variables), np.array(shares), whole(first_ranges),
        whole(features), np.array(above), np.array(up_to),
    )


def attributions(df: DataFrame, paths: LeafPaths, keep: Sequence[str]) -> DataFrame:
    """One row per record of ``df`` (with ``features``) and variable: the columns ``keep``, variable, phi.

    A record's values add up to its score minus ``paths.base``.
    """
    rows = df.select(*keep, vector_to_array("features").alias("_features"))
    shared = df.sparkSession.sparkContext.broadcast(paths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            vectors = batch["_features"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            phi = shared.value.attribute(vectors)
            ends = np.arange(len(phi) + 1, dtype=np.int32) * phi.shape[1]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.ListArray.from_arrays(ends, phi.reshape(-1))], [*keep, "_phi"])

    schema = StructType([*(rows.schema[c] for c in keep), StructField("_phi", ArrayType(DoubleType()))])
    names = F.array(*map(F.lit, paths.variables))
    found = rows.mapInArrow(run, schema).select(*keep, F.explode(F.arrays_zip(names.alias("variable"), F.col("_phi").alias("phi"))).alias("_a"))
    return found.select(*keep, "_a.variable", "_a.phi")
