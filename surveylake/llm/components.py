"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.llm.work import written

# So many edges (32 MB) are finished by one task.
FEW_EDGES = 1 << 21


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, its smallest reachable node, for each node with an edge.

    ``edges`` has two long columns, the ends; loops and repeated edges do no
    harm. Each round links the neighbours of every node to their smallest one,
    first the larger neighbours, then the smaller. The edges never grow in
    number and end as stars around each component's smallest node, after a
    number of rounds that grows with the logarithm of the longest chain. As soon as
    there are at most ``FEW_EDGES``, one task does the rest.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = written(edges.where("high <> low").distinct())
    before = None
    while (now := _fingerprint(edges)) != before:
        if now[0] <= FEW_EDGES:
            return written(edges.coalesce(1).mapInArrow(_finish, "node long, component long"))
        edges, before = written(_small_star(_large_star(edges))), now
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(edges.select("low", "low").distinct())


def least_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links between ``a`` and ``b``, each with the smallest node that links reach."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while (unequal := least[a] != least[b]).any():
        # Links between groups hang the group with the higher name below the lower one; then all names are looked up to the end.
        a, b = a[unequal], b[unequal]
        np.minimum.at(least, np.maximum(least[a], least[b]), np.minimum(least[a], least[b]))
        while (least != least[least]).any():
            least = least[least]
    return nodes, nodes[least]


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [batch for batch in batches if batch.num_rows]
    if edges:
        columns = (np.concatenate([batch.column(i).to_numpy() for batch in edges]) for i in (0, 1))
        found = least_reached(*columns)
        for i in range(0, len(found[0]), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(c[i : i + (1 << 16)]) for c in found], ["node", "component"])


def _fingerprint(edges: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), total).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    linked = both.where("other > node").join(least, "node")
    return linked.select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    linked = edges.join(least, "high").where("low <> least").select("low", "least")
    return linked.union(least.select("high", "least")).toDF("high", "low").distinct()
