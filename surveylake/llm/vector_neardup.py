"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least c lie within epsilon = sqrt(2 - 2c) of
each other. They are sorted by the cells of a grid of that width over their
leading principal dimensions and cut into blocks. Pairs of blocks are joined
recursively: intervals of the order that lie further apart than epsilon are
skipped, others are halved, and short ones compared by a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.llm.components import connected_components, least_reached
from surveylake.llm.vector_blocks import pack, unpack, usable
from surveylake.llm.work import bounded_sample, read_corpus, written

LEAST_COSINE = 0.9
DIMENSIONS = 8
AXES_SAMPLE = 4000
BLOCK_ROWS = 4096
LEAF_ROWS = 1024
# Products in single precision are this close to the exact ones.
SINGLE_ERROR = 1e-5


def principal_axes(vectors: list[list[float]], dimensions: int = DIMENSIONS) -> np.ndarray:
    """Leading principal axes as columns. Any orthonormal axes give right results, these skip the most."""
    width = max(map(len, vectors), default=1)
    matrix = np.array([v + [0.0] * (width - len(v)) for v in vectors]).reshape(-1, width)
    return np.linalg.eigh(matrix.T @ matrix)[1][:, ::-1][:, :dimensions]


def _apart(a: np.ndarray, b: np.ndarray) -> float:
    """Distance of the boxes around two sets of points."""
    gaps = np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0))
    return float(np.sqrt((np.maximum(gaps, 0) ** 2).sum()))


def _intervals(a: np.ndarray, b: np.ndarray, epsilon: float, same: bool) -> Iterator[tuple[slice, slice]]:
    """Pairs of short intervals of two sorted blocks that may hold points within epsilon."""
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, m = todo.pop()
        if (same and m <= i) or _apart(a[i:j], b[k:m]) > epsilon:
            continue
        if j - i <= LEAF_ROWS and m - k <= LEAF_ROWS:
            yield slice(i, j), slice(k, m)
            continue
        left = [(i, j)] if j - i <= LEAF_ROWS else [(i, (i + j) // 2), ((i + j) // 2, j)]
        right = [(k, m)] if m - k <= LEAF_ROWS else [(k, (k + m) // 2), ((k + m) // 2, m)]
        todo += [(*x, *y) for x in left for y in right]


def join_blocks(pairs: DataFrame, axes: np.ndarray, least_cosine: float) -> DataFrame:
    """Rows (node, links, linked_to) from pairs of blocks of unit vectors.

    ``links`` of a node add up to its linked vectors, weighted by their copies;
    the edges to ``linked_to`` connect the same nodes as all links do.
    """
    epsilon = np.sqrt(max(0.0, 2 - 2 * least_cosine)) + SINGLE_ERROR

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                (a_ids, a), (b_ids, b) = unpack(pair.ids, pair.matrix), unpack(pair.other_ids, pair.other_matrix)
                same = pair.block == pair.other
                # The last column holds the number of copies.
                a_copies, b_copies, a, b = a[:, -1], b[:, -1], a[:, :-1], b[:, :-1]
                a_single, b_single = a.astype(np.float32), b.astype(np.float32)
                for i, j in _intervals(a @ axes, b @ axes, epsilon, same):
                    if not (a_single[i] @ b_single[j].T >= least_cosine - SINGLE_ERROR).any():
                        continue
                    row, column = np.nonzero(a[i] @ b[j].T >= least_cosine)
                    row, column = row + i.start, column + j.start
                    if same:
                        row, column = row[row < column], column[row < column]
                    ids = np.concatenate([a_ids[row], b_ids[column]])
                    nodes, at = np.unique(ids, return_inverse=True)
                    links = np.bincount(at, np.concatenate([b_copies[column], a_copies[row]]), len(nodes))
                    _, least = least_reached(a_ids[row], b_ids[column])
                    yield pd.DataFrame({"node": nodes, "links": links.astype(np.int64), "linked_to": least})

    return pairs.mapInPandas(run, "node long, links long, linked_to long")


def find_near_duplicates(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    ``n_links`` counts the other rows at a cosine of ``least_cosine`` or more,
    ``component_id`` is the smallest vec_id that links reach, and ``kept`` marks the
    row of that id. Equal vectors are compared once. Vectors that are null, zero or
    hold null or non-finite components have no links; shorter ones count as
    filled up with zeros.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    rows = vectors.select("vec_id", F.when(usable("embedding"), vector).alias("vector"))
    rows = rows.select("vec_id", F.when((length > 0) & (length < float("inf")), F.transform("vector", lambda x: x / length)).alias("vector"))
    rows = written(rows)
    classes = rows.where("vector is not null").groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("vec_id"))
    classes = written(classes.withColumn("node", F.monotonically_increasing_id()))
    width = classes.agg(F.max(F.size("vector"))).first()[0] or 1
    filled = F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), width)), 1, width)
    axes = principal_axes([r["vector"] for r in bounded_sample(classes, "node", AXES_SAMPLE).select(filled.alias("vector")).collect()])

    def dot(axis: np.ndarray) -> Column:
        products = F.zip_with("vector", F.array(*(F.lit(float(x)) for x in axis)), lambda x, y: x * y)
        return F.aggregate(products, F.lit(0.0), lambda s, x: s + x)

    epsilon = float(np.sqrt(max(1e-12, 2 - 2 * least_cosine)))
    placed = classes.select("node", "copies", filled.alias("vector"))
    placed = placed.withColumn("cells", F.array(*(F.floor(dot(axis) / epsilon) for axis in axes.T)))
    n = max(1, -(-classes.count() // BLOCK_ROWS))
    placed = placed.repartitionByRange(n, "cells", "node").sortWithinPartitions("cells", "node")
    blocks = written(pack(placed.select(F.col("node").alias("id"), F.concat("vector", F.array(F.col("copies").cast("double"))).alias("vector"))))
    first = written(_first_cells(blocks, axes[:, 0], epsilon))
    near = first.select(F.col("block").alias("other"), F.explode(F.array(*(F.col("cell") + i for i in (-1, 0, 1)))).alias("cell"))
    pairs = first.join(near, "cell").where("block <= other").select("block", "other").distinct()
    others = blocks.toDF("other", "other_ids", "other_matrix")
    found = written(join_blocks(pairs.repartition("block", "other").join(blocks, "block").join(others, "other"), axes, least_cosine))
    groups = connected_components(found.select("node", "linked_to"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = classes.join(links, "node", "left").join(groups, "node", "left")
    named = written(named.withColumn("component", F.coalesce("component", "node")))
    least = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = named.join(least, "component").select("vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _first_cells(blocks: DataFrame, axis: np.ndarray, epsilon: float) -> DataFrame:
    """The cells along the first axis that each block has points in."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                cells = np.unique(np.floor(unpack(row.ids, row.matrix)[1][:, :-1] @ axis / epsilon))
                yield pd.DataFrame({"block": row.block, "cell": cells.astype(np.int64)})

    return blocks.mapInPandas(run, "block int, cell long")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return find_near_duplicates(read_corpus(spark, tables_dir, "embeddings", "vec_id", "embedding"))
