"""Clusters of vectors around centroids, in whole numbers, with most distances skipped.

Vectors are rotated to their principal axes. Only the leading coordinates are
kept, with the length of the rest. The squared distance of the leading coordinates plus the
squared difference of the rests' lengths is never more than a squared
distance, so most centroids are ruled out by it. The others are compared in
integers, and results don't depend on rounding or on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.llm.vector_blocks import usable
from surveylake.llm.work import read_corpus, written

SCALE = 64
WIDTH = 64
CLUSTERS = 16
ROUNDS = 3
LEADING = 8
# Components end here, so that squared distances fit into 64 bits; at a scale of 64 that is about two million.
LIMIT = 1 << 27
# Relative error allowed for in the bound.
SLACK = 1e-9


def whole_vectors(vectors: DataFrame, scale: int = SCALE, width: int = WIDTH) -> DataFrame:
    """Columns vec_id, vector (whole numbers) of the rows of ``vectors`` (vec_id, embedding) that can be clustered.

    Those are vectors of ``width`` components without null, infinite or NaN ones.
    """
    number = lambda x: F.least(F.greatest(F.floor(F.lit(scale) * x.cast("double")), F.lit(-LIMIT)), F.lit(LIMIT))
    sound = usable("embedding") & (F.size("embedding") == width)
    return vectors.where(sound).select("vec_id", F.transform("embedding", number).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS) -> np.ndarray:
    """The vectors whose ids have the smallest digests, as rows; all vectors, if there are fewer."""
    digest = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def principal_axes(vectors: DataFrame, width: int, leading: int = LEADING) -> np.ndarray:
    """Leading principal axes of all vectors as columns. Results don't depend on them, only the time does."""
    if vectors.limit(2).count() < 2:
        return np.eye(width)[:, :leading]
    points = vectors.select(array_to_vector(F.col("vector").cast("array<double>")).alias("point"))
    axes = PCA(k=min(leading, width), inputCol="point", outputCol="rotated").fit(points).pc.toArray()
    return np.linalg.qr(np.nan_to_num(axes))[0]


def rotate(vectors: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates of the rows, and the length of what they leave out."""
    leading = vectors @ axes
    return leading, np.linalg.norm(vectors - leading @ axes.T, axis=1)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def with_rotation(vectors: DataFrame, axes: np.ndarray) -> DataFrame:
    """``vectors`` (vec_id, vector) with the columns ``leading`` and ``rest``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leading, rest = rotate(_matrix(batch["vector"]).astype(float), axes)
                ends = np.arange(len(rest) + 1, dtype=np.int32) * leading.shape[1]
                columns = [batch["vec_id"], batch["vector"], pa.ListArray.from_arrays(ends, leading.reshape(-1)), pa.array(rest)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "leading", "rest"])

    return vectors.mapInArrow(run, "vec_id long, vector array<long>, leading array<double>, rest double")


def nearest(vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each row's nearest centroid; the first of several."""
    their_leading, their_rest = rotate(centroids.astype(float), axes)
    gaps = ((leading[:, None] - their_leading) ** 2).sum(axis=2) + (rest[:, None] - their_rest) ** 2
    sizes = (leading**2).sum(axis=1) + rest**2
    gaps -= SLACK * (sizes[:, None] + (centroids.astype(float) ** 2).sum(axis=1) + 1)
    best = gaps.argmin(axis=1)
    least = ((vectors - centroids[best]) ** 2).sum(axis=1)
    for number, centroid in enumerate(centroids):
        rows = np.nonzero(gaps[:, number] <= least)[0]
        distance = ((vectors[rows] - centroid) ** 2).sum(axis=1)
        nearer = (distance < least[rows]) | ((distance == least[rows]) & (number < best[rows]))
        best[rows[nearer]], least[rows[nearer]] = number, distance[nearer]
    return best.astype(np.int32), least


def _nearest_of(batch: pa.RecordBatch, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return nearest(_matrix(batch["vector"]), _matrix(batch["leading"]), batch["rest"].to_numpy(), centroids, axes)


def moved_centroids(rotated: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the rounded-down mean of the vectors nearest to it, if there are any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                best, _ = _nearest_of(batch, centroids, axes)
                counts += np.bincount(best, minlength=len(centroids))
                np.add.at(sums, best, _matrix(batch["vector"]))
        used = np.nonzero(counts)[0]
        ends = np.arange(len(used) + 1, dtype=np.int32) * centroids.shape[1]
        columns = [pa.array(used.astype(np.int32)), pa.array(counts[used]), pa.ListArray.from_arrays(ends, sums[used].reshape(-1))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "rows", "sums"])

    partial = rotated.mapInArrow(run, "cluster int, rows long, sums array<long>")
    totals = [F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")) for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for row in partial.groupBy("cluster").agg(F.sum("rows"), *totals).collect():
        moved[row[0]] = [int(total) // row[1] for total in row[2:]]
    return moved


def find_clusters(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, width: int = WIDTH) -> tuple[DataFrame, np.ndarray]:
    """Clusters of ``vectors`` (vec_id, embedding): a table vec_id, cluster, distance, and the centroids.

    Vectors that ``whole_vectors`` leaves out have no row. Repeated rows each have
    their own. ``distance`` is squared, and ties go to the smaller cluster. A cluster that loses all vectors keeps its centroid.
    """
    points = written(whole_vectors(vectors, scale, width))
    centroids = first_centroids(points, clusters)
    if not len(centroids):
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    axes = principal_axes(points, width)
    rotated = written(with_rotation(points, axes))
    for _ in range(rounds):
        centroids = moved_centroids(rotated, centroids, axes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch["vec_id"], *map(pa.array, _nearest_of(batch, centroids, axes))], ["vec_id", "cluster", "distance"])

    return rotated.mapInArrow(run, "vec_id long, cluster int, distance long"), centroids


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding with its distance, the sums of distances, and a digest of the centroid."""
    found, centroids = find_clusters(read_corpus(spark, tables_dir, "embeddings", "vec_id", "embedding"))
    found = written(found)
    sums = {r["cluster"]: int(r["total"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster([sums.get(i, 0) for i in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )
