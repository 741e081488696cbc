"""Centroid clustering of integer vectors, with most centroids ruled out by an n-simplex projection.

A few vectors are pivots. They span a simplex, and the distances of any vector to them place that vector at
an apex above it: as many coordinates as there are pivots, whatever the length of the vectors. Two apexes bound
the true distance from below (both on the same side of the simplex) and from above (on opposite sides).
Apexes of vectors are stored once and serve all rounds. In each round a centroid whose lower bound
exceeds another one's upper bound is out; the rest are compared exactly, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.llm.common import table, written

#: Components are held within this range, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Share of the squared lengths by which bounds are widened, far above what rounding can add.
SLACK = 1e-6


class Simplex:
    """Pivots and the projection of vectors by their distances to them."""

    def __init__(self, vectors: np.ndarray, most: int):
        """Choose up to ``most`` pivots among ``vectors``: each next one is the farthest from the span of those before it."""
        moved = vectors.astype(float) - vectors[0]
        left = (moved ** 2).sum(axis=1)
        chosen, axes = [0], np.zeros((0, vectors.shape[1]))
        while len(chosen) < most and left.max() > 1e-3 * max(1.0, (moved ** 2).sum(axis=1).max()):
            chosen.append(int(left.argmax()))
            axis = moved[chosen[-1]] - axes.T @ (axes @ moved[chosen[-1]])
            axes = np.vstack([axes, axis / np.linalg.norm(axis)])
            left = np.maximum(0, left - (moved @ axes[-1]) ** 2)
        self.pivots = vectors[chosen]
        sides = moved[chosen[1:]]
        self.sides = (sides ** 2).sum(axis=1)
        self.solve = np.linalg.inv(np.linalg.cholesky(sides @ sides.T)) if len(sides) else np.zeros((0, 0))

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of coordinates per vector; the last is its height above the simplex."""
        distances = np.stack([squared_distances(vectors, p) for p in self.pivots], axis=1).astype(float)
        base = (distances[:, :1] + self.sides - distances[:, 1:]) / 2 @ self.solve.T
        height = np.sqrt(np.maximum(0, distances[:, 0] - (base ** 2).sum(axis=1)))
        return np.column_stack([base, height])


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to one point."""
    gap = vectors - point
    return np.einsum("ij,ij->i", gap, gap)


def possible(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each vector and centroid: may the centroid be the nearest one, by the bounds of their apexes?"""
    lengths = (apexes ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1)
    lower = lengths - 2 * apexes @ centres.T
    upper = lower + 4 * apexes[:, -1:] * centres[:, -1]
    return lower - SLACK * lengths <= (upper + SLACK * lengths).min(axis=1)[:, None]


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equally near ones the smallest number."""
    best, distance = np.zeros(len(vectors), np.int32), np.full(len(vectors), np.iinfo(np.int64).max)
    open_pairs = possible(apexes, centres)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_pairs[:, number])
        found = squared_distances(vectors[rows], centroid)
        closer = found < distance[rows]
        best[rows[closer]], distance[rows[closer]] = number, found[closer]
    return best, distance


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def whole_components(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))),
                                                            F.lit(float(-LARGEST)))).cast("int"))


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2,
                    pivots: int = 12, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    Vectors that are null, have another number of components than ``dimensions`` or a component that is null or
    not finite are left out; an empty table gives no rows. Components are multiplied by ``scale`` and rounded down.
    The first centroids are the vectors whose ids, hashed with ``seed``, come first; where ids repeat, the
    smaller vector does. With fewer vectors than ``clusters`` there are as many centroids as vectors. A round moves
    each centroid to the rounded-down mean of its vectors; one without vectors stays. Components beyond
    2**27 after scaling count as that number.

    Only centroids and their sums, ``clusters`` times ``dimensions`` numbers, go through the driver.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType.simpleString()
    vector = F.col(vector_col)
    full = (F.size(vector) == dimensions) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.filter(full).select(F.col(id_col).alias("vec_id"), whole_components(vector, scale).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = whole.orderBy(order, "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    simplex = Simplex(centroids, pivots)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_rows(batch.column("vector"), np.int64))
            ends = np.arange(len(apexes) + 1, dtype=np.int32) * apexes.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(apexes.ravel()))],
                                             ["vec_id", "vector", "apex"])

    placed = written(whole.mapInArrow(project, f"vec_id {kind}, vector array<int>, apex array<double>"), "vectors")

    def assign(batch: pa.RecordBatch, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, ...]:
        rows = _rows(batch.column("vector"), np.int64)
        return rows, *nearest(rows, _rows(batch.column("apex"), float), centroids, centres)

    def sums(centroids: np.ndarray) -> DataFrame:
        centres = simplex.apexes(centroids)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), dimensions + 1), np.int64)
            for batch in batches:
                rows, cluster, _ = assign(batch, centroids, centres)
                order = np.argsort(cluster, kind="stable")
                present, start = np.unique(cluster[order], return_index=True)
                if len(present):
                    total[present, :-1] += np.add.reduceat(rows[order], start, axis=0)
                    total[:, -1] += np.bincount(cluster, minlength=len(total))
            cluster, place = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(x.ravel(), t) for x, t in
                                              ((cluster, pa.int32()), (place, pa.int32()), (total, pa.int64()))], ["cluster", "place", "total"])

        parts = placed.select("vector", "apex").mapInArrow(add_up, "cluster int, place int, total long")
        return parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"))

    for _ in range(rounds):
        total = np.zeros((len(centroids), dimensions + 1), np.int64)
        for r in sums(centroids).collect():
            total[r.cluster, r.place] = r.total
        filled = total[:, -1] > 0
        centroids = centroids.copy()
        centroids[filled] = total[filled, :-1] // total[filled, -1:]

    centres = simplex.apexes(centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assign(batch, centroids, centres)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    labelled = written(placed.mapInArrow(label, f"vec_id {kind}, cluster int, distance long"), "clusters")
    inertia = {r.cluster: int(r.inertia) for r in
               labelled.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("inertia")).collect()}
    most = np.iinfo(np.int64).max
    about = spark.createDataFrame([(i, min(inertia.get(i, 0), most), min(sum(inertia.values()), most), ",".join(map(str, c)))
                                   for i, c in enumerate(centroids.tolist())], "cluster int, cluster_inertia long, inertia long, centroid string")
    return (labelled.join(F.broadcast(about), "cluster")  # one row per centroid
                    .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                            F.sha2(F.col("centroid").cast("binary"), 256).alias("centroid_sha256")))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every whole embedding, its distance to the centroid, and how tight the clusters are."""
    return cluster_vectors(table(spark, data_dir, "embeddings"))
