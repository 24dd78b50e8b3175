"""Centroid clustering over vectors that are compressed to small cells (a VA-file).

Each dimension is cut into 16 cells, so a vector's cells take four bits a dimension. For each
centroid, a lookup table holds the smallest and the largest squared distance to every cell. Their
sums over the dimensions bound a vector's distance to the centroid. Exact distances are worked out
only where the intervals of several centroids overlap. Cells and vector are columns of one table:
they are read together, because the centroids' means need each vector once a round anyway.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.llm.points import group_sums, integer_points, matrix, moved
from moodtick.llm.work import start, written
from moodtick.tables import load

# Vectors that the cells' borders are fitted on; all vectors are clustered.
FIT_ROWS = 20_000
CELLS = 16


@dataclass
class Grid:
    """Lowest and highest coordinate in each cell of each dimension."""

    lowest: np.ndarray
    highest: np.ndarray

    def cells(self, points: np.ndarray) -> np.ndarray:
        """The cells of each point, those of two dimensions in one byte."""
        found = np.stack([np.searchsorted(e, x, "right") for e, x in zip(self.lowest[:, 1:], points.T, strict=True)], 1)
        if found.shape[1] % 2:
            found = np.pad(found, ((0, 0), (0, 1)))
        return (found[:, ::2] + CELLS * found[:, 1::2]).astype(np.uint8)

    def bounds(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance of each centroid to each pair of cells."""
        low, high, c = self.lowest[:, :, None], self.highest[:, :, None], centroids.T[:, None]
        near, far = np.maximum(0, np.maximum(low - c, c - high)) ** 2, np.maximum(abs(low - c), abs(high - c)) ** 2
        return tuple((x[::2, None] + x[1::2, :, None]).reshape(-1, CELLS * CELLS, len(centroids)) for x in (
            np.pad(x, ((0, len(x) % 2), (0, 0), (0, 0))) for x in (near, far)))


def fit_grid(sample: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> Grid:
    """Cells that hold about equally many points of a sample; the outer ones reach to the extremes."""
    inner = np.sort(np.quantile(sample, np.linspace(0, 1, CELLS + 1)[1:-1], axis=0).T.astype(np.int64), 1)
    inner = np.clip(inner, lowest[:, None], highest[:, None])
    lows = np.column_stack([lowest, inner])
    return Grid(lows, np.maximum(lows, np.column_stack([inner - 1, highest])))


def nearest_centroids(points: np.ndarray, cells: np.ndarray, grid: Grid, centroids: np.ndarray) -> np.ndarray:
    """Number of the nearest centroid of each point; ties go to the smaller number."""
    least, most = (np.zeros((len(points), len(centroids)), np.int64) for _ in range(2))
    for near, far, cell in zip(*grid.bounds(centroids), cells.T, strict=True):
        least += near[cell]
        most += far[cell]
    possible = least <= most.min(1, keepdims=True)
    best = possible.argmax(1)
    unclear = np.flatnonzero(possible.sum(1) > 1)
    closest = np.full(len(unclear), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[unclear, number])
        distance = ((points[unclear[rows]] - centroid) ** 2).sum(1)
        nearer = distance < closest[rows]
        best[unclear[rows[nearer]]], closest[rows[nearer]] = number, distance[nearer]
    return best


def _points(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    cells = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8)
    return matrix(batch.column("point")), cells.reshape(batch.num_rows, -1)


def cluster(vectors: DataFrame, folder: str, clusters: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024,
            size: int | None = None) -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding) exactly, in whole numbers; other columns are not read.

    See ``integer_points`` for the rows that take no part. The first centroids are the vectors whose
    ids have the smallest hashes with ``seed``; ties, which only repeated ids have, go to the
    smaller vector. With fewer vectors than ``clusters`` each is a first centroid, and equal
    centroids lose their points to the first of them. Returns for each row vec_id, cluster, distance
    (squared), cluster_inertia, inertia and centroid_sha256; an empty table gives none.
    """
    spark = vectors.sparkSession
    rows = written(integer_points(vectors, scale, size).select("vec_id", "point"), folder, "points")
    schema = "vec_id long, cluster int, distance long"
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = rows.orderBy(digest, "point").limit(clusters).select("point").collect()
    if not first:
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([r.point for r in first], np.int64)
    width = centroids.shape[1]
    ends = rows.agg(*[f(F.col("point")[k]) for f in (F.min, F.max) for k in range(width)]).first()
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(FIT_ROWS).select("point").toArrow()["point"].combine_chunks()
    grid = fit_grid(matrix(sample), np.array(ends[:width], np.int64), np.array(ends[width:], np.int64))

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [c.tobytes() for c in grid.cells(matrix(batch.column("point")))] if batch.num_rows else []
            yield pa.record_batch([*batch.columns, pa.array(cells, pa.binary())], ["vec_id", "point", "cells"])

    rows = written(rows.mapInArrow(compress, "vec_id long, point array<int>, cells binary"), folder, "cells")
    for _ in range(rounds):
        def assign(batch: pa.RecordBatch, centroids: np.ndarray = centroids) -> tuple[np.ndarray, np.ndarray]:
            points, cells = _points(batch)
            return nearest_centroids(points, cells, grid, centroids), points
        centroids = moved(centroids, *group_sums(rows, assign, len(centroids), width))

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points, cells = _points(batch)
                found = nearest_centroids(points, cells, grid, centroids)
                yield pa.record_batch([batch.column("vec_id"), pa.array(found.astype(np.int32)),
                                       pa.array(((points - centroids[found]) ** 2).sum(1))], ["vec_id", "cluster", "distance"])

    found = written(rows.mapInArrow(finish, schema), folder, "clusters")
    sums = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = spark.createDataFrame([(k, total, sum(sums.values()), hashlib.sha256(
        ",".join(map(str, centroids[k].tolist())).encode()).hexdigest()) for k, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(*found.columns, *about.columns[1:])


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of all landed vectors with 64 components."""
    return cluster(load(spark, root, "embeddings"), start(spark, "cell-clustering"), size=64)
