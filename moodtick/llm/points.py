"""Vectors as integer points, and their sums by group."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Coordinates are held within these bounds, so that squared distances fit 64 bits.
LIMIT = 1 << 27


def integer_points(vectors: DataFrame, scale: int, size: int | None = None) -> DataFrame:
    """``vectors`` with ``point``: each component x of ``embedding`` as floor(scale * x).

    Rows whose vector is null, empty or has null or non-finite components are left out, and so are
    vectors of another length than ``size`` (by default the length that most have).
    """
    x = F.col("embedding").cast("array<double>")
    rows = vectors.where("size(embedding) > 0 AND forall(embedding, x -> x is not null AND NOT isnan(x) AND "
                         "abs(x) < double('inf'))")
    if size is None:
        most = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
        size = most.n if most else 1
    return rows.where(F.size("embedding") == size).withColumn("point", F.transform(x, lambda v: F.greatest(
        F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(v * scale))).cast("int")))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of arrays of equal length as rows of whole numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def group_sums(rows: DataFrame, assign: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], groups: int,
               width: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of points of each group and their sum in each of ``width`` dimensions.

    ``assign`` gives the group and the coordinates of each point of a batch. Each task adds up its
    points, so Spark shuffles at most ``groups`` rows a task.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(groups, np.int64), np.zeros((groups, width), np.int64)
        for batch in batches:
            if batch.num_rows:
                group, points = assign(batch)
                counts += np.bincount(group, minlength=groups)
                for k in range(width):  # a batch's sums stay below 2 ** 53, where doubles are exact
                    sums[:, k] += np.bincount(group, points[:, k], groups).astype(np.int64)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))],
                              ["place", "n", "sums"])

    found = rows.mapInArrow(run, "place long, n long, sums array<long>").groupBy("place").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[k]) for k in range(width)]).alias("sums")).collect()
    counts, sums = np.zeros(groups, np.int64), np.zeros((groups, width), np.int64)
    for r in found:
        counts[r.place], sums[r.place] = r.n, r.sums
    return counts, sums


def moved(centres: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Each centre as the mean of its points, rounded down; centres without points stay."""
    return np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centres)
