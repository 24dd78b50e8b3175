"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by Orchard's search. Every entry has a list of all entries, nearest
first. The search walks the list of the best entry so far, marks what it visits, and jumps to the
list of any entry that is nearer to the vector. It stops at list entries more than twice as far
from the best entry as that is from the vector: by the triangle inequality, none of them is nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.llm.lookup import with_lookup
from moodtick.llm.points import group_sums, integer_points, matrix, moved
from moodtick.llm.work import start, written
from moodtick.tables import load

PARTS = 16
ENTRIES = 64
ROUNDS = 2


class NeighbourLists:
    """One part's codebook, with a list of all entries by distance for every entry."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, None] - entries) ** 2).sum(2)
        self.order = np.argsort(apart, 1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, 1)
        self.by_first = np.argsort(entries[:, 0], kind="stable")

    def search(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each row and its squared distance; ties go to the smaller number."""
        n = len(self.entries)
        close = np.searchsorted(self.entries[self.by_first, 0], x[:, 0]).clip(0, n - 1)
        best = self.by_first[close]  # any entry would do to begin with
        distance = ((x - self.entries[best]) ** 2).sum(1)
        visited = np.zeros((len(x), n), bool)
        visited[np.arange(len(x)), best] = True
        at, live = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(live):
            live = live[at[live] < n]
            live = live[self.apart[best[live], at[live]] <= 4 * distance[live]]
            entry = self.order[best[live], at[live]]
            at[live] += 1
            new = ~visited[live, entry]
            rows, entry = live[new], entry[new]
            visited[rows, entry] = True
            d = ((x[rows] - self.entries[entry]) ** 2).sum(1)
            nearer = (d < distance[rows]) | ((d == distance[rows]) & (entry < best[rows]))
            rows = rows[nearer]
            best[rows], distance[rows], at[rows] = entry[nearer], d[nearer], 0
        return best, distance


def codes(points: np.ndarray, lists: list[NeighbourLists]) -> tuple[np.ndarray, np.ndarray]:
    """Entry number and squared error of each part (column) of each point (row)."""
    found = [part.search(x) for part, x in zip(lists, np.split(points, len(lists), 1), strict=True)]
    return tuple(np.stack(x, 1) for x in zip(*found, strict=True))


def encode(vectors: DataFrame, folder: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
           scale: int = 256) -> DataFrame:
    """Codes for ``vectors`` (vec_id, embedding, label); other columns are not read.

    See ``integer_points`` for the rows that take no part; the vectors' length must be a multiple of
    ``parts``, and a codebook has at most 256 entries. Codebooks start from the vectors with the
    smallest ids; equal ids are taken by their vectors. With fewer vectors they have fewer entries.
    Returns for each row vec_id, code, error, label_error (of all rows with the same label, nulls
    together) and codebooks_sha256; an empty table gives none.
    """
    rows = written(integer_points(vectors, scale).select("vec_id", "label", "point"), folder, "points")
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "point").limit(entries).select("point").collect()
    if not first:
        return rows.selectExpr("vec_id", "'' code", "0L error", "0L label_error", "'' codebooks_sha256")
    books = np.stack(np.split(np.array([r.point for r in first], np.int64), parts, 1))
    size, width = books.shape[1:]
    for _ in range(rounds):
        lists = [NeighbourLists(b) for b in books]

        def assign(batch: pa.RecordBatch, lists: list[NeighbourLists] = lists) -> tuple[np.ndarray, np.ndarray]:
            points = matrix(batch.column("point"))
            places = codes(points, lists)[0] + size * np.arange(parts)
            return places.ravel(), points.reshape(-1, width)
        sums = group_sums(rows, assign, parts * size, width)
        books = moved(books.reshape(-1, width), *sums).reshape(books.shape)
    lists = [NeighbourLists(b) for b in books]

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found, errors = codes(matrix(batch.column("point")), lists)
                yield pa.record_batch([batch.column("vec_id"), batch.column("label"),
                                       pa.array([c.tobytes().hex() for c in found.astype(np.uint8)]), pa.array(errors.sum(1))],
                                      ["vec_id", "label", "code", "error"])

    kind = rows.schema["label"].dataType.simpleString()
    found = written(rows.mapInArrow(finish, f"vec_id long, label {kind}, code string, error long"), folder, "codes")
    sums = found.groupBy("label").agg(F.count("*").alias("n"), F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_lookup(found, sums, "label", F.col("vec_id")).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of 16 bytes for all landed vectors."""
    return encode(load(spark, root, "embeddings"), start(spark, "part-codes"))
