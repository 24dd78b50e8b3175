"""Approximate nearest neighbours along several shifted Hilbert curves.

Each curve orders all vectors by the Hilbert position of a random projection, so that near vectors
tend to have near keys. A curve is cut into parts of equal size; a query is compared with the parts
around its own key on every curve, and the best of all curves are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtick.llm.hilbert import hilbert_keys
from moodtick.llm.work import start, written
from moodtick.tables import load

# Vectors that projections and curve parts are fitted on; all vectors are indexed.
FIT_ROWS = 20_000
CURVES = 10
DIMENSIONS = 4
BITS = 8
# Cosines that agree in so many digits are a tie: those of parallel vectors differ by rounding alone.
DIGITS = 12
# Share of all vectors that a query meets on one curve (at least LEAST_ROWS vectors, so a table of
# fewer is compared whole), and most vectors in one part of a curve.
REACH = 0.15
LEAST_ROWS = 1_000
PART_ROWS = 20_000


@dataclass
class CurveIndex:
    """Projections, cell edges and part borders of all curves."""

    planes: np.ndarray
    edges: np.ndarray
    shifts: np.ndarray
    borders: np.ndarray
    width: int

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """The part of each curve (column) that holds each vector (row)."""
        return np.stack([np.searchsorted(b, k, "right") for b, k in zip(
            self.borders, self.keys(vectors), strict=True)], 1)

    def keys(self, vectors: np.ndarray) -> list[np.ndarray]:
        found = []
        for plane, edges, shift in zip(self.planes, self.edges, self.shifts, strict=True):
            points = vectors @ plane
            places = np.stack([np.searchsorted(e, p) / (len(e) + 1) for e, p in zip(edges, points.T, strict=True)], 1)
            found.append(hilbert_keys(((places + shift) / 1.5 * (1 << BITS)).astype(np.int64), BITS))
        return found


def fit_index(sample: np.ndarray, total: int, curves: int = CURVES, reach: float = REACH) -> CurveIndex:
    """Lay curves through a sample of unit vectors, with parts for ``total`` vectors."""
    rng = np.random.default_rng(11)
    wide = sample.shape[1]
    planes = np.stack([np.linalg.qr(rng.normal(size=(max(wide, DIMENSIONS), DIMENSIONS)))[0][:wide]
                       for _ in range(curves)])
    cuts = np.linspace(0, 1, (1 << BITS) + 1)[1:-1]
    edges = np.stack([np.quantile(sample @ plane, cuts, axis=0).T for plane in planes])
    reach = min(1.0, max(reach, LEAST_ROWS / max(1, total)))
    parts = max(round(3 / reach), -(-total // PART_ROWS))
    index = CurveIndex(planes, edges, rng.uniform(0, 0.5, (curves, DIMENSIONS)), np.zeros((curves, 0)),
                       max(1, round((reach * parts - 1) / 2)))
    index.borders = np.stack([np.quantile(k, np.linspace(0, 1, parts + 1)[1:-1]) for k in index.keys(sample)])
    return index


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def _place(index: CurveIndex) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send each vector to its part of every curve, and each query to the parts around it too."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = index.borders.shape[1] + 1
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("embedding"))
            found = index.parts(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
            asked = batch.column("asked").to_numpy(zero_copy_only=False)
            for curve, part in enumerate(found.T):
                for step in range(-index.width, index.width + 1):
                    # a window that would leave the curve is moved back onto it
                    at = np.clip(part, index.width, parts - 1 - index.width) + step
                    yield _rows(batch, np.flatnonzero(asked), curve * parts + at, True)
                yield _rows(batch, np.arange(len(part)), curve * parts + part, False)
    return run


def _rows(batch: pa.RecordBatch, rows: np.ndarray, slot: np.ndarray, query: bool) -> pa.RecordBatch:
    taken = batch.take(pa.array(rows))
    return pa.record_batch([pa.array(slot[rows].astype(np.int64)), pa.array(np.full(len(rows), query)),
                            taken.column("key"), taken.column("ids"), taken.column("embedding")],
                           ["slot", "query", "key", "ids", "embedding"])


def _nearest(k: int) -> Callable[[pa.Table], pa.Table]:
    """The ``k + 1`` nearest vectors of one part for each query, with exact cosines."""
    def run(table: pa.Table) -> pa.Table:
        is_query = table["query"].to_numpy()
        queries, held = (table.filter(pa.array(m)).combine_chunks() for m in (is_query, ~is_query))
        out: list[tuple[int, int, float]] = []
        if len(queries) and len(held):
            a, b = (_matrix(t["embedding"].combine_chunks()) for t in (queries, held))
            size_a, size_b = np.sqrt((a * a).sum(1)), np.sqrt((b * b).sum(1))
            ids = held["ids"].to_pylist()
            first = np.array([x[0] for x in ids])
            unit, names = (b / size_b[:, None]).T, queries["key"].to_pylist()
            for at in range(0, len(a), 256):
                near = (a[at:at + 256] / size_a[at:at + 256, None]) @ unit
                least = np.partition(near, max(0, len(b) - k - 1), axis=1)[:, max(0, len(b) - k - 1)]
                for i, (row, low) in enumerate(zip(near, least, strict=True), at):
                    top = np.flatnonzero(row >= low - 1e-12)
                    score = (a[i] * b[top]).sum(1) / (size_a[i] * size_b[top])
                    for j in np.lexsort((first[top], -np.round(score, DIGITS)))[:k + 1]:
                        out += [(names[i], x, float(score[j])) for x in ids[top[j]]]
        columns = zip(*out, strict=True) if out else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        ["key", "vec_id", "score"])
    return run


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding as doubles) that a cosine is defined for.

    Left out are null and zero vectors, those with null or non-finite components, rows without a
    vec_id, and vectors of another length than most have. Repeated rows count once.
    """
    rows = vectors.where("vec_id is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where("size(embedding) > 0 AND forall(embedding, x -> x is not null AND NOT isnan(x) AND abs(x) < "
                      "double('inf')) AND exists(embedding, x -> x <> 0)")
    most = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (most.n if most else 0)).dropDuplicates(["vec_id", "embedding"])


def nearest(vectors: DataFrame, asked: Column, folder: str, k: int = 5, curves: int = CURVES,
            reach: float = REACH) -> DataFrame:
    """The ``k`` nearest other vectors found for each row of ``vectors`` where ``asked`` holds.

    ``vectors`` has vec_id and embedding; see ``usable`` for rows that take no part. Nearness is the
    cosine; ties go to the smaller vec_id. Equal vectors are searched as one, of which only the
    smallest ids can be among the nearest. Returns query_id, rank (from 1), vec_id and score; a table
    with one usable vector or none gives no row.
    """
    rows = written(usable(vectors), folder, "vectors")
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    groups = (rows.withColumn("place", first).where(F.col("place") <= k + 1).groupBy("embedding")
              .agg(F.min("vec_id").alias("low"), F.array_sort(F.collect_set("vec_id")).alias("ids")))
    queries = rows.where(asked)
    wanted = queries.select("embedding").distinct().withColumn("asked", F.lit(True))
    # a vector's own key: ids can repeat in faulty tables, so they don't serve as one
    groups = groups.join(wanted, "embedding", "left").select(
        F.xxhash64("embedding").alias("key"), "ids", "embedding", F.coalesce("asked", F.lit(False)).alias("asked"))
    groups = written(groups, folder, "groups")
    total = groups.count()
    if not total:
        return rows.selectExpr("vec_id query_id", "1 rank", "vec_id", "0D score").limit(0)
    sample = groups.select("embedding").orderBy(F.xxhash64("key")).limit(FIT_ROWS).toArrow()["embedding"]
    sample = _matrix(sample.combine_chunks())
    index = fit_index(sample / np.linalg.norm(sample, axis=1, keepdims=True), total, curves, reach)
    placed = groups.mapInArrow(_place(index), "slot long, query boolean, key long, ids array<long>, embedding array<double>")
    found = placed.groupBy("slot").applyInArrow(_nearest(k), "key long, vec_id long, score double").distinct()
    best = F.row_number().over(Window.partitionBy("key").orderBy(F.desc(F.round("score", DIGITS)), "vec_id"))
    found = found.withColumn("place", best).where(F.col("place") <= k + 1)
    pairs = (queries.select(F.col("vec_id").alias("query_id"), F.xxhash64("embedding").alias("key"))
             .join(found, "key").where("vec_id <> query_id")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc(F.round("score", DIGITS)), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth landed vector, among all others."""
    return nearest(load(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, start(spark, "curve-search"))
