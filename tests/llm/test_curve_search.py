"""Curve search against brute force: full reach is exact, the default finds nine in ten."""

import numpy as np
from pyspark.sql import functions as F

from moodtick.llm.curve_search import nearest
from moodtick.llm.hilbert import hilbert_keys
from moodtick.session import run_folder
from moodtick.tables import load

SCHEMA = "vec_id long, embedding array<float>, label string"


def brute_force(rows, asked, k):
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows], np.float32).astype(float)
    size, out = np.sqrt((x * x).sum(1)), {}
    for i in np.flatnonzero(asked(ids)):
        score = (x[i] * x).sum(1) / (size[i] * size)
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[i]][:k]
        out[int(ids[i])] = [(int(ids[j]), round(float(score[j]), 12)) for j in order]
    return out


def collected(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
    return out


def test_curve_visits_neighbouring_cells():
    grid = np.stack(np.meshgrid(*[range(8)] * 3), -1).reshape(-1, 3)
    order = np.argsort(hilbert_keys(grid, 3))
    assert (np.abs(np.diff(grid[order], axis=0)).sum(1) == 1).all()


def test_full_reach_equals_brute_force_with_copies_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=6).tolist(), "x") for i in range(300)]
    rows += [(i, rows[7][1], "copy") for i in range(300, 420)]
    good = list(rows)
    rows += [(900, None, ""), (910, [0.0] * 6, ""), (920, [float("nan")] * 6, ""), (930, [1.0, None] * 3, ""),
             (940, [1.0, 2.0], ""), (None, [1.0] * 6, ""), rows[0], rows[10]]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = nearest(docs, F.col("vec_id") % 10 == 0, run_folder(spark, "test"), reach=1.0)
    assert collected(got) == brute_force(good, lambda i: i % 10 == 0, 5)


def test_tables_without_neighbours(spark):
    for rows in ([], [(1, [1.0, 2.0], "")]):
        docs = spark.createDataFrame(rows, SCHEMA)
        assert nearest(docs, F.lit(True), run_folder(spark, "test")).count() == 0


def test_small_tables_and_ties_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    for n in (2, 4, 8, 20):
        rows = [(i, rng.normal(size=6).tolist(), "") for i in range(n)]
        found = nearest(spark.createDataFrame(rows, SCHEMA), F.lit(True), run_folder(spark, "test"))
        assert collected(found) == brute_force(rows, lambda i: i >= 0, 5)
    parallel = [(i, [0.5 * i, 1.0 * i], "") for i in range(1, 13)]
    found = collected(nearest(spark.createDataFrame(parallel, SCHEMA), F.col("vec_id") == 7, run_folder(spark, "test")))
    assert [i for i, _ in found[7]] == [1, 2, 3, 4, 5]


def test_recall(spark, data_dir):
    vectors = load(spark, f"{data_dir}/sf0.1", "embeddings")
    found = collected(nearest(vectors, F.col("vec_id") % 20 == 0, run_folder(spark, "test")))
    rows = [tuple(r) for r in vectors.select("vec_id", "embedding").collect()]
    true = brute_force(rows, lambda i: i % 20 == 0, 5)
    hits = sum(len({x for x, _ in found[q]} & {x for x, _ in near}) for q, near in true.items())
    assert hits >= 0.9 * 5 * len(true)
