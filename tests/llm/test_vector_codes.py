"""Clusters and codes of vectors against plain versions that compare everything."""

import hashlib

import numpy as np
import pytest

from moodtick.llm.cell_clustering import cluster
from moodtick.llm.part_codes import NeighbourLists, encode
from moodtick.session import run_folder

SCHEMA = "vec_id long, embedding array<float>, label int, point string"


def vectors(n, width, seed=1):
    """Made-up rows: clustered and scattered vectors, copies, ties, and rows that take no part."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, width)) * 0.2 + rng.integers(0, 4, (n, 1))
    x[n // 2:] = rng.normal(size=(n - n // 2, width))
    x[5:9], x[9:14] = x[4], np.round(x[9:14])
    good = [(i, np.float32(v).tolist(), None if i % 3 else i % 2, "p") for i, v in enumerate(x)]
    odd = [(n, None, 1, ""), (n + 1, [None] * width, 1, ""), (n + 2, [float("inf")] * width, 1, ""), (n + 3, [], 1, ""),
           (n + 4, [1.0], 0, "")]
    return good, odd


def whole(good, scale):
    return np.floor(np.array([g[1] for g in good], np.float32).astype(float) * scale).astype(np.int64)


def plain_clusters(ids, x, k, rounds, seed):
    first = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest(), x[i].tolist()))[:k]
    centres = x[first]
    for _ in range(rounds):
        at = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.stack([x[at == j].sum(0) // (at == j).sum() if (at == j).any() else c for j, c in enumerate(centres)])
    d = ((x[:, None] - centres) ** 2).sum(2)
    return d.argmin(1), d.min(1), centres


@pytest.mark.parametrize(("n", "width", "k"), [(500, 7, 8), (60, 4, 8), (3, 2, 8)])
def test_clusters_equal_plain_ones(spark, n, width, k):
    good, odd = vectors(max(n, 14), width)
    good = good[:n]
    good += good[:2]
    frame = spark.createDataFrame(good + odd, SCHEMA).repartition(3)
    got = sorted(cluster(frame, run_folder(spark, "test"), k, 5, size=width).collect())
    x = whole(good, 1024)
    at, d, centres = plain_clusters([g[0] for g in good], x, k, 5, 3)
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centres]
    assert [tuple(r) for r in got] == sorted(
        (g[0], int(c), int(e), int(d[at == c].sum()), int(d.sum()), digests[c]) for g, c, e in zip(good, at, d, strict=True))


def test_neighbour_lists_find_the_nearest_entry():
    rng = np.random.default_rng(3)
    entries, x = rng.integers(-9, 9, (64, 3)), rng.integers(-12, 12, (5000, 3))
    entries[40:] = entries[:24]
    best, distance = NeighbourLists(entries).search(x)
    apart = ((x[:, None] - entries) ** 2).sum(2)
    assert (best == apart.argmin(1)).all() and (distance == apart.min(1)).all()


@pytest.mark.parametrize("n", [400, 20, 1])
def test_codes_equal_plain_ones(spark, n):
    good, odd = vectors(max(n, 14), 8)
    good = good[:n]
    frame = spark.createDataFrame(good + (odd if n > 1 else []), SCHEMA).repartition(3)
    got = {r.vec_id: r for r in encode(frame, run_folder(spark, "test"), 4, 16).collect()}
    x = whole(good, 256).reshape(n, 4, 2)
    books = x[:16].copy()
    for last in (False, False, True):
        d = ((x[:, None] - books) ** 2).sum(3)
        at, error = d.argmin(1), d.min(1).sum(1)
        for part in range(4 if not last else 0):
            for e in set(at[:, part].tolist()):
                books[e, part] = x[at[:, part] == e, part].sum(0) // (at[:, part] == e).sum()
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel().tolist())).encode()).hexdigest()
    by_label = {}
    for g, e in zip(good, error.tolist(), strict=True):
        by_label[g[2]] = by_label.get(g[2], 0) + e
    assert {k: tuple(r) for k, r in got.items()} == {
        g[0]: (g[0], bytes(a.tolist()).hex(), e, by_label[g[2]], digest) for g, a, e in zip(good, at, error.tolist(), strict=True)}


def test_empty_tables_and_far_away_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert cluster(empty, run_folder(spark, "test")).count() == encode(empty, run_folder(spark, "test")).count() == 0
    far = spark.createDataFrame([(1, [3e38] * 4, 1, ""), (2, [-3e38] * 4, 1, "")], SCHEMA)
    assert {r.distance for r in cluster(far, run_folder(spark, "test")).collect()} == {0}
    assert {r.error for r in encode(far, run_folder(spark, "test"), 4).collect()} == {0}
