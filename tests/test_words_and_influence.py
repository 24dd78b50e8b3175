"""Influence of authors, words that stand out, and directions learned from words."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodtick.operators.influence import author_influence
from moodtick.operators.words import direction_from_words, talking_points
from moodtick.plans import models, posts

FLAT = "company_id string, day date, id long, text string"
D = dt.date(2026, 3, 2)


def _influence(rows):
    """Influence by solving its equations at once, from (id, author, reposted author)."""
    names = sorted({n for r in rows for n in r[1:] if n is not None})
    place, n = {a: i for i, a in enumerate(names)}, len(names)
    w = np.zeros((n, n))
    for _, a, b in {r for r in rows if None not in r[1:] and r[1] != r[2]}:
        w[place[a], place[b]] += 1
    total = w.sum(1)
    deal = np.where(total[:, None] > 0, w / np.maximum(total, 1)[:, None], 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * deal.T, np.full(n, 0.15 / n)), strict=True))


def _check_influence(found, rows):
    want = _influence(rows)
    assert found.keys() == want.keys()
    for name, row in found.items():
        assert row.influence == pytest.approx(want[name], rel=1e-3)
        links = {r for r in rows if r[2] == name and r[1] not in (None, name)}
        assert (row.reposts, row.reposted_by) == (len({r[0] for r in links}), len({r[1] for r in links}))


def _posts(spark, rows):
    return (spark.createDataFrame(rows, "id long, a string, b string").select(
        "id", F.struct(F.col("a").alias("screen_name")).alias("user"),
        F.struct(F.struct(F.col("b").alias("screen_name")).alias("user")).alias("retweeted_status")))


def test_influence_equals_the_solved_equations(spark, scratch):
    # invented authors: a loop of two, reposts of oneself, missing names, a repeated delivery
    rows = [(1, "a", "b"), (2, "b", "a"), (3, "a", "b"), (3, "a", "b"), (4, "c", "c"), (5, "d", None), (6, None, "e"),
            (7, "f", "a"), (8, "f", "g"), (9, "h", None), (10, None, None)]
    found = {r.author: r for r in author_influence(_posts(spark, rows), f"{scratch}/some").collect()}
    _check_influence(found, rows)
    assert author_influence(_posts(spark, []), f"{scratch}/none").count() == 0


def test_influence_of_landed_authors(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/posts.parquet").select(
        "id", "user.screen_name", F.col("retweeted_status.user.screen_name").alias("b")).collect()]
    _check_influence({r.author: r for r in posts.author_influence(spark, root).collect()}, rows)


def test_talking_points_of_repeated_and_empty_posts(spark):
    rows = [("K", D, 1, "Recall now"), ("K", D, 1, "RECALL now"), ("K", D, 2, "recall!"), ("K", D, 3, None),
            ("K", D + dt.timedelta(1), 4, "now"), ("K", D + dt.timedelta(1), 5, "")]
    found = talking_points(spark.createDataFrame(rows, FLAT)).collect()
    assert [(r.day, r.position, r.word, r.posts, r.expected) for r in found] == [(D, 1, "recall", 2, 3 * 2 / 5)]
    assert talking_points(spark.createDataFrame([], FLAT)).count() == 0


def _sessions(spark, days=60):
    """Made-up posts that say ``good`` before up sessions and ``bad`` before down ones."""
    flat, labels = [], []
    for k in range(0, days, 4):
        label = k // 4 % 2
        flat += [("K", D + dt.timedelta(k), 10 * k + i, f"{'good' if label else 'bad'} news {i}") for i in range(3)]
        labels.append(("K", D + dt.timedelta(k + 2), label))
    return flat, labels


def test_direction_follows_words(spark, scratch):
    flat, labels = _sessions(spark)
    frame = spark.createDataFrame(flat, FLAT)
    sessions = spark.createDataFrame(labels + [("K", D + dt.timedelta(500), 1)], "company_id string, day date, label int")
    found = direction_from_words(frame.union(frame), sessions, "2026-04-10", f"{scratch}/a").collect()
    assert len(found) == len(labels)
    assert {r.trained for r in found} == {True, False}
    assert all(r.prediction == r.label and r.posts == 3 for r in found)
    # later posts and sessions leave earlier scores alone
    day = dt.date(2026, 4, 10)
    early = direction_from_words(frame.where(F.col("day") < F.lit(day)), sessions.where(F.col("day") < F.lit(day)),
                                 "2026-04-10", f"{scratch}/b").collect()
    assert {r.day: r.score for r in early} == {r.day: r.score for r in found if r.trained}
    one_label = direction_from_words(frame, sessions.where("label = 1"), "2026-04-10", f"{scratch}/c").collect()
    assert one_label and all(r.score is None and r.prediction is None for r in one_label)


def test_direction_from_landed_posts_beats_the_frequent_label(spark, data_dir):
    rows = [r for r in models.direction_from_words(spark, f"{data_dir}/sf0.001").collect() if r.trained]
    ups = sum(r.label for r in rows)
    assert sum(r.label == r.prediction for r in rows) >= max(ups, len(rows) - ups)
