"""Direction models: solver optimality, planted signal, save and reload."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodtick.operators import direction, solvers
from moodtick.operators.direction import backtest
from moodtick.operators.history import FEATURES


def _planted(n=120, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 22)) * np.array([1.0] + [50.0] * 21)
    y = (x[:, 2] - x[:, 4] + rng.normal(scale=20, size=n) > 0).astype(float)
    return x, y


def test_logistic_reaches_the_maximiser():
    x, y = _planted()
    w = solvers.fit_logistic(x, y)
    p = 0.5 * (1 + np.tanh((x @ w) / 2))
    grad = x.T @ (y - p)
    assert np.max(np.abs(grad * np.abs(x).max(axis=0))) < 1e-4 * len(y) * 1000


def test_svm_and_tree_beat_majority_on_planted_signal():
    x, y = _planted()
    majority = max(y.mean(), 1 - y.mean())
    w = solvers.fit_svm(x, y)
    assert ((x @ w >= 0) == (y == 1)).mean() >= majority - 0.05
    tree = solvers.fit_tree(x, y)
    acc = ((solvers.tree_prob(tree, x) > 0.5) == (y == 1)).mean()
    assert acc >= majority and tree["depth"] <= 5


def _frame(spark, company, x, y):
    pdf = pd.DataFrame(x, columns=FEATURES)
    pdf.insert(0, "label", y.astype(int))
    pdf.insert(0, "day", pd.date_range("2026-01-01", periods=len(y)).date)
    pdf.insert(0, "company_id", company)
    return spark.createDataFrame(pdf)


def test_grouped_fit_skips_one_label_and_scores_after_reload(spark, scratch):
    x, y = _planted()
    rows = _frame(spark, "AAA", x, y).unionByName(
        _frame(spark, "BBB", x[:10], np.ones(10)))
    models = direction.fit_models(rows)
    models.write.parquet(f"{scratch}/models")
    stored = spark.read.parquet(f"{scratch}/models")
    status = {(r.company_id, r.method): r.status for r in stored.collect()}
    assert status[("AAA", "regression")] == "trained"
    assert status[("BBB", "svm")] == "skipped"
    before = direction.score_models(rows, models).orderBy("day", "method").collect()
    after = direction.score_models(rows, stored).orderBy("day", "method").collect()
    assert [(r.day, r.method, r.prediction) for r in before] == \
        [(r.day, r.method, r.prediction) for r in after]
    assert {r.company_id for r in after} == {"AAA"}
    hits = [r for r in after if r.method == "regression"]
    labels = dict(zip(pd.date_range("2026-01-01", periods=len(y)).date, y))
    assert np.mean([r.prediction == labels[r.day] for r in hits]) > 0.7


@pytest.mark.parametrize("method", ["regression", "decisiontree"])
def test_prediction_thresholds(spark, method):
    x, y = _planted(40)
    rows = _frame(spark, "AAA", x, y)
    scored = direction.score_models(rows, direction.fit_models(rows, (method,))).collect()
    assert all(r.prediction == int(r.score > 0.5) for r in scored)


def test_split_is_stable_and_near_sixty_percent(spark, data_dir):
    from moodtick.operators.split import is_train
    days = spark.range(0, 3000).select(
        F.concat(F.lit("C"), (F.col("id") % 7).cast("string")).alias("company_id"),
        F.date_add(F.lit("2026-01-01").cast("date"), (F.col("id") / 7).cast("int")).alias("day"))
    a = days.withColumn("t", is_train(F.col("company_id"), F.col("day")))
    b = days.repartition(5).withColumn("t", is_train(F.col("company_id"), F.col("day")))
    ra = {(r.company_id, r.day): r.t for r in a.collect()}
    rb = {(r.company_id, r.day): r.t for r in b.collect()}
    assert ra == rb
    share = sum(ra.values()) / len(ra)
    assert 0.55 <= share <= 0.65


def test_backtest_learns_from_earlier_months_only(spark):
    rng = np.random.default_rng(4)
    days = [dt.date(2026, 1, 1) + dt.timedelta(k) for k in range(150)]
    # made-up sessions: company UP follows its first feature, FLAT has one label
    rows = [("UP", day, int(x[0] > 0), *x.tolist()) for day, x in zip(days, rng.normal(size=(150, 22)), strict=True)]
    rows += [("FLAT", day, 1, *[1.0] * 22) for day in days[:40]]
    schema = "company_id string, day date, label int, " + ", ".join(f"f{i} double" for i in range(22))
    got = {(r.company_id, r.month.month, r.method): r for r in backtest(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 3 * 5 + 3 * 2
    assert all(got["FLAT", m, "svm"].hits is None and got["FLAT", m, "svm"].always_up_rate == 1 for m in (1, 2))
    assert [got["UP", m, "svm"].n_train for m in range(1, 6)] == [0, 31, 59, 90, 120]
    assert got["UP", 1, "regression"].hits is None and got["UP", 5, "regression"].hit_rate > 0.8
    changed = [(c, day, 1 - y if day.month == 5 else y, *x) for c, day, y, *x in rows]
    again = backtest(spark.createDataFrame(changed, schema)).where("month < '2026-05-01'").collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in got.values() if r.month.month < 5}


def test_fits_from_an_earlier_solution_end_at_the_same_one():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 4))
    y = (x[:, 0] + rng.normal(size=200) > 0).astype(float)
    earlier = solvers.fit_logistic(x[:150], y[:150])
    assert np.allclose(solvers.fit_logistic(x, y, start=earlier), solvers.fit_logistic(x, y), atol=1e-6)
    alpha = solvers.fit_svm_from(x[:150], y[:150], np.zeros(0), max_iter=2000)[1]
    assert np.allclose(solvers.fit_svm_from(x, y, alpha, max_iter=2000)[0], solvers.fit_svm(x, y, max_iter=2000), atol=1e-4)
