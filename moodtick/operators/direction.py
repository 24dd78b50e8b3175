"""Per-company direction models fitted and applied in grouped pandas calls.

One group per company: its rows (one per trading day) are fitted in a single
task by the solvers in :mod:`moodtick.operators.solvers`, so every company
trains in parallel within one Spark job. Fitted models are rows of a model
table (one row per company and method), which is what gets saved and joined
back for scoring.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from moodtick.operators import solvers
from moodtick.operators.history import FEATURES

METHOD_ORDER = ("regression", "svm", "decisiontree")

MODEL_SCHEMA = (
    "company_id string, method string, status string, n_rows bigint, "
    "coefficients array<double>, tree_feature array<int>, tree_threshold array<double>, "
    "tree_left array<int>, tree_right array<int>, tree_prob array<double>, "
    "depth int, num_nodes int")

SCORE_SCHEMA = "company_id string, day date, method string, score double, prediction int"

MODEL_SCHEMA_COLUMNS = [c.strip().split(" ")[0] for c in MODEL_SCHEMA.split(", ")]


def _fit_group(methods):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        cid = pdf["company_id"].iloc[0]
        pdf = pdf.sort_values("day")
        x = pdf[FEATURES].to_numpy(dtype=float)
        y = pdf["label"].to_numpy(dtype=float)
        n = len(y)
        rows = []
        blank = dict.fromkeys(MODEL_SCHEMA_COLUMNS)
        if n == 0 or len(np.unique(y)) < 2:
            for m in methods:
                rows.append({**blank, "company_id": cid, "method": m, "status": "skipped",
                             "n_rows": n})
            return pd.DataFrame(rows, columns=MODEL_SCHEMA_COLUMNS, dtype=object)
        for m in methods:
            row = {**blank, "company_id": cid, "method": m, "status": "trained", "n_rows": n}
            if m == "regression":
                row["coefficients"] = solvers.fit_logistic(x, y).tolist()
            elif m == "svm":
                row["coefficients"] = solvers.fit_svm(x, y).tolist()
            else:
                tree = solvers.fit_tree(x, y)
                row.update({"tree_feature": tree["feature"], "tree_threshold": tree["threshold"],
                            "tree_left": tree["left"], "tree_right": tree["right"],
                            "tree_prob": tree["prob"], "depth": tree["depth"],
                            "num_nodes": len(tree["feature"])})
            rows.append(row)
        return pd.DataFrame(rows, columns=MODEL_SCHEMA_COLUMNS, dtype=object)
    return fit


def fit_models(rows: DataFrame, methods=METHOD_ORDER) -> DataFrame:
    """One model row per company and method fitted on ``rows`` (company_id, day,
    label, f0..f21). A company with no rows or one label is ``skipped`` and gets
    no parameters."""
    data = rows.select("company_id", "day", "label", *FEATURES)
    return data.groupBy("company_id").applyInPandas(_fit_group(tuple(methods)), MODEL_SCHEMA)


def _score(x: np.ndarray, model: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    method = model["method"]
    if method == "decisiontree":
        tree = {k: np.asarray(model[f"tree_{k}"]) for k in
                ("feature", "threshold", "left", "right", "prob")}
        score = solvers.tree_prob(tree, x)
        return score, (score > 0.5).astype(int)
    margin = x @ np.asarray(model["coefficients"], dtype=float)
    if method == "svm":
        return margin, (margin >= 0).astype(int)
    score = 0.5 * (1.0 + np.tanh(margin / 2.0))
    return score, (score > 0.5).astype(int)


def _score_group(feats: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
    cols = ["company_id", "day", "method", "score", "prediction"]
    trained = models[models["status"] == "trained"]
    if feats.empty or trained.empty:
        return pd.DataFrame(columns=cols)
    x = feats[FEATURES].to_numpy(dtype=float)
    out = []
    for _, model in trained.iterrows():
        score, pred = _score(x, model)
        out.append(pd.DataFrame({"company_id": feats["company_id"].to_numpy(),
                                 "day": feats["day"].to_numpy(), "method": model["method"],
                                 "score": score, "prediction": pred}))
    return pd.concat(out, ignore_index=True)[cols]


def score_models(features: DataFrame, models: DataFrame) -> DataFrame:
    """Score rows (company_id, day, f0..f21) with each of their company's trained models.

    Rows and models are co-grouped by company; companies without trained models
    give no rows. ``prediction`` is 1 when the score is > 0.5
    (regression probability, tree leaf share) or >= 0 (svm margin).
    """
    data = features.select("company_id", "day", *FEATURES)
    return (data.groupBy("company_id").cogroup(models.groupBy("company_id"))
            .applyInPandas(_score_group, SCORE_SCHEMA))


BACKTEST_SCHEMA = ("company_id string, month date, method string, n_train bigint, n_test bigint, hits bigint, "
                   "hit_rate double, always_up_rate double")


def _backtest_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("day", ignore_index=True)
    months = pd.to_datetime(rows["day"]).dt.to_period("M")
    x, y = rows[FEATURES].to_numpy(dtype=float), rows["label"].to_numpy(dtype=float)
    weights, alpha, out = None, np.zeros(0), []
    for month in months.unique():
        test = np.flatnonzero(months == month)
        n = int(test[0])  # all earlier rows
        hits = dict.fromkeys(METHOD_ORDER)
        if len(np.unique(y[:n])) == 2:
            weights = solvers.fit_logistic(x[:n], y[:n], start=weights)
            margins, alpha = solvers.fit_svm_from(x[:n], y[:n], alpha)
            guesses = (x[test] @ weights > 0, x[test] @ margins >= 0,
                       solvers.tree_prob(solvers.fit_tree(x[:n], y[:n]), x[test]) > 0.5)
            hits = {m: int((g == y[test]).sum()) for m, g in zip(METHOD_ORDER, guesses, strict=True)}
        out += [(rows["company_id"].iloc[0], month.start_time.date(), m, n, len(test), h,
                 None if h is None else h / len(test), y[test].mean()) for m, h in hits.items()]
    frame = pd.DataFrame(out, columns=[c.split()[0] for c in BACKTEST_SCHEMA.split(", ")])
    return frame.astype({"hits": "Int64"})


def backtest(rows: DataFrame) -> DataFrame:
    """Each company's months judged by models that were fitted on the company's earlier rows alone.

    The training rows grow month by month, and each month's fits begin at the solutions of the month
    before. Hits are NULL where the earlier rows are missing or have a single label.
    """
    data = rows.select("company_id", "day", "label", *FEATURES)
    return data.groupBy("company_id").applyInPandas(_backtest_group, BACKTEST_SCHEMA)
