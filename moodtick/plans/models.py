"""Direction-model jobs: fits, hold-out scores and metrics, training, prediction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.operators import direction as d
from moodtick.operators import words
from moodtick.operators.metrics import holdout_metrics as metrics_of
from moodtick.operators.split import is_train
from moodtick.plans.features import serving_features, training_set
from moodtick.plans.quotes import label_direction
from moodtick.plans.sentiment import model_daily_sentiment
from moodtick.schema import METHODS
from moodtick.session import run_folder
from moodtick.sources.posts import flatten_posts
from moodtick.sources.store import read_keyed, read_partitioned, replace_partitions, upsert
from moodtick.tables import load


def feature_table(spark: SparkSession, root: str, base: str, daily: DataFrame | None = None,
                  before: dt.date | None = None) -> DataFrame:
    """Training rows with their split flag, written once to ``base`` and read back so
    fitting and scoring never recompute the feature plan. ``before`` leaves out later sessions."""
    rows = training_set(spark, root, daily)
    if before is not None:
        rows = rows.where(F.col("day") < F.lit(before))
    rows = rows.withColumn("is_train", is_train(F.col("company_id"), F.col("day")))
    rows.write.mode("overwrite").parquet(f"{base}/features")
    return spark.read.parquet(f"{base}/features")


def _coefficients(models: DataFrame) -> DataFrame:
    return (models.where(F.col("status") == "trained")
            .select("company_id", F.posexplode("coefficients").alias("feature", "coefficient"))
            .select("company_id", F.col("feature").cast("int"), "coefficient"))


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Per company, the 22 coefficients of an unpenalised logistic regression
    without intercept on unscaled features, fitted on all its training rows."""
    feats = feature_table(spark, root, run_folder(spark, "fit_logistic"))
    return _coefficients(d.fit_models(feats, ("regression",)))


def fit_svm(spark: SparkSession, root: str) -> DataFrame:
    """Per company, the 22 weights of a linear SVM without intercept (hinge, L2 0.01)."""
    feats = feature_table(spark, root, run_folder(spark, "fit_svm"))
    return _coefficients(d.fit_models(feats, ("svm",)))


def fit_tree(spark: SparkSession, root: str) -> DataFrame:
    """Per company, the depth, node count and training accuracy of a Gini tree."""
    base = run_folder(spark, "fit_tree")
    feats = feature_table(spark, root, base)
    d.fit_models(feats, ("decisiontree",)).write.mode("overwrite").parquet(f"{base}/models")
    models = spark.read.parquet(f"{base}/models").where(F.col("status") == "trained")
    scored = d.score_models(feats, models).join(
        feats.select("company_id", "day", "label"), ["company_id", "day"])
    acc = scored.groupBy("company_id").agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("train_accuracy"))
    return models.select("company_id", "depth", "num_nodes").join(acc, "company_id")


def _holdout(feats: DataFrame, models: DataFrame) -> DataFrame:
    test = feats.where(~F.col("is_train"))
    return (d.score_models(test, models)
            .join(test.select("company_id", "day", "label"), ["company_id", "day"])
            .select("company_id", "day", "method", "label", "score", "prediction"))


def holdout_scores(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out rows scored by each company's three models fitted on its train split."""
    base = run_folder(spark, "holdout")
    feats = feature_table(spark, root, base)
    d.fit_models(feats.where(F.col("is_train"))).write.mode("overwrite").parquet(f"{base}/models")
    return _holdout(feats, spark.read.parquet(f"{base}/models"))


def holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, error rate and ROC / PR areas of each company's three models."""
    return metrics_of(holdout_scores(spark, root), ["company_id", "method"])


def train_models(spark: SparkSession, root: str, base: str, daily: DataFrame | None = None,
                 before: dt.date | None = None) -> DataFrame:
    """Fit every company's three models on its train split and save the trained ones.

    The model table is written partitioned by company id with dynamic overwrite:
    a company's folder is replaced only when all three of its fits succeeded, and
    skipped companies keep whatever they had. Returns one report row per company
    and method with status, split sizes and hold-out metrics.
    """
    feats = feature_table(spark, root, base, daily, before)
    d.fit_models(feats.where(F.col("is_train"))).write.mode("overwrite").parquet(
        f"{base}/fitted")
    fitted = spark.read.parquet(f"{base}/fitted")
    replace_partitions(fitted.where(F.col("status") == "trained"), f"{base}/models",
                       "company_id")
    metrics = metrics_of(_holdout(feats, fitted), ["company_id", "method"])
    counts = feats.groupBy("company_id").agg(
        F.count(F.when(F.col("is_train"), F.lit(1))).alias("n_train"),
        F.count(F.when(~F.col("is_train"), F.lit(1))).alias("n_test"))
    status = fitted.select("company_id", "status").distinct()
    grid = counts.join(status, "company_id", "left").select(
        "company_id", F.coalesce("status", F.lit("skipped")).alias("status"), "n_train",
        "n_test", F.explode(F.array(*[F.lit(m) for m in METHODS])).alias("method"))
    trained = F.col("status") == "trained"
    return (grid.join(metrics, ["company_id", "method"], "left")
            .select("company_id", "method", "status", "n_train", "n_test",
                    F.when(trained, F.col("accuracy")).alias("accuracy"),
                    F.when(trained, F.col("roc_area")).alias("roc_area"),
                    F.when(trained, F.col("pr_area")).alias("pr_area")))


def train_direction_models(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """On-demand training job for all companies; returns the training report."""
    base = out or run_folder(spark, "training")
    train_models(spark, root, base).write.mode("overwrite").parquet(f"{base}/report")
    return spark.read.parquet(f"{base}/report")


def predict_with_saved(features: DataFrame, models: DataFrame) -> DataFrame:
    """Three separate 0/1 predictions per (company, day), one per saved model (no
    vote); companies without saved models get no row."""
    long = d.score_models(features, models)
    wide = long.groupBy("company_id", "day").pivot("method", list(METHODS)).agg(
        F.first("prediction"))
    return wide.select("company_id", "day", *[F.col(m).cast("int").alias(m) for m in METHODS])


def predict_days(spark: SparkSession, root: str, first_day: str, last_day: str,
                 base: str | None = None, daily: DataFrame | None = None) -> DataFrame:
    """Predict every company and weekday of a range with the saved models and upsert
    the predictions by company and day.

    ``base`` is a folder written by ``train_direction_models``; without one the
    models are trained first into a fresh folder.
    """
    if base is None:
        base = run_folder(spark, "training")
        train_direction_models(spark, root, base)
    models = read_partitioned(spark, f"{base}/models", d.MODEL_SCHEMA)
    if models is None:
        models = spark.createDataFrame([], d.MODEL_SCHEMA)
    preds = predict_with_saved(serving_features(spark, root, first_day, last_day, daily), models)
    first, last = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    upsert(spark, f"{base}/predictions", preds, ["company_id", "day"])
    return (read_keyed(spark, f"{base}/predictions")
            .where(F.col("day").between(F.lit(first), F.lit(last))))


def predict_day(spark: SparkSession, root: str, day: str = "2026-08-31",
                base: str | None = None) -> DataFrame:
    """Daily prediction job: each company's direction for ``day`` from its saved models."""
    return predict_days(spark, root, day, day, base)


def predict_range(spark: SparkSession, root: str, first_day: str = "2026-08-03",
                  last_day: str = "2026-08-31", base: str | None = None) -> DataFrame:
    """Batch prediction for every company and weekday of a range (after an outage)."""
    return predict_days(spark, root, first_day, last_day, base)


def predict_from_classified_posts(spark: SparkSession, root: str, day: str = "2026-08-31",
                                  base: str | None = None) -> DataFrame:
    """From raw posts to each company's direction for ``day``, with the trained classifier.

    Posts are classified and stored with their daily measures. The three models of each company are
    trained on that daily table and the sessions before ``day``, saved, and applied. Returns the 22
    features of each company for ``day`` and the predictions, NULL for companies without models.
    """
    base = base or run_folder(spark, "classified")
    daily = model_daily_sentiment(spark, root, f"{base}/sentiment")
    train_models(spark, root, base, daily, dt.date.fromisoformat(day)).write.parquet(f"{base}/report")
    predictions = predict_days(spark, root, day, day, base, daily)
    return serving_features(spark, root, day, day, daily).join(predictions, ["company_id", "day"], "left")


def walk_forward_backtest(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """How well the three methods would have done: every month predicted from earlier sessions only.

    Features come from the daily sentiment of the trained classifier. One row per company, month and
    method with the sizes of both row sets, the hits, and the share of up days for comparison.
    """
    base = base or run_folder(spark, "backtest")
    training_set(spark, root, model_daily_sentiment(spark, root, f"{base}/sentiment")).write.parquet(f"{base}/features")
    return d.backtest(spark.read.parquet(f"{base}/features"))


def direction_from_words(spark: SparkSession, root: str, first_test: str = "2026-07-01") -> DataFrame:
    """Sessions predicted from the words of the three days before, learned before ``first_test``."""
    return words.direction_from_words(flatten_posts(load(spark, root, "posts")), label_direction(spark, root),
                                      first_test, run_folder(spark, "words"))
