"""The scheduled daily job for all companies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.operators import outcomes as o
from moodtick.operators.sentiment import SentimentModel, fit_sentiment_model
from moodtick.plans.archive import landed_archive
from moodtick.plans.models import predict_days, train_models
from moodtick.plans.quotes import current_quotes
from moodtick.plans.reports import build_reports
from moodtick.plans.sentiment import SCORED_COLUMNS, aggregate_days
from moodtick.session import run_folder
from moodtick.sources.archive import read_archive
from moodtick.sources.days import stored_days
from moodtick.sources.posts import flatten_posts
from moodtick.sources.predictions import current_predictions
from moodtick.sources.store import read_keyed, write_keyed
from moodtick.tables import load


def sentiment_model(spark: SparkSession, root: str, path: str) -> SentimentModel:
    """The classifier stored at ``path``; trained on the labelled text on first use."""
    stored = read_keyed(spark, path)
    if stored is None:
        stored = write_keyed(spark, path, fit_sentiment_model(load(spark, root, "labelled_text")))
    return SentimentModel(stored)


def classify_days(spark: SparkSession, root: str, yesterday: dt.date, store: str) -> DataFrame:
    """Classify yesterday's archived posts, on first use those of all days before too, and renew
    their days in the stored tables. Returns the stored daily table."""
    posts = read_archive(spark, landed_archive(spark, root, store))
    first = not stored_days(spark, f"{store}/daily_sentiment")

    def covers(day: dt.date) -> bool:
        return day == yesterday or first and day < yesterday

    day = F.col("day")
    flat = flatten_posts(posts.where(day <= F.lit(yesterday) if first else day == F.lit(yesterday)))
    scored = sentiment_model(spark, root, f"{store}/sentiment_model").classify(flat)
    return aggregate_days(scored.select(*SCORED_COLUMNS, "weight"), store, covers)


def run_day(spark: SparkSession, root: str, day: str = "2026-08-31",
            base: str | None = None) -> DataFrame:
    """Classify and aggregate yesterday's posts; on weekdays (holidays included) also predict the
    day, refresh both report tables and export the per-company files.

    State lives below ``base`` (a fresh run folder by default): the post archive and the daily tables,
    all stored by day, the models (trained on first use), the prediction and report tables, and the
    export files. Models are trained on the stored daily table, and a prediction reads its last three
    days. Returns the recent report in force.
    """
    base = base or run_folder(spark, "run_day")
    d = dt.date.fromisoformat(day)
    daily = classify_days(spark, root, d - dt.timedelta(days=1), f"{base}/store")
    quotes = current_quotes(spark, root)
    if d.weekday() < 5:
        if read_keyed(spark, f"{base}/training/_trained") is None:
            train_models(spark, root, f"{base}/training", daily, d).write.mode("overwrite").parquet(
                f"{base}/training/report")
            write_keyed(spark, f"{base}/training/_trained",
                        spark.createDataFrame([(day,)], "trained_on string"))
        predict_days(spark, root, day, day, f"{base}/training", daily)
        # all days this job predicted so far, which take precedence over the log
        new = read_keyed(spark, f"{base}/training/predictions")
        logged = current_predictions(load(spark, root, "prediction_log"))
        in_force = logged.join(new.select("company_id", "day"), ["company_id", "day"],
                               "left_anti").unionByName(new)
        confusion = build_reports(spark, in_force, quotes, f"{base}/reports")
        recent = read_keyed(spark, f"{base}/reports/recent_report")
        latest = o.latest_n(recent, 7)
        lines = o.export_lines(load(spark, root, "companies"), confusion, latest)
        o.write_export_files(lines, f"{base}/exports/{day}")
    report = read_keyed(spark, f"{base}/reports/recent_report")
    if report is None:
        return o.recent_report(current_predictions(load(spark, root, "prediction_log")), quotes)
    return report
