"""Stored-table jobs: reruns change nothing, day-by-day equals the backfill."""

import datetime as dt

from pyspark.sql import functions as F

from moodtick.plans import models, reports
from moodtick.plans.sentiment import aggregate_days, standin_scored_posts
from moodtick.sources.days import read_days
from moodtick.sources.predictions import current_predictions
from moodtick.sources.quotes import current_quotes
from moodtick.sources.store import read_keyed
from moodtick.tables import load
from tests.helpers import sorted_rows


def _rows(df):
    return sorted_rows(df.collect())


def test_day_by_day_equals_backfill_and_rerun(spark, data_dir, scratch):
    posts = load(spark, f"{data_dir}/odd", "posts")
    scored = standin_scored_posts(posts)
    days = sorted(r.day for r in scored.select("day").distinct().collect())[:4]
    picked = scored.where(F.col("day").isin(days))
    backfill = aggregate_days(picked, f"{scratch}/backfill")
    for day in days + days[:2]:
        aggregate_days(scored.where(F.col("day") == F.lit(day)), f"{scratch}/daily", day.__eq__)
    daily = read_days(spark, f"{scratch}/daily/daily_sentiment", backfill.schema)
    assert _rows(daily) == _rows(backfill)
    stored = read_days(spark, f"{scratch}/daily/scored_posts", picked.schema)
    assert stored.count() == picked.count()


def test_refresh_reports_rerun_is_stable(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    preds = current_predictions(load(spark, root, "prediction_log"))
    quotes = current_quotes(load(spark, root, "quote_lines"), load(spark, root, "companies"))
    first = _rows(reports.build_reports(spark, preds, quotes, scratch))
    recent = _rows(read_keyed(spark, f"{scratch}/recent_report"))
    assert _rows(reports.build_reports(spark, preds, quotes, scratch)) == first
    assert _rows(read_keyed(spark, f"{scratch}/recent_report")) == recent


def test_predicting_twice_keeps_one_row_per_company_day(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    models.train_direction_models(spark, root, scratch)
    once = _rows(models.predict_days(spark, root, "2026-08-24", "2026-08-31", scratch))
    twice = _rows(models.predict_days(spark, root, "2026-08-24", "2026-08-31", scratch))
    assert once == twice and len(once) > 0
    stored = read_keyed(spark, f"{scratch}/predictions")
    assert stored.count() == stored.select("company_id", "day").distinct().count()
    assert all(dt.date(2026, 8, 24) <= r[1] <= dt.date(2026, 8, 31) and r[1].weekday() < 5
               for r in once)
