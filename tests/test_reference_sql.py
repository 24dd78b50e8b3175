"""Every job with a fixed result equals its reference SQL run on DuckDB."""

import os

import pytest

from moodtick.plans import (archive, companies, features, posts, quotes, reference_sql as r, reports,
                            sentiment)
from tests.helpers import duck, sorted_rows

CASES = {
    "trading_calendar": (features.trading_calendar, r.TRADING_CALENDAR_SQL),
    "label_direction": (quotes.label_direction, r.LABEL_DIRECTION_SQL),
    "previous_session_change": (features.previous_session_change,
                                r.PREVIOUS_SESSION_CHANGE_SQL),
    "asof_previous_change": (features.asof_previous_change, r.ASOF_PREVIOUS_CHANGE_SQL),
    "trailing_three_days": (features.trailing_three_days, r.TRAILING_THREE_DAYS_SQL),
    "lookback_days": (features.lookback_days, r.LOOKBACK_DAYS_SQL),
    "training_set": (features.training_set, r.TRAINING_SET_SQL),
    "serving_features": (features.serving_features, r.SERVING_FEATURES_SQL),
    "split_train_test": (features.split_train_test, r.SPLIT_TRAIN_TEST_SQL),
    "load_companies": (companies.load_companies, r.LOAD_COMPANIES_SQL),
    "route_posts": (posts.route_posts, r.ROUTE_POSTS_SQL),
    "parse_quote_lines": (quotes.parse_quote_lines, r.PARSE_QUOTE_LINES_SQL),
    "current_quotes": (quotes.current_quotes, r.CURRENT_QUOTES_SQL),
    "ingest_quotes": (quotes.ingest_quotes, r.CURRENT_QUOTES_SQL),
    "rejected_quote_lines": (quotes.rejected_quote_lines, r.REJECTED_QUOTE_LINES_SQL),
    "ticker_list": (companies.ticker_list, r.TICKER_LIST_SQL),
    "company_quotes": (quotes.company_quotes, r.COMPANY_QUOTES_SQL),
    "current_predictions": (reports.current_predictions, r.CURRENT_PREDICTIONS_SQL),
    "unpivot_predictions": (reports.unpivot_predictions, r.UNPIVOT_PREDICTIONS_SQL),
    "prediction_outcomes": (reports.prediction_outcomes, r.PREDICTION_OUTCOMES_SQL),
    "confusion_matrix": (reports.confusion_matrix, r.CONFUSION_MATRIX_SQL),
    "recent_report": (reports.recent_report, r.RECENT_REPORT_SQL),
    "refresh_reports": (reports.refresh_reports, r.CONFUSION_MATRIX_SQL),
    "method_totals": (reports.method_totals, r.METHOD_TOTALS_SQL),
    "cumulative_outcomes": (reports.cumulative_outcomes, r.CUMULATIVE_OUTCOMES_SQL),
    "rank_methods": (reports.rank_methods, r.RANK_METHODS_SQL),
    "report_display": (reports.report_display, r.REPORT_DISPLAY_SQL),
    "export_report_files": (reports.export_report_files, r.EXPORT_REPORT_FILES_SQL),
    "hit_rates": (reports.hit_rates, r.HIT_RATES_SQL),
    "flatten_posts": (posts.flatten_posts, r.FLATTEN_POSTS_SQL),
    "train_sentiment_model": (sentiment.train_sentiment_model, r.TRAIN_SENTIMENT_MODEL_SQL),
    "daily_sentiment_by_feed": (posts.daily_sentiment_by_feed, r.DAILY_SENTIMENT_BY_FEED_SQL),
    "daily_sentiment_legacy": (posts.daily_sentiment_legacy, r.DAILY_SENTIMENT_LEGACY_SQL),
    "routed_daily_sentiment": (posts.routed_daily_sentiment, r.ROUTED_DAILY_SENTIMENT_SQL),
    "aggregate_day": (sentiment.aggregate_day, r.AGGREGATE_DAY_SQL),
    "backfill_sentiment": (sentiment.backfill_sentiment, r.BACKFILL_SENTIMENT_SQL),
    "late_posts_missed": (posts.late_posts_missed, r.LATE_POSTS_MISSED_SQL),
    "screen_companies": (posts.screen_companies, r.SCREEN_COMPANIES_SQL),
    "simulate_trading": (reports.simulate_trading, r.SIMULATE_TRADING_SQL),
    "daily_talking_points": (posts.daily_talking_points, r.DAILY_TALKING_POINTS_SQL),
    "load_landed_posts": (archive.load_landed_posts, r.LOAD_LANDED_POSTS_SQL),
    "sentiment_change_correlation": (features.sentiment_change_correlation,
                                     r.SENTIMENT_CHANGE_CORRELATION_SQL),
}


def _folders(data_dir):
    out = [f"{data_dir}/sf0.001"]
    odd = os.path.join(os.path.dirname(data_dir), "odd")
    if os.path.isdir(f"{data_dir}/odd"):
        out.append(f"{data_dir}/odd")
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name):
    job, sql = CASES[name]
    for folder in _folders(data_dir):
        got = sorted_rows(job(spark, folder).collect())
        want = sorted_rows(duck(folder).execute(sql).fetchall())
        assert got == want, f"{name} differs on {folder}"
