"""Reporting jobs: predictions in force judged against quotes, dashboards, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtick.operators import outcomes as o
from moodtick.plans.quotes import current_quotes
from moodtick.session import run_folder
from moodtick.sources.predictions import current_predictions as in_force
from moodtick.sources.store import upsert
from moodtick.tables import load


def current_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The stored predictions in force: the latest write per company and day."""
    return in_force(load(spark, root, "prediction_log"))


def unpivot_predictions(spark: SparkSession, root: str) -> DataFrame:
    """One row per company, day and method of the predictions in force."""
    return o.unpivot_predictions(current_predictions(spark, root))


def prediction_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each prediction in force with that day's quote, classed as a hit or miss."""
    return o.prediction_outcomes(current_predictions(spark, root), current_quotes(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per company and method, the four hit and miss counts over all history."""
    return o.confusion_matrix(prediction_outcomes(spark, root))


def recent_report(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    """The newest seven predictions per company with the actual change where quoted."""
    return o.recent_report(current_predictions(spark, root), current_quotes(spark, root), n)


def method_totals(spark: SparkSession, root: str) -> DataFrame:
    """Judged predictions per method and the largest such number per company."""
    return o.method_totals(confusion_matrix(spark, root))


def cumulative_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Running totals across the four confusion cells, for stacked bars."""
    return o.cumulative_outcomes(confusion_matrix(spark, root))


def rank_methods(spark: SparkSession, root: str) -> DataFrame:
    """Each company's methods ordered by judged predictions, largest first."""
    return o.rank_methods(method_totals(spark, root))


def report_display(spark: SparkSession, root: str) -> DataFrame:
    """The recent report as display text."""
    return o.report_display(recent_report(spark, root))


def hit_rates(spark: SparkSession, root: str) -> DataFrame:
    """Hit rate per company and method against always predicting up."""
    return o.hit_rates(confusion_matrix(spark, root))


def simulate_trading(spark: SparkSession, root: str) -> DataFrame:
    """What following each method's predictions would have earned, against holding the share."""
    return o.simulate_trading(prediction_outcomes(spark, root), current_quotes(spark, root))


def build_reports(spark: SparkSession, predictions: DataFrame, quotes: DataFrame,
                  base: str) -> DataFrame:
    """Upsert the confusion table (by company and method) and the recent-report table
    (by company and day) below ``base``; returns the confusion table in force."""
    conf = o.confusion_matrix(o.prediction_outcomes(predictions, quotes))
    recent = o.recent_report(predictions, quotes)
    upsert(spark, f"{base}/recent_report", recent, ["company_id", "day"])
    return upsert(spark, f"{base}/confusion", conf, ["company_id", "method"])


def refresh_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild both report tables for all companies from predictions in force and quotes."""
    base = out or run_folder(spark, "reports")
    return build_reports(spark, current_predictions(spark, root), current_quotes(spark, root),
                         base)


def export_report_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write per-company confusion and recent-report CSV files; return their lines.

    The lines (a dozen per company) are checkpointed once, so writing the files
    and returning the lines do not recompute the reports.
    """
    path = out or f"{run_folder(spark, 'exports')}/files"
    lines = o.export_lines(load(spark, root, "companies"), confusion_matrix(spark, root),
                           recent_report(spark, root)).checkpoint()
    o.write_export_files(lines, path)
    return lines
