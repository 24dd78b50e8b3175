"""Feature jobs: calendar, previous session, as-of quote, trailing days, training rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.functions.measures import up_label
from moodtick.operators import calendar, history
from moodtick.operators.split import SEED, is_train
from moodtick.plans.posts import daily_sentiment_by_feed
from moodtick.plans.quotes import current_quotes
from moodtick.tables import load


def trading_calendar(spark: SparkSession, root: str, start: str = "2026-03-02",
                     end: str = "2026-08-31") -> DataFrame:
    """Every calendar day of a span with weekday, trading flag and next trading day."""
    return calendar.trading_calendar(spark, load(spark, root, "holidays"), start, end)


def previous_session_change(spark: SparkSession, root: str) -> DataFrame:
    """For each quoted trading session, the previous session's change.

    The quotes in force (one row per company and day) feed both sides of the
    self-join, so they are checkpointed once instead of parsed twice.
    """
    quotes = current_quotes(spark, root).checkpoint()
    return history.previous_session_change(quotes, load(spark, root, "holidays"))


def asof_previous_change(spark: SparkSession, root: str, first_day: str = "2026-08-03",
                         last_day: str = "2026-08-31") -> DataFrame:
    """For each company and weekday of a range, the newest quote strictly before it."""
    targets = history.company_targets(load(spark, root, "companies"),
                                      calendar.weekdays_between(first_day, last_day))
    return history.asof_previous_quote(targets, current_quotes(spark, root))


def trailing_three_days(spark: SparkSession, root: str, daily: DataFrame | None = None) -> DataFrame:
    """The seven measures of each of the three calendar days before each target day.

    ``daily`` is a stored daily table; without one, the planted sentiment is summed up from posts.
    """
    return history.trailing_days(daily_sentiment_by_feed(spark, root) if daily is None else daily, 3)


# Daily measures of one company over the n days before a day, as bound parameters.
LOOKBACK_SQL = """
SELECT company_id, day, total, positive, neutral, negative,
       positive_urls, neutral_urls, negative_urls
FROM daily_sentiment
WHERE company_id = :company
  AND day BETWEEN date_sub(:day, :n) AND date_sub(:day, 1)
"""


def lookback_days(spark: SparkSession, root: str, company: str = "KAVRO",
                  day: str = "2026-08-28", n: int = 3) -> DataFrame:
    """One company's daily measures for the ``n`` calendar days before ``day``.

    The company and the day are bound parameters of the SQL text, never spliced
    into it, so any value simply matches or not.
    """
    daily_sentiment_by_feed(spark, root).createOrReplaceTempView("daily_sentiment")
    return spark.sql(LOOKBACK_SQL, args={"company": company.strip().upper(),
                                         "day": dt.date.fromisoformat(day), "n": n})


def training_set(spark: SparkSession, root: str, daily: DataFrame | None = None) -> DataFrame:
    """Label and 22 features per company and trading session.

    f0 is the previous session's change; f1-f7, f8-f14 and f15-f21 are the
    seven measures of calendar days D-1, D-2 and D-3. Both joins are inner.
    """
    prev = previous_session_change(spark, root)
    trail = trailing_three_days(spark, root, daily)
    return prev.join(trail, ["company_id", "day"]).select(
        "company_id", "day", up_label(F.col("change")).alias("label"),
        *history.feature_vector_columns("prev_change"))


def serving_features(spark: SparkSession, root: str, first_day: str = "2026-08-17",
                     last_day: str = "2026-08-31", daily: DataFrame | None = None) -> DataFrame:
    """The 22 features for prediction days, with the newest earlier quote as f0.

    Of ``daily``, only the days that lie up to three days before the range are read.
    """
    prev = asof_previous_change(spark, root, first_day, last_day).where(
        F.col("prev_change").isNotNull())
    if daily is not None:
        daily = daily.where(F.col("day").between(
            F.date_sub(F.lit(dt.date.fromisoformat(first_day)), 3), F.lit(dt.date.fromisoformat(last_day))))
    trail = trailing_three_days(spark, root, daily)
    return prev.join(trail, ["company_id", "day"]).select(
        "company_id", "day", *history.feature_vector_columns("prev_change"))


def split_train_test(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The deterministic 60/40 train / hold-out assignment of the training rows."""
    return training_set(spark, root).select(
        "company_id", "day", is_train(F.col("company_id"), F.col("day"), seed).alias("is_train"))




def sentiment_change_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per company, the Pearson correlation between the previous calendar day's net
    reach-weighted sentiment (positive minus negative weight) and the session's
    price change, over the training rows.

    ``n`` counts the rows; ``correlation`` is NULL with fewer than two rows or when
    either side does not vary.
    """
    rows = previous_session_change(spark, root).join(
        trailing_three_days(spark, root), ["company_id", "day"])
    net = F.col("d1_positive") - F.col("d1_negative")
    stats = rows.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(net, F.col("change")).alias("_cov"),
        F.stddev_samp(net).alias("_sx"), F.stddev_samp(F.col("change")).alias("_sy"))
    ok = (F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return stats.select("company_id", "n", F.when(
        ok, F.col("_cov") / (F.col("_sx") * F.col("_sy"))).alias("correlation"))
