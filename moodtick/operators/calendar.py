"""Exchange calendar: trading days and the next trading day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtick.functions.dates import is_weekday


def _closed_weekdays(holidays: DataFrame) -> DataFrame:
    return holidays.select("day").where(F.col("day").isNotNull()).distinct()


def with_next_trading_day(df: DataFrame, holidays: DataFrame, day_col: str = "day",
                          out_col: str = "next_trading_day") -> DataFrame:
    """Add the first later day that is a weekday and not a listed holiday.

    One calendar runs from the first day of ``df`` to the first open day after both its last
    day and the last holiday, so a closure of any length has an open day behind it. The window
    orders that calendar, a row for each of its days, not the rows of ``df``.
    """
    closed = _closed_weekdays(holidays).withColumn("_listed", F.lit(True))
    span = df.agg(F.min(day_col).alias("_lo"), F.max(day_col).alias("_hi")).join(
        closed.agg(F.max("day").alias("_last")), F.lit(True))
    last = F.date_add(F.greatest("_hi", "_last"), 3)  # a weekend may follow
    days = span.where("_lo IS NOT NULL").select(F.explode(F.sequence("_lo", last)).alias("day"))
    open_day = F.when(is_weekday(F.col("day")) & F.col("_listed").isNull(), F.col("day"))
    later = Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    nxt = days.join(closed, "day", "left").select(
        F.col("day").alias(day_col), F.min(open_day).over(later).alias(out_col))
    return df.join(nxt, day_col, "left")


def trading_calendar(spark: SparkSession, holidays: DataFrame, start: dt.date | str,
                     end: dt.date | str) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive with its weekday
    flag, trading flag and next trading day (which may fall after ``end``)."""
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    n = (end_d - start_d).days + 1
    days = spark.range(0, n).select(
        F.date_add(F.lit(start_d), F.col("id").cast("int")).alias("day"))
    closed = _closed_weekdays(holidays).withColumn("_listed", F.lit(True))
    flagged = (days.join(closed, "day", "left")
               .select("day", is_weekday(F.col("day")).alias("is_weekday"),
                       (is_weekday(F.col("day")) & F.col("_listed").isNull())
                       .alias("is_trading")))
    return with_next_trading_day(flagged, holidays).select(
        "day", "is_weekday", "is_trading", "next_trading_day")


def trading_sessions(quotes: DataFrame, holidays: DataFrame) -> DataFrame:
    """Quotes dated on trading days; prints on weekends or listed holidays are ignored."""
    closed = _closed_weekdays(holidays)
    return quotes.where(is_weekday(F.col("day"))).join(closed, "day", "left_anti")


def weekdays_between(first: dt.date | str, last: dt.date | str):
    """Column expression: the array of weekdays from ``first`` to ``last`` inclusive."""
    days = F.sequence(F.lit(dt.date.fromisoformat(str(first))),
                      F.lit(dt.date.fromisoformat(str(last))))
    return F.filter(days, lambda d: F.weekday(d) < 5)
