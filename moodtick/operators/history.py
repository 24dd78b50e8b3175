"""History lookups: trailing calendar days, the previous session, the as-of quote."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtick.operators.calendar import trading_sessions, with_next_trading_day
from moodtick.schema import MEASURES


def trailing_days(daily: DataFrame, n: int = 3) -> DataFrame:
    """For each company and target day D, the measures of calendar days D-1 .. D-n.

    Columns ``d<k>_<measure>`` hold day D-k. Weekends count as days; D needs
    no row of its own, and a target missing any of the n days gives no row.
    Each daily row is fanned out to the n targets it serves and the targets are
    rebuilt by one grouped aggregation, so no value of day D or later can enter
    D's row and no company is ever gathered into one window partition.
    """
    fan = daily.select("company_id", "day", *MEASURES,
                       F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_k"))
    fan = fan.select("company_id", F.date_add("day", F.col("_k")).alias("day"), "_k",
                     *MEASURES)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for k in range(1, n + 1):
        for m in MEASURES:
            aggs.append(F.max(F.when(F.col("_k") == k, F.col(m))).alias(f"d{k}_{m}"))
        aggs.append(F.count(F.when(F.col("_k") == k, F.lit(1))).alias(f"_has{k}"))
    grouped = fan.groupBy("company_id", "day").agg(*aggs)
    complete = None
    for k in range(1, n + 1):
        cond = F.col(f"_has{k}") == 1
        complete = cond if complete is None else complete & cond
    cols = [f"d{k}_{m}" for k in range(1, n + 1) for m in MEASURES]
    return grouped.where(complete).select("company_id", "day", *cols)


def previous_session_change(quotes: DataFrame, holidays: DataFrame) -> DataFrame:
    """For each quoted session, the change of the previous session on the calendar.

    Sessions are quotes on weekdays that are not listed holidays. The previous
    session p of q is the one whose next trading day is q's day; when that
    session has no quote, q gets no row.
    """
    sessions = trading_sessions(quotes.select("company_id", "day", "change"), holidays)
    prev = with_next_trading_day(sessions, holidays).select(
        "company_id", F.col("next_trading_day").alias("day"),
        F.col("day").alias("prev_day"), F.col("change").alias("prev_change"))
    return sessions.join(prev, ["company_id", "day"]).select(
        "company_id", "day", "change", "prev_day", "prev_change")


def asof_previous_quote(targets: DataFrame, quotes: DataFrame) -> DataFrame:
    """For each (company_id, day) target, the newest quote strictly before the day.

    Targets and quotes are unioned and ordered by day within each company, a
    target sorting before a quote of the same day; the last quote seen before
    each target is carried forward. Quote tables hold one row per company and
    day, so a company's window partition is bounded by its number of days.
    ``prev_day`` and ``prev_change`` are NULL when there is no earlier quote.
    """
    t = targets.select("company_id", "day", F.lit(0).alias("_kind"),
                       F.lit(None).cast("struct<day:date,change:double>").alias("_q"))
    q = quotes.select("company_id", "day", F.lit(1).alias("_kind"),
                      F.struct("day", "change").alias("_q"))
    w = (Window.partitionBy("company_id").orderBy("day", "_kind")
         .rowsBetween(Window.unboundedPreceding, -1))
    carried = t.unionByName(q).withColumn("_prev", F.last("_q", ignorenulls=True).over(w))
    return (carried.where(F.col("_kind") == 0)
            .select("company_id", "day", F.col("_prev.day").alias("prev_day"),
                    F.col("_prev.change").alias("prev_change")))


def feature_vector_columns(prev_change_col: str = "prev_change", n: int = 3) -> list:
    """f0 = previous change; then the seven measures of D-1, D-2, D-3 (22 doubles)."""
    cols = [F.col(prev_change_col).cast("double").alias("f0")]
    i = 1
    for k in range(1, n + 1):
        for m in MEASURES:
            cols.append(F.col(f"d{k}_{m}").cast("double").alias(f"f{i}"))
            i += 1
    return cols


FEATURES = [f"f{i}" for i in range(22)]


def company_targets(companies: DataFrame, days_col) -> DataFrame:
    """Every company paired with every day of an array expression: a generator
    over the company dimension, not a cross join."""
    return (companies.select("company_id").distinct()
            .select("company_id", F.explode(days_col).alias("day")))
