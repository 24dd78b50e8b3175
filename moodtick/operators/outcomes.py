"""Judging predictions against quotes, and the report tables built on that."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtick.functions.measures import direction_word, number_text
from moodtick.schema import METHODS, OUTCOMES


def unpivot_predictions(predictions: DataFrame) -> DataFrame:
    """One row per company, day and method; NULL predictions stay NULL."""
    return predictions.unpivot(["company_id", "day"], METHODS, "method", "prediction")


def classify_outcome(change, prediction):
    """The confusion cell, named for the actual direction (a flat day is up)."""
    up = change >= 0
    return (F.when(up & (prediction == 1), F.lit("up_hit"))
            .when(~up & (prediction == 0), F.lit("down_hit"))
            .when(up & (prediction == 0), F.lit("up_miss"))
            .when(~up & (prediction == 1), F.lit("down_miss")))


def prediction_outcomes(predictions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each prediction joined with that day's quote and classed as a hit or miss."""
    long = unpivot_predictions(predictions)
    joined = long.join(quotes.select("company_id", "day", "change"), ["company_id", "day"])
    return joined.select("company_id", "day", "method", "prediction", "change",
                         classify_outcome(F.col("change"), F.col("prediction"))
                         .alias("outcome"))


def confusion_matrix(outcomes: DataFrame) -> DataFrame:
    """The four hit and miss counts per company and method."""
    cells = [F.count(F.when(F.col("outcome") == o, F.lit(1))).alias(o) for o in OUTCOMES]
    return outcomes.groupBy("company_id", "method").agg(*cells)


def latest_n(df: DataFrame, n: int, key: str = "company_id", order: str = "day") -> DataFrame:
    """The ``n`` rows with the greatest ``order`` per ``key`` (a window group limit)."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def newest_records(df: DataFrame, k: int, key: str = "company_id", order: str = "day",
                   cols: list[str] | None = None) -> DataFrame:
    """The ``k`` newest records per ``key`` as one array of structs, newest first.

    The window group limit keeps at most ``k`` rows per key before they are
    gathered, so each gathered value is bounded by ``k``.
    """
    cols = cols or [c for c in df.columns if c != key]
    limited = latest_n(df, k, key, order)
    packed = F.struct(*[F.col(c) for c in [order] + [c for c in cols if c != order]])
    return (limited.groupBy(key)
            .agg(F.sort_array(F.collect_list(packed), asc=False).alias("records")))


def recent_report(predictions: DataFrame, quotes: DataFrame, n: int = 7) -> DataFrame:
    """The newest ``n`` predictions per company with the actual change where quoted.

    Only the predictions are limited; the quote side is joined whole, so an old
    quote still finds its prediction.
    """
    newest = latest_n(predictions, n)
    return (newest.join(quotes.select("company_id", "day", "change"),
                        ["company_id", "day"], "left")
            .select("company_id", "day", "change", "decisiontree", "regression", "svm"))


def method_totals(confusion: DataFrame) -> DataFrame:
    """Each method's judged predictions and the largest such number per company."""
    total = sum((F.col(o) for o in OUTCOMES), F.lit(0)).cast("bigint")
    w = Window.partitionBy("company_id")
    return (confusion.select("company_id", "method", total.alias("total"))
            .withColumn("max_total", F.max("total").over(w)))


def cumulative_outcomes(confusion: DataFrame) -> DataFrame:
    """Stacked-bar bounds: running totals over the four cells in column order."""
    cells = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(o).alias("outcome"),
                               F.col(o).cast("bigint").alias("n"))
                      for i, o in enumerate(OUTCOMES)])
    long = confusion.select("company_id", "method", F.inline(cells))
    w = (Window.partitionBy("company_id", "method").orderBy("position")
         .rowsBetween(Window.unboundedPreceding, 0))
    upper = F.sum("n").over(w)
    return long.select("company_id", "method", "outcome", "position",
                       (upper - F.col("n")).alias("lower"), upper.alias("upper"))


def rank_methods(totals: DataFrame) -> DataFrame:
    """Methods of each company ordered by total, largest first, name breaking ties."""
    w = Window.partitionBy("company_id").orderBy(F.col("total").desc(), F.col("method"))
    return totals.select("company_id", "method", "total",
                         F.row_number().over(w).alias("position"))


def report_display(report: DataFrame) -> DataFrame:
    """The recent report as text: ISO date, change text, and Sube/Baja words."""
    return report.select(
        "company_id",
        F.date_format("day", "yyyy-MM-dd").alias("fecha"),
        F.coalesce(number_text(F.col("change")), F.lit("")).alias("cambio"),
        *[direction_word(F.col(m)).alias(m) for m in ("decisiontree", "regression", "svm")])


def hit_rates(confusion: DataFrame) -> DataFrame:
    """Hit rate per company and method against always predicting up."""
    judged = sum((F.col(o) for o in OUTCOMES), F.lit(0)).cast("bigint")
    staged = confusion.select("*", judged.alias("judged"))
    hit = F.try_divide(F.col("up_hit") + F.col("down_hit"), F.col("judged")).cast("double")
    up = F.try_divide(F.col("up_hit") + F.col("up_miss"), F.col("judged")).cast("double")
    return staged.select("company_id", "method", "judged", hit.alias("hit_rate"),
                         up.alias("always_up_rate"), (hit - up).alias("lift"))


def simulate_trading(outcomes: DataFrame, quotes: DataFrame) -> DataFrame:
    """What following each method would have earned: the share is held on days predicted up.

    Money starts at 1 and changes by the day's price over the previous close on days predicted up;
    ``hold_growth`` holds the share throughout. ``lowest_ratio`` is the deepest fall of the money below
    its highest value so far. Only judged days with positive prices count, and there are no fees.
    """
    close = F.col("price") - F.col("change")
    gain = F.ln(F.col("price") / close)
    held = F.col("prediction") == 1
    days = Window.partitionBy("company_id", "method").orderBy("day")
    judged = (outcomes.where("outcome is not null")
              .join(quotes.select("company_id", "day", "price"), ["company_id", "day"])
              .where((F.col("price") > 0) & (close > 0))
              .withColumn("money", F.exp(F.sum(F.when(held, gain).otherwise(0.0)).over(days)))
              .withColumn("hold", F.exp(F.sum(gain).over(days)))
              .withColumn("peak", F.greatest(F.lit(1.0), F.max("money").over(days))))
    return judged.groupBy("company_id", "method").agg(
        F.count("*").alias("days"), F.count_if(held).alias("days_held"), F.max_by("money", "day").alias("growth"),
        F.max_by("hold", "day").alias("hold_growth"), F.min(F.col("money") / F.col("peak")).alias("lowest_ratio"))


# Published export headers: confusion file, then recent-report file.
CONFUSION_HEADER = "metodo,acierto_sube,acierto_baja,fallo_sube,fallo_baja"
RECENT_HEADER = "fecha,cambio,decisiontree,regression,svm"


def export_lines(companies: DataFrame, confusion: DataFrame, report: DataFrame) -> DataFrame:
    """The CSV lines of both per-company export files, numbered from 1.

    Line 1 of each file is its header; the confusion rows follow by method
    ascending, the report rows newest first. A NULL is an empty field.
    """
    ids = companies.select("company_id").distinct()
    headers = ids.select("company_id", F.inline(F.array(
        F.struct(F.lit("confusion").alias("file"), F.lit(CONFUSION_HEADER).alias("line")),
        F.struct(F.lit("recent").alias("file"), F.lit(RECENT_HEADER).alias("line")))))
    headers = headers.select("company_id", "file", F.lit(1).alias("line_no"), "line")
    txt = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    conf = confusion.select(
        "company_id", F.lit("confusion").alias("file"),
        (1 + F.row_number().over(Window.partitionBy("company_id").orderBy("method")))
        .alias("line_no"),
        F.concat_ws(",", txt(F.col("method")), *[txt(F.col(o)) for o in OUTCOMES])
        .alias("line"))
    rec = report.select(
        "company_id", F.lit("recent").alias("file"),
        (1 + F.row_number().over(Window.partitionBy("company_id")
                                 .orderBy(F.col("day").desc()))).alias("line_no"),
        F.concat_ws(",", F.date_format("day", "yyyy-MM-dd"),
                    F.coalesce(number_text(F.col("change")), F.lit("")),
                    *[txt(F.col(m)) for m in ("decisiontree", "regression", "svm")])
        .alias("line"))
    return headers.unionByName(conf).unionByName(rec)


def write_export_files(lines: DataFrame, path: str) -> None:
    """Write each company's two files as headed CSV text in a folder per company.

    Each (company, file) is hashed to one task and sorted by line number, so every
    file is written whole and in order by a single task.
    """
    (lines.repartition("company_id", "file")
     .sortWithinPartitions("company_id", "file", "line_no")
     .select("company_id", "file", "line")
     .write.mode("overwrite").partitionBy("company_id", "file").text(path))
