"""Archive jobs: taking in newly landed posts and renewing the daily table of the days they touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.functions.measures import standin_sentiment
from moodtick.operators.daily import daily_measures
from moodtick.session import run_folder
from moodtick.sources.archive import add_lines, add_posts, loads, read_archive
from moodtick.sources.days import replace_days
from moodtick.sources.posts import flatten_posts
from moodtick.sources.store import read_keyed, write_keyed
from moodtick.tables import load


def landed_archive(spark: SparkSession, root: str, base: str) -> str:
    """The archive folder below ``base``; on first use the landed posts are taken into it."""
    archive = f"{base}/archive"
    if not loads(spark, archive):
        add_posts(load(spark, root, "posts"), archive)
    return archive


def refresh_days(spark: SparkSession, base: str) -> DataFrame:
    """Renew the stored daily table for the days that loads since the last refresh touch.

    A day is touched when a load brings an English post of it. Its measures (planted sentiment) are
    summed up anew from the whole archive of that day; other days are neither read nor written. The
    newest load is noted last, so a refresh that was killed is made up for by the next one. Returns
    the renewed rows; ``landed`` tells how many of their posts came from landing files.
    """
    archive = f"{base}/archive"
    noted = read_keyed(spark, f"{base}/refreshed")
    newest = max(loads(spark, archive), default=0)
    fresh = flatten_posts(read_archive(spark, archive, after=noted.first().load if noted else 0))
    touched = [r.day for r in fresh.select("day").distinct().collect()]  # bounded by the calendar
    posts = flatten_posts(read_archive(spark, archive).where(F.col("day").isin(touched)), keep=("file_name",))
    rows = daily_measures(posts.withColumn("sentiment", standin_sentiment(F.col("id"))),
                          extra=(F.count("file_name").alias("landed"),))
    stored = replace_days(rows, f"{base}/daily_sentiment", set(touched).__contains__)
    write_keyed(spark, f"{base}/refreshed", spark.createDataFrame([(newest,)], "load int"))
    return stored.where(F.col("day").isin(touched))


def load_lines(lines: DataFrame, base: str) -> DataFrame:
    """Archive landed lines that are new and renew the days they touch; see ``refresh_days``.

    Loading lines again, or in several batches, gives the same tables.
    """
    add_lines(lines, f"{base}/archive")
    return refresh_days(lines.sparkSession, base)


def load_landed_posts(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Incremental load of the landed post lines into the archive and the daily table below ``base``.

    On first use both are created from the landed posts. Returns the daily rows of all touched days.
    """
    base = base or run_folder(spark, "archive")
    if not loads(spark, f"{base}/archive"):
        landed_archive(spark, root, base)
        refresh_days(spark, base)
    return load_lines(load(spark, root, "post_lines"), base)
