"""Sentiment jobs: the n-gram model, scored posts, stored daily tables, SQL access."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.functions.measures import standin_sentiment
from moodtick.operators.daily import daily_measures
from moodtick.operators.sentiment import (SentimentModel, clean_category, fit_sentiment_model,
                                          text_key)
from moodtick.operators.split import hash_bucket
from moodtick.plans.archive import landed_archive
from moodtick.session import run_folder
from moodtick.sources.archive import read_archive
from moodtick.sources.days import replace_days, stored_days
from moodtick.sources.posts import flatten_posts
from moodtick.tables import load

SCORED_COLUMNS = ["company_id", "id", "ts", "day", "followers", "friends", "sentiment", "n_urls"]


def train_sentiment_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count character trigrams per category of the labelled text, save, read back."""
    path = out or f"{run_folder(spark, 'sentiment')}/model"
    fit_sentiment_model(load(spark, root, "labelled_text")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def scored_with_model(spark: SparkSession, root: str, keep_weight: bool = False) -> DataFrame:
    """Flattened English posts classified by a model trained on the labelled text."""
    model = SentimentModel(train_sentiment_model(spark, root))
    flat = flatten_posts(load(spark, root, "posts"))
    scored = model.classify(flat)
    cols = SCORED_COLUMNS + (["weight"] if keep_weight else [])
    return scored.select(*cols)


def score_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Classify English archived posts and write the scored-post table by day."""
    path = out or f"{run_folder(spark, 'scored')}/scored_posts"
    return replace_days(scored_with_model(spark, root), path)


def model_daily_sentiment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily measures with each post's sentiment from the trained classifier.

    Writes the scored posts (with weight) and the daily table, both by day.
    """
    base = out or run_folder(spark, "model_daily")
    return aggregate_days(scored_with_model(spark, root, keep_weight=True), base, with_urls=True)


def standin_scored_posts(posts: DataFrame) -> DataFrame:
    """Flattened English posts with the planted sentiment, in scored-post layout."""
    return (flatten_posts(posts).withColumn("sentiment", standin_sentiment(F.col("id")))
            .select(*SCORED_COLUMNS, "weight"))


def aggregate_days(scored: DataFrame, base: str, covers: Callable[[dt.date], bool] = lambda day: True,
                   with_urls: bool = False) -> DataFrame:
    """Replace the days that ``covers`` accepts in both stored tables below ``base``.

    ``scored`` holds all scored posts of these days. It is read once: the daily measures are summed
    up from the stored posts. A covered day without posts has no rows afterwards, reruns leave one
    set of rows per day, and other days are never touched. Returns the whole daily table.
    """
    stored = replace_days(scored, f"{base}/scored_posts", covers)
    renewed = [day for day in stored_days(scored.sparkSession, f"{base}/scored_posts") if covers(day)]
    measures = daily_measures(stored.where(F.col("day").isin(renewed)), with_urls=with_urls)
    return replace_days(measures, f"{base}/daily_sentiment", covers)


def aggregate_day(spark: SparkSession, root: str, day: str = "2026-08-27",
                  out: str | None = None) -> DataFrame:
    """Daily run for one day: score that day's English posts (planted sentiment) and
    replace the day in the scored-post and daily aggregate tables.

    The raw posts come from the archive below ``out``, made from the landed posts on first use; it is
    stored by day, so only the files of that day are read."""
    base = out or run_folder(spark, "daily")
    d = dt.date.fromisoformat(day)
    posts = read_archive(spark, landed_archive(spark, root, base)).where(F.col("day") == F.lit(d))
    return aggregate_days(standin_scored_posts(posts), base, lambda x: x == d).where(F.col("day") == F.lit(d))


def backfill_sentiment(spark: SparkSession, root: str, cutoff: str = "2026-08-24",
                       out: str | None = None) -> DataFrame:
    """One-off backfill: score the whole raw archive before ``cutoff`` and create both
    tables. The raw archive is only read, and only once."""
    base = out or run_folder(spark, "backfill")
    c = dt.date.fromisoformat(cutoff)
    scored = standin_scored_posts(load(spark, root, "posts")).where(F.col("day") < F.lit(c))
    return aggregate_days(scored, base, lambda day: day < c)


def register_sentiment_sql(spark: SparkSession, posts: DataFrame, model: SentimentModel,
                           view: str = "posts_flat", function: str = "sentiment") -> None:
    """Expose flattened posts as a temporary view and ``sentiment(text)`` as a temporary SQL
    function, for this session only. The function classifies any text, from the view or not."""
    flatten_posts(posts).createOrReplaceTempView(view)
    model.register(function)


# The analysts' daily aggregate over the registered view and function.
DAILY_SENTIMENT_SQL = """
WITH scored AS (
  SELECT company_id, day, weight, n_urls, sentiment(text) AS s
  FROM posts_flat
  WHERE day BETWEEN :first_day AND :last_day
)
SELECT company_id, day,
       count(*) AS total,
       coalesce(sum(CASE WHEN s = 1 THEN weight END), 0D) AS positive,
       coalesce(sum(CASE WHEN s = 0 THEN weight END), 0D) AS neutral,
       coalesce(sum(CASE WHEN s = -1 THEN weight END), 0D) AS negative,
       CAST(sum(CASE WHEN s = 1 THEN n_urls ELSE 0 END) AS BIGINT) AS positive_urls,
       CAST(sum(CASE WHEN s = 0 THEN n_urls ELSE 0 END) AS BIGINT) AS neutral_urls,
       CAST(sum(CASE WHEN s = -1 THEN n_urls ELSE 0 END) AS BIGINT) AS negative_urls,
       CAST(sum(n_urls) AS BIGINT) AS urls
FROM scored
GROUP BY company_id, day
"""


def sql_daily_sentiment(spark: SparkSession, root: str, first_day: str = "2026-08-01",
                        last_day: str = "2026-08-30") -> DataFrame:
    """The daily aggregate written as one parameterised SQL statement over the session's
    posts view and sentiment function."""
    model = SentimentModel(train_sentiment_model(spark, root))
    register_sentiment_sql(spark, load(spark, root, "posts"), model)
    return spark.sql(DAILY_SENTIMENT_SQL, args={
        "first_day": dt.date.fromisoformat(first_day),
        "last_day": dt.date.fromisoformat(last_day)})


def sentiment_holdout_quality(spark: SparkSession, root: str, percent: int = 80,
                              seed: int = 7) -> DataFrame:
    """Held-out quality of the n-gram classifier, per category.

    The labelled rows with a clean category and a text are split by a hash of
    ``sample_id`` (``percent``% train); the model trained on the train part
    classifies the rest. One row per category: rows labelled with it, rows
    predicted as it, rows right, precision and recall.
    """
    labelled = (load(spark, root, "labelled_text")
                .withColumn("label", clean_category(F.col("category")))
                .where(F.col("label").isNotNull() & F.col("text").isNotNull())
                .withColumn("_train", hash_bucket(F.col("sample_id"), seed=seed) < percent))
    base = run_folder(spark, "sentiment_holdout")
    fit_sentiment_model(labelled.where("_train").drop("label")) \
        .write.mode("overwrite").parquet(f"{base}/model")
    model = SentimentModel(spark.read.parquet(f"{base}/model"))
    test = labelled.where(~F.col("_train"))
    predicted = model.text_categories(test).withColumnRenamed("category", "predicted")
    scored = test.withColumn("key", text_key(F.col("text"))).join(predicted, "key")
    cats = model.categories
    per = scored.select(F.explode(F.array(*[F.lit(c) for c in cats])).alias("category"),
                        "label", "predicted")
    return (per.groupBy("category").agg(
        F.count(F.when(F.col("label") == F.col("category"), 1)).alias("n_actual"),
        F.count(F.when(F.col("predicted") == F.col("category"), 1)).alias("n_predicted"),
        F.count(F.when((F.col("label") == F.col("category"))
                       & (F.col("predicted") == F.col("category")), 1)).alias("n_correct"))
        .select("category", "n_actual", "n_predicted", "n_correct",
                F.try_divide(F.col("n_correct"), F.col("n_predicted")).cast("double")
                .alias("precision"),
                F.try_divide(F.col("n_correct"), F.col("n_actual")).cast("double")
                .alias("recall")))
