"""Post jobs: flattening, routing and the daily measures with the planted sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.functions.dates import post_instant, utc_day, utc_midnight
from moodtick.functions.measures import reach_weight, standin_sentiment, url_count
from moodtick.operators import influence, words
from moodtick.operators.daily import daily_measures
from moodtick.operators.routing import route_posts as route
from moodtick.sources.posts import flatten_posts as flatten
from moodtick.sources.posts import parse_post_lines as parse_lines
from moodtick.operators.outcomes import newest_records
from moodtick.session import run_folder
from moodtick.tables import load


def flatten_posts(spark: SparkSession, root: str) -> DataFrame:
    """English archived posts flattened to id, company, instant, day, counts and weight."""
    return flatten(load(spark, root, "posts")).select(
        "id", "company_id", "ts", "day", "followers", "friends", "n_urls", "weight", "text")


def standin_scored(spark: SparkSession, root: str, missing_urls: int = 0) -> DataFrame:
    """Flattened posts with the planted sentiment in place of the classifier's."""
    return (flatten(load(spark, root, "posts"), missing_urls=missing_urls)
            .drop("text").withColumn("sentiment", standin_sentiment(F.col("id"))))


def daily_sentiment_by_feed(spark: SparkSession, root: str) -> DataFrame:
    """Reach-weighted sentiment per landing feed and UTC day (planted sentiment)."""
    return daily_measures(standin_scored(spark, root))


def daily_sentiment_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The daily measures under the legacy warehouse definition, so old aggregates
    can be reproduced: a missing link list counts -1 and class weights are plain
    sums of per-row terms."""
    return daily_measures(standin_scored(spark, root, missing_urls=-1), legacy=True)


def route_posts(spark: SparkSession, root: str) -> DataFrame:
    """Each archived post id with every company whose keyword its text names."""
    posts = load(spark, root, "posts").select("id", "text")
    return route(posts, load(spark, root, "companies"))


def routed_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Daily measures with posts assigned by keyword routing instead of landing feed.

    Each id is reduced to its first delivery (earliest ``landed_at``, then feed;
    remaining ties go to the smallest creation text, language, friend, follower
    and link counts, NULL first, so equal choices have equal measures), which
    is flattened and counted once per company its id routes to. The reduction is
    a grouped ``min`` (partial aggregation absorbs repeated ids).
    """
    posts = load(spark, root, "posts")
    delivery = F.struct("landed_at", "feed", "created_at", "lang", F.col("user.friends_count"),
                        F.col("user.followers_count"), url_count(F.col("entities.urls")).alias("n_urls"))
    first = posts.groupBy("id").agg(F.min(delivery).alias("p")).select("id", "p.*")
    flat = (first.where(F.col("lang") == "en").withColumn("ts", post_instant(F.col("created_at")))
            .where(F.col("ts").isNotNull())
            .select("id", utc_day(F.col("ts")).alias("day"), "n_urls",
                    reach_weight(F.col("friends_count"), F.col("followers_count")).alias("weight")))
    routes = route(posts.select("id", "text"), load(spark, root, "companies"))
    scored = (flat.join(routes, "id")
              .withColumn("sentiment", standin_sentiment(F.col("id"))))
    return daily_measures(scored)


def parse_post_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed JSON lines parsed against the post schema; corrupt lines flagged."""
    return parse_lines(load(spark, root, "post_lines"))


def late_posts_missed(spark: SparkSession, root: str, run_hour: int = 12) -> DataFrame:
    """Per feed and day, English posts that landed after the daily run had read them.

    The run for day D starts at D + 1 day + ``run_hour`` UTC.
    """
    flat = flatten(load(spark, root, "posts"), keep=("landed_at",))
    run_start = F.timestamp_seconds(
        F.unix_seconds(utc_midnight(F.col("day"))) + 86400 + run_hour * 3600)
    return (flat.groupBy("company_id", "day")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count(F.when(F.col("landed_at") > run_start, F.lit(1))).alias("missed"))
            .withColumn("missed_share", F.col("missed") / F.col("total")))


def newest_sentiment_days(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Each company's ``k`` newest daily records as one list, newest first."""
    return newest_records(daily_sentiment_by_feed(spark, root), k, cols=[
        "day", "total", "positive", "neutral", "negative", "positive_urls", "neutral_urls",
        "negative_urls"]).withColumnRenamed("records", "days")


def screen_companies(spark: SparkSession, root: str) -> DataFrame:
    """Which tracked companies suit prediction from posts: volume, language and spread of authors.

    Per company of the feed: distinct posts, days with English posts, share of English posts, authors,
    and the share of the most active author. Everything is counted in two levels, first by post or by
    author and then by company, so a busy company or author is added up before it is shuffled.
    """
    posts = load(spark, root, "posts").select(
        F.upper("feed").alias("company_id"), "id", F.col("user.screen_name").alias("author"), "lang")
    by_post = posts.groupBy("company_id", "id").agg(F.count_if(F.col("lang") == "en").alias("english"))
    volume = by_post.groupBy("company_id").agg(
        F.count("*").alias("posts"), F.count_if(F.col("english") > 0).alias("english"))
    by_author = (posts.where(F.col("author").isNotNull()).select("company_id", "author", "id").distinct()
                 .groupBy("company_id", "author").agg(F.count("*").alias("n")))
    authors = by_author.groupBy("company_id").agg(F.count("*").alias("authors"), F.max("n").alias("top"))
    days = (flatten(load(spark, root, "posts")).select("company_id", "day").distinct()
            .groupBy("company_id").agg(F.count("*").alias("post_days")))
    found = load(spark, root, "companies").select("company_id")
    for part in (volume, authors, days):
        found = found.join(part, "company_id", "left")
    found = found.na.fill(0)
    share = {c: F.try_divide(c, "posts").cast("double") for c in ("english", "top")}
    return found.select("company_id", "posts", "post_days", share["english"].alias("english_share"), "authors",
                        share["top"].alias("top_author_share"))


def daily_talking_points(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The words unusually frequent in each company's posts of a day, to explain a jump in volume."""
    return words.talking_points(flatten(load(spark, root, "posts")), k)


def author_influence(spark: SparkSession, root: str) -> DataFrame:
    """Which authors the conversation follows, from the reposts of the whole archive."""
    return influence.author_influence(load(spark, root, "posts"), run_folder(spark, "influence"))
