"""Influence of authors, from who reposts whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Share of an author's influence that passes on to the authors they repost.
PASSED_ON = 0.85
# Steps between two looks at the change, and the largest relative change of an author's influence
# between them at which it counts as settled.
STEPS = 5
SETTLED = 1e-4


def repost_links(posts: DataFrame) -> DataFrame:
    """One row per post id, author and other author whom it reposts; repeated deliveries count once."""
    return (posts.select("id", F.col("user.screen_name").alias("author"),
                         F.col("retweeted_status.user.screen_name").alias("original"))
            .where(F.col("author") != F.col("original")).distinct())


def _received(links: DataFrame, before: DataFrame) -> DataFrame:
    """What each reposted author receives when the influence of all is 1 + PASSED_ON * ``before``."""
    own = 1 + PASSED_ON * F.coalesce("received", F.lit(0.0))
    return (links.join(before.withColumnRenamed("name", "author"), "author", "left")
            .groupBy(F.col("original").alias("name")).agg(F.sum(F.col("share") * own).alias("received")))


def author_influence(posts: DataFrame, folder: str) -> DataFrame:
    """Every author with their reposts, the number of authors reposting them, and their influence.

    An author's influence is a small equal part plus what others pass on: each author deals 85% of
    their own influence to those they repost, by the number of reposts. Authors who repost nobody
    deal theirs equally to all. Influence sums to 1 over all authors. Leaving out those equal parts
    and scaling at the end gives the same values, so a step touches reposted authors only.

    Steps are stored below ``folder``, so a lost executor costs a few steps at most.
    """
    spark = posts.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    found = stored(repost_links(posts), "reposts")
    pairs = found.groupBy("author", "original").agg(F.count("*").alias("n"))
    totals = pairs.groupBy("author").agg(F.sum("n").alias("all"))
    links = stored(pairs.join(totals, "author").select("author", "original", (F.col("n") / F.col("all")).alias("share")),
                   "links")
    received = spark.createDataFrame([], "name string, received double")
    change, step = 1.0, 0
    while change > SETTLED:
        before, step = received, step + 1
        for _ in range(STEPS):
            received = _received(links, received)
        received = stored(received, f"step-{step}")
        grown = F.col("received") - F.coalesce("earlier", F.lit(0.0))
        change = (received.join(before.withColumnRenamed("received", "earlier"), "name", "left")
                  .agg(F.max(grown / (1 + PASSED_ON * F.col("received")))).first()[0] or 0.0)

    names = stored(posts.select(F.explode(F.array("user.screen_name", "retweeted_status.user.screen_name")).alias("name"))
                   .where("name is not null").distinct(), "names")
    total = names.count() + PASSED_ON * (received.agg(F.sum("received")).first()[0] or 0.0)
    reposts = (found.select("id", "original").distinct()
               .groupBy(F.col("original").alias("name")).agg(F.count("*").alias("reposts")))
    by = links.groupBy(F.col("original").alias("name")).agg(F.count("*").alias("reposted_by"))
    return (names.join(received, "name", "left").join(reposts, "name", "left").join(by, "name", "left")
            .na.fill(0, ["received", "reposts", "reposted_by"])
            .select(F.col("name").alias("author"), "reposts", "reposted_by",
                    ((1 + PASSED_ON * F.col("received")) / F.lit(float(total))).alias("influence")))
