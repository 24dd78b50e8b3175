"""Words of a company's posts by day: what stands out, and what it says about the next sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtick.functions.text import tokens

# Number of places tried for the cut between up and down.
CUTS = 1000


def word_counts(flat: DataFrame) -> DataFrame:
    """How many of a company's posts of a day hold each word; ``flat`` holds flattened posts.

    A post delivered more than once counts once, with the words of all its deliveries.
    """
    texts = flat.groupBy("company_id", "day", "id").agg(F.collect_set("text").alias("texts"))
    words = F.array_distinct(F.flatten(F.transform("texts", tokens)))
    return (texts.select("company_id", "day", F.explode(words).alias("word"))
            .groupBy("company_id", "day", "word").agg(F.count("*").alias("posts")))


def talking_points(flat: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each company's day that are most unusually frequent, best first.

    ``expected`` is the number of posts that would hold the word if it were as frequent as over all
    days of the company; ``score`` is the likelihood ratio of the two (of Poisson counts). Words of a
    single post, and words no more frequent than usual, are left out.
    """
    days = (flat.select("company_id", "day", "id").distinct().groupBy("company_id", "day").agg(F.count("*").alias("n"))
            .withColumn("all_posts", F.sum("n").over(Window.partitionBy("company_id"))))
    counts = word_counts(flat).withColumn("usual", F.sum("posts").over(Window.partitionBy("company_id", "word")))
    posts, expected = F.col("posts"), F.col("expected")
    scored = (counts.where(posts >= 2).join(days, ["company_id", "day"])
              .where(posts * F.col("all_posts") > F.col("n") * F.col("usual"))
              .withColumn("expected", F.col("n") * F.col("usual") / F.col("all_posts"))
              .withColumn("score", 2 * (posts * F.ln(posts / expected) - posts + expected)))
    best = Window.partitionBy("company_id", "day").orderBy(F.desc("score"), "word")
    return (scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("company_id", "day", "position", "word", "posts", "expected", "score"))


def _three_days_on(rows: DataFrame) -> DataFrame:
    """Each row under the three days after its own: the sessions that it speaks for."""
    return rows.withColumn("day", F.explode(F.transform(F.sequence(F.lit(1), F.lit(3)), lambda k: F.date_add("day", k))))


def _best_cut(trained: DataFrame) -> tuple[float, float] | None:
    """The cut that parts up from down best over rows (margin, label), and the spread of margins.

    Margins are counted in ``CUTS`` equal steps, so only that many counts reach the driver. A cut
    below or above all margins is tried too: it predicts the more frequent label throughout.
    """
    low, high, ups, n = trained.agg(F.min("margin"), F.max("margin"), F.sum("label"), F.count("*")).first()
    if not n or ups in (0, n):
        return None
    step = (high - low) / CUTS or 1.0
    counts = (trained.groupBy(F.ceil((F.col("margin") - low) / step).alias("place"))
              .agg(F.sum("label").alias("up"), F.count("*").alias("n")).orderBy("place").collect())
    right, best, cut = ups, ups, low - step
    for row in counts:  # all margins up to this place become down
        right += row.n - 2 * row.up
        if right > best:
            best, cut = right, low + (row.place + 0.5) * step
    return cut, (high - low) / 10 or 1.0


def direction_from_words(flat: DataFrame, labels: DataFrame, first_test: str, folder: str) -> DataFrame:
    """Each session's direction, learned from the words of the company's posts of the three days before.

    One word model serves all companies. It learns from the sessions before ``first_test``: a word's
    weight is the log ratio of its frequencies before up and before down sessions, and a session's
    margin is the mean weight of its words. Sessions without posts in those days have no row; score
    and prediction are NULL where the model had no sessions to learn from, or all of one label.
    """
    spark = flat.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    key = ["company_id", "day"]
    posts = (_three_days_on(flat.select(*key, "id").distinct()).distinct().groupBy(*key).agg(F.count("*").alias("posts")))
    sessions = stored(labels.select(*key, "label").join(posts, key).select(
        *key, (F.col("day") < F.lit(first_test).cast("date")).alias("trained"), "posts", "label"), "sessions")
    words = stored(_three_days_on(word_counts(flat)).groupBy(*key, "word").agg(F.sum("posts").alias("n"))
                   .join(sessions.select(*key, "trained", "label"), key), "words")

    up, down = F.col("up") + 1, F.col("down") + 1
    seen = stored(words.where("trained").groupBy("word").agg(
        F.sum(F.col("n") * F.col("label")).alias("up"), F.sum(F.col("n") * (1 - F.col("label"))).alias("down")), "seen")
    all_up, all_down = seen.agg(F.sum(up), F.sum(down)).first()
    weights = seen.select("word", (F.ln(up / F.lit(all_up or 1)) - F.ln(down / F.lit(all_down or 1))).alias("weight"))
    # rounded, so that the order of adding up doesn't show
    margin = F.round(F.sum(F.col("n") * F.coalesce("weight", F.lit(0.0))) / F.sum("n"), 9)
    margins = words.join(weights, "word", "left").groupBy(*key).agg(margin.alias("margin"))
    judged = stored(sessions.join(margins, key, "left").na.fill(0.0, ["margin"]), "margins")
    found = _best_cut(judged.where("trained"))
    score = F.lit(None).cast("double")
    if found:
        cut, spread = found
        score = 1 / (1 + F.exp((cut - F.col("margin")) / spread))
    return judged.select(*key, "trained", "posts", "label", score.alias("score"),
                         F.when(score.isNotNull(), (score > 0.5).cast("int")).alias("prediction"))
