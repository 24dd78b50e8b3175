"""Mixing sources to target weights by Poisson replication.

Each source has a mean number of repetitions. A document's own number is drawn from the Poisson
distribution of that mean, by inverting it at a hash of the document, so that a rerun draws the
same numbers. Then all copies are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.llm.work import start, written
from moodtick.tables import load

# Powers of a source's size: 1 keeps the mix as it is, 0 gives all sources the same weight.
EVENNESS = 0.7
MOST_COPIES = 1_000


def uniform(seed: int, *columns: str | Column) -> Column:
    """A number from 0 to 1 that depends on the seed and the columns alone."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits.cast("double") + 0.5) / F.lit(float(1 << 53))


def poisson(mean: Column, at: Column) -> Column:
    """The Poisson quantile of ``mean`` at ``at``: the least k with P(X <= k) >= at.

    The sum runs over at most ``MOST_COPIES`` terms, far beyond what a mean of up to 500 can reach;
    larger means are drawn in parts by the caller.
    """
    # terms follow from one another: p(k) = p(k - 1) * mean / k; the walk ends by itself for the
    # mean rates in use because only terms up to mean + 12 * sqrt(mean) + 20 are laid out
    top = F.least(F.lit(MOST_COPIES), F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int"))
    begin = F.struct(F.exp(-mean).alias("term"), F.exp(-mean).alias("total"), F.lit(0).alias("count"))

    def step(state: Column, k: Column) -> Column:
        term = state["term"] * mean / k
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"),
                        (state["count"] + (state["total"] < at).cast("int")).alias("count"))
    return F.aggregate(F.sequence(F.lit(1), top), begin, step, lambda s: s["count"])


def mean_rates(docs: DataFrame, weights: DataFrame | None = None, size: float = 1.0) -> DataFrame:
    """Mean repetitions of each source: (source_key, rate).

    ``weights`` (source, weight) are the target shares; without them, a source weighs its number of
    documents to the power ``EVENNESS``. ``size`` is the size of the mix over that of the input.
    Sources without a target weight are left out of the mix; a null source is one source.
    """
    counts = docs.groupBy(F.col("source").alias("source_key")).agg(F.count("*").cast("double").alias("n"))
    if weights is None:
        counts = counts.withColumn("weight", F.pow("n", F.lit(EVENNESS)))
    else:
        weights = weights.groupBy(F.col("source").alias("key")).agg(F.sum("weight").cast("double").alias("weight"))
        counts = counts.join(weights, F.col("source_key").eqNullSafe(F.col("key"))).drop("key")
    total = counts.agg(F.sum("n").alias("all_n"), F.sum("weight").alias("all_weight"))
    rates = counts.join(F.broadcast(total), F.lit(True))
    return rates.selectExpr("source_key", f"{size} * all_n * weight / all_weight / n AS rate").where("rate > 0")


def mix(docs: DataFrame, rates: DataFrame, seed: int = 1) -> DataFrame:
    """Repeat each row of ``docs`` by its Poisson number and shuffle all copies.

    Returns the columns of ``docs``. A document's number depends on its doc_id, text and the seed,
    so repeated rows get the same number each. Null, empty and very long texts are mixed like others. An
    empty table gives an empty mix. Copies are dealt to tasks, and ordered there, by a hash: one shuffle
    mixes them all. Spark broadcasts ``rates`` if their size is known to be small, as it is for a stored
    table; then no source is gathered anywhere.
    """
    names = docs.columns
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
                        F.col("source").alias("key"), uniform(seed, "doc_id", "text").alias("at"))
    counted = keyed.join(rates, F.col("key").eqNullSafe(F.col("source_key")))
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / 500)).cast("int")
    draws = F.transform(F.sequence(F.lit(1), parts), lambda k: poisson(
        F.col("rate") / parts, F.when(k == 1, F.col("at")).otherwise(uniform(seed, "at", k))))
    copies = counted.withColumn("copies", F.aggregate(draws, F.lit(0), lambda a, b: a + b)).where("copies > 0")
    order = uniform(seed + 1, "at", "copy")
    return (copies.select("row", "at", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select("row", order.alias("place")).repartition("place").sortWithinPartitions("place")
            .select("row.*"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All landed documents, mixed so that small sources weigh more than their size."""
    docs = load(spark, root, "documents")
    return mix(docs, written(mean_rates(docs), start(spark, "mixing"), "rates"))
