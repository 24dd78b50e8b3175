"""Character n-gram language-model sentiment classifier, trained and applied on Spark.

Training counts every run of ``n`` consecutive code points per category, plus one
prior row per category (``gram`` NULL, ``count`` = its training texts). A text's
score for category c is

    ln(prior_c / N) + sum over its grams g of  ln(count_c(g) + 1) - ln(count_c(ctx(g)) + V)

where ``ctx(g)`` is the first n-1 code points of g, ``count_c(ctx)`` counts grams
of c that start with that context, and V is the number of distinct code points
seen in training (plus one for unseen ones). Each log is rounded to integer
millionths, so sums are exact in any order; ties go to the category name that
sorts first.

Classification never leaves the JVM: texts are de-duplicated, exploded into
grams, joined with the per-gram and per-context log-probability tables (broadcast
after a row count, else shuffle-joined), and summed per text. There are about as
many grams as characters, so each of these steps is one that Spark compiles, and
grams are looked up by a 64-bit hash instead of their text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtick.functions.measures import sentiment_code
from moodtick.functions.text import strip_space

# Categories the classifier is trained on.
CATEGORIES = ("pos", "neg", "neu")
GRAM = 3
_SCALE = 1_000_000
# Most rows of a log-probability table that every executor gets whole, at some 60 bytes each.
BROADCAST_ROWS = 1_000_000


def clean_category(category: Column) -> Column:
    """Trimmed, lower-cased label; NULL unless it is a known category."""
    c = F.lower(strip_space(category))
    return F.when(c.isin(*CATEGORIES), c)


def _points(text: Column) -> Column:
    """A text as UTF-32, four bytes for each code point (NULL as the empty string)."""
    return F.encode(F.coalesce(text, F.lit("")), "UTF-32")


def gram_rows(texts: DataFrame, n: int = GRAM, text_col: str = "text") -> DataFrame:
    """One row for every run of ``n`` consecutive code points, as ``gram`` in place of the text.

    Grams are UTF-32, so cutting one out takes as long at the end of a text as at its start. A text
    shorter than ``n`` has one row whose gram is NULL.
    """
    last = F.length("_points") - (4 * n - 1)
    starts = F.when(last >= 1, F.sequence(F.lit(1), last, F.lit(4)))
    others = [c for c in texts.columns if c != text_col]
    return (texts.select(*others, _points(F.col(text_col)).alias("_points"))
            .select(*others, "_points", F.explode_outer(starts).alias("_start"))
            .select(*others, F.substring("_points", F.col("_start"), F.lit(4 * n)).alias("gram")))


def fit_sentiment_model(labelled: DataFrame, n: int = GRAM) -> DataFrame:
    """Gram counts per category plus one prior row per category (gram NULL)."""
    rows = (labelled.select(clean_category(F.col("category")).alias("category"), "text")
            .where(F.col("category").isNotNull() & F.col("text").isNotNull()))
    counts = (gram_rows(rows, n).where(F.col("gram").isNotNull())
              .groupBy("category", "gram").agg(F.count(F.lit(1)).alias("count"))
              .withColumn("gram", F.decode("gram", "UTF-32")))
    priors = rows.groupBy("category").agg(
        F.lit(None).cast("string").alias("gram"), F.count(F.lit(1)).alias("count"))
    return counts.unionByName(priors)


def text_key(text: Column) -> Column:
    """A 128-bit fingerprint of a text (NULL as the empty string): two independent
    hashes and the length. Equal texts share it; distinct texts colliding is
    negligible (about 1e-9 for 1e10 distinct texts)."""
    t = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(t).alias("h1"), F.hash(t).alias("h2"),
                    F.length(t).alias("n"))


def _millionths(x: Column) -> Column:
    return F.round(x * _SCALE).cast("bigint")


class SentimentModel:
    """Log-probability tables derived once from a stored model table."""

    def __init__(self, model: DataFrame, n: int = GRAM):
        self.n = n
        priors = model.where(F.col("gram").isNull()).select("category", "count").collect()
        if not priors:
            raise ValueError("sentiment model has no categories")
        self.categories = sorted(r["category"] for r in priors)
        total = sum(r["count"] for r in priors)
        self.prior = {r["category"]: round(math.log(r["count"] / total) * _SCALE)
                      for r in priors}
        grams_only = model.where(F.col("gram").isNotNull())
        chars = gram_rows(grams_only.select("gram"), 1, "gram").distinct().count()
        self.vocab = chars + 1
        cats = self.categories
        per_gram = grams_only.groupBy("gram").pivot("category", cats).agg(F.sum("count"))
        per_ctx = (grams_only.withColumn("ctx", F.substring("gram", 1, n - 1))
                   .groupBy("ctx").pivot("category", cats).agg(F.sum("count")))
        v = float(self.vocab)
        ctx_lp = per_ctx.select(
            "ctx", *[_millionths(-F.log(F.coalesce(F.col(c), F.lit(0)) + v)).alias(f"u_{c}")
                     for c in cats])
        gram_lp = (per_gram.withColumn("ctx", F.substring("gram", 1, n - 1))
                   .join(per_ctx.select("ctx", *[F.col(c).alias(f"ctx_{c}") for c in cats]),
                         "ctx")
                   .select("gram", *[_millionths(
                       F.log(F.coalesce(F.col(c), F.lit(0)) + 1.0)
                       - F.log(F.coalesce(F.col(f"ctx_{c}"), F.lit(0)) + v)).alias(f"g_{c}")
                       for c in cats]))
        # Both tables are vocabulary-sized: cached once.
        self.gram_lp = gram_lp.cache()
        self.ctx_lp = ctx_lp.cache()
        self.unseen = round(-math.log(v) * _SCALE)
        self._gram_lookup = self._lookup(self.gram_lp, "gram")
        self._ctx_lookup = self._lookup(self.ctx_lp, "ctx")

    @staticmethod
    def _lookup(table: DataFrame, text_col: str) -> DataFrame:
        """A log-probability table by the hash of its text, marked for broadcast if it is small enough.

        Two texts sharing a hash are negligible (about 1e-7 for a million entries and as many texts).
        """
        values = [c for c in table.columns if c != text_col]
        keyed = table.select(F.xxhash64(_points(F.col(text_col))).alias(f"{text_col}_hash"), *values)
        return F.broadcast(keyed) if table.count() <= BROADCAST_ROWS else keyed

    def _categories(self, texts: DataFrame, text_col: str) -> DataFrame:
        """Best category per distinct text, with the parts of its ``text_key`` as columns.

        Grams carry the compact key instead of the text, so the exploded rows and
        the shuffles stay small however long the texts are.
        """
        cats, key = self.categories, ["h1", "h2", "n"]
        distinct = texts.select(text_key(F.col(text_col)).alias("key"),
                                F.coalesce(F.col(text_col), F.lit("")).alias("text")
                                ).distinct()
        occ = gram_rows(distinct.select("key.*", "text"), self.n).select(
            *key, F.col("gram").isNull().alias("short"), F.xxhash64("gram").alias("gram_hash"),
            F.xxhash64(F.substring("gram", 1, 4 * (self.n - 1))).alias("ctx_hash"))
        joined = (occ.join(self._gram_lookup, "gram_hash", "left")
                  .join(self._ctx_lookup, "ctx_hash", "left"))
        lp = {c: F.when(F.col("short"), F.lit(0)).otherwise(
            F.coalesce(F.col(f"g_{c}"), F.col(f"u_{c}"), F.lit(self.unseen))) for c in cats}
        sums = joined.groupBy(*key).agg(*[F.sum(lp[c]).alias(f"s_{c}") for c in cats])
        scored = F.array(*[F.struct((-(F.col(f"s_{c}") + F.lit(self.prior[c]))).alias("neg"),
                                    F.lit(c).alias("category")) for c in cats])
        return sums.select(*key, F.array_min(scored)["category"].alias("category"))

    def text_categories(self, texts: DataFrame, text_col: str = "text") -> DataFrame:
        """Best category per distinct text, keyed by ``text_key`` (NULL text is scored
        as the empty string)."""
        return self._categories(texts, text_col).select(F.struct("h1", "h2", "n").alias("key"), "category")

    def classify(self, df: DataFrame, text_col: str = "text",
                 out_col: str = "sentiment") -> DataFrame:
        """Add ``out_col``: the sentiment code (1, 0, -1) of each row's text.

        Equal texts get equal codes and no row's code depends on another row.
        """
        parts = {"h1": "_h1", "h2": "_h2", "n": "_n"}
        best = self._categories(df, text_col).select(
            *[F.col(k).alias(part) for k, part in parts.items()], sentiment_code(F.col("category")).alias(out_col))
        key = text_key(F.col(text_col))
        keyed = df.withColumns({part: key[k] for k, part in parts.items()})
        return keyed.join(best, [*parts.values()], "left").drop(*parts.values())

    def register(self, function: str = "sentiment") -> None:
        """Make this model a SQL function from a text to its sentiment code, for this session.

        The log probabilities become one value in a session variable: a list of small buckets, in
        which the hash of a gram tells the bucket. The function is a single expression over it, so a
        query scores just the rows that it selects, in place, with the same codes as ``classify``.
        """
        spark, cats = self.gram_lp.sparkSession, self.categories
        entries = self.gram_lp.select("gram", F.array(*[f"g_{c}" for c in cats]).alias("lp")).union(
            self.ctx_lp.select("ctx", F.array(*[f"u_{c}" for c in cats])))
        buckets = max(1, entries.count())
        held = entries.groupBy(F.pmod(F.xxhash64("gram"), F.lit(buckets)).alias("id")).agg(
            F.collect_list(F.struct("gram", "lp")).alias("entries"))
        table = spark.range(buckets).join(held, "id", "left").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("id", "entries"))), lambda b: b["entries"]).alias("model"))
        table.createOrReplaceTempView(f"{function}_model_source")
        spark.sql(f"DECLARE OR REPLACE VARIABLE {function}_model ARRAY<ARRAY<STRUCT<gram: STRING, lp: ARRAY<BIGINT>>>>")
        spark.sql(f"SET VAR {function}_model = (SELECT model FROM {function}_model_source)")
        spark.catalog.dropTempView(f"{function}_model_source")

        def found(key: str) -> str:
            return (f"get(filter(get({function}_model, CAST(pmod(xxhash64({key}), {buckets}) AS INT)), "
                    f"e -> e.gram = {key}), 0).lp")

        prior = ", ".join(f"{self.prior[c]}L" for c in cats)
        unseen = ", ".join(f"{self.unseen}L" for _ in cats)
        codes = ", ".join({"pos": "1", "neg": "-1"}.get(c, "0") for c in cats)
        grams_of = (f"transform(sequence(1, greatest(1, length(t) - {self.n - 1})), i -> substring(t, i, {self.n}))")
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {function}(t STRING) RETURNS INT RETURN
            aggregate(
              filter({grams_of}, g -> length(g) = {self.n}), array({prior}),
              (total, g) -> zip_with(total, coalesce({found("g")}, {found(f"substring(g, 1, {self.n - 1})")},
                                                     array({unseen})), (a, b) -> a + b),
              total -> get(array({codes}), CAST(array_position(total, array_max(total)) AS INT) - 1))
        """)
