"""URL filter: rules for known sites, character language models for all other urls.

The urls that a rule accepts train one model and those that a rule rejects another. Both are
variable-order Markov models: the chance of a character after its context is smoothed with the
chance after the next shorter context, down to single characters. A url that no rule covers is
judged by its log-likelihood under the two models: their difference, divided by the length, must
reach a threshold that is calibrated on rule-covered urls the models have not seen.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.llm.lookup import with_lookup
from moodtick.llm.work import start, written
from moodtick.tables import load

# (verdict, host, path); a rule covers its host with all subdomains, below its path.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
         ("allow", "org", "/fr/"))
# Longest run of characters that the models count, and the weight of the shorter context.
RUN = 5
SMOOTHING = 2.0
SYMBOLS = 256
# Width of the steps in which the threshold is searched.
STEP = 0.01
# Marks the places before a url, its end, and "any character" in a context's key.
_BEFORE, _END, _ANY = "\u0002", "\u0003", "\u0001"


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null and where no ``://`` is."""
    text, parts = F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(text, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, parts, 2)


def covering_rule(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """The longest rule that covers a url, as text, and its verdict; null where none does."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, site, below in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(below)
        found, verdict = F.when(fits, site + below).otherwise(found), F.when(fits, what).otherwise(verdict)
    return found, verdict


def runs(address: Column) -> Column:
    """Every character of an address, and its end, behind the characters before it."""
    padded = F.concat(F.lit(_BEFORE * (RUN - 1)), address, F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{RUN}}}))"), F.lit(1))


def _keys(run: Column) -> list[Column]:
    """For each length up to ``RUN``: the end of a run, and its context followed by any character."""
    keys = []
    for n in range(1, RUN + 1):
        keys += [F.substring(run, RUN + 1 - n, n), F.concat(F.substring(run, RUN + 1 - n, n - 1), F.lit(_ANY))]
    return keys


def count_runs(examples: DataFrame) -> DataFrame:
    """How often accepted and rejected ``examples`` (address, accepted) hold each key."""
    held = examples.select("accepted", F.explode(runs(F.col("address"))).alias("run"))
    held = held.groupBy("run").agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    return held.select(F.explode(F.array(*_keys(F.col("run")))).alias("key"), "good", "bad").groupBy("key").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad"))


def run_weights(asked: DataFrame, counts: DataFrame) -> DataFrame:
    """For each run of ``asked`` (run, n): how much likelier an accepted url goes on like this (log)."""
    keys = asked.select("run", F.posexplode(F.array(*_keys(F.col("run")))).alias("place", "key"))
    table = keys.groupBy("key").agg(F.count("*").alias("n")).join(counts, "key", "left")
    found = with_lookup(keys, table, "key", F.col("run"))
    at = [[F.coalesce(F.sum(F.when(F.col("place") == k, F.col(c))), F.lit(0)).alias(f"{c}{k}") for k in range(2 * RUN)]
          for c in ("good", "bad")]
    found = found.groupBy("run").agg(*at[0], *at[1])
    chance = {}
    for c in ("good", "bad"):
        chance[c] = F.lit(1 / SYMBOLS)
        for k in range(0, 2 * RUN, 2):
            chance[c] = (F.col(f"{c}{k}") + SMOOTHING * chance[c]) / (F.col(f"{c}{k + 1}") + SMOOTHING)
    weights = found.select("run", (F.log(chance["good"]) - F.log(chance["bad"])).alias("weight"))
    return asked.join(weights, "run")


def calibrate(scores: DataFrame) -> float:
    """The threshold on ``scores`` (score, accepted) with the fewest wrong urls of both kinds.

    Each kind counts as a whole, however many urls it has. Without one of them it is 0.
    """
    steps = scores.groupBy(F.floor(F.col("score") / STEP).alias("step")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")).orderBy("step").collect()
    good, bad = sum(r.good for r in steps), sum(r.bad for r in steps)
    if not good or not bad:
        return 0.0
    best, low, high, lost, caught, before = 2.0, 0, 0, 0, 0, steps[0].step
    for r in steps:
        wrong = lost / good + 1 - caught / bad
        if wrong < best:
            best, low = wrong, before
        if wrong == best:
            high = r.step  # all thresholds from low to high are equally good
        lost, caught, before = lost + r.good, caught + r.bad, r.step + 1
    return STEP * (low + high) / 2


def judge_urls(urls: DataFrame, folder: str, rules: tuple = RULES) -> DataFrame:
    """Allow or block each row of ``urls`` (page_id, url); other columns are not read.

    Returns page_id, host, path, rule, verdict and score, the normalised log-likelihood difference
    of the urls that no rule covers. Every row gives one row, repeated ones too. A null url is
    judged as an empty text; urls are used whole, however long. Without urls that rules accept or
    without ones that they reject, the threshold is 0.
    """
    host, path = url_parts("url")
    rows = urls.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = covering_rule(F.col("host"), F.col("path"), rules)
    rows = rows.select("*", rule.alias("rule"), verdict.alias("ruled"))
    rest = F.regexp_replace(F.coalesce("url", F.lit("")), r"(?s)^.*?://[^/?#]*", "")
    known = written(rows.groupBy("url").agg(
        F.count("*").alias("n"), (F.first("ruled") == "allow").alias("accepted"),
        F.first(F.concat("host", rest)).alias("address")), folder, "urls")
    unseen = F.xxhash64("url") % 5 == 0
    counts = written(count_runs(known.where(F.col("accepted").isNotNull() & ~unseen)), folder, "counts")
    asked = known.where(F.col("accepted").isNull() | unseen)
    places = asked.select("url", "n", "accepted", F.explode(runs(F.col("address"))).alias("run"))
    weights = written(run_weights(places.groupBy("run").agg(F.count("*").alias("n")), counts), folder, "weights")
    scores = written(with_lookup(places, weights, "run", F.col("url")).groupBy("url", "n", "accepted").agg(
        F.avg("weight").alias("score")), folder, "scores")
    cut = calibrate(scores.where(F.col("accepted").isNotNull()))
    judged = with_lookup(rows, scores.where(F.col("accepted").isNull()).drop("accepted"), "url", F.col("page_id"))
    by_score = F.when(F.col("score") >= cut, "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_score).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the url of every landed page."""
    return judge_urls(load(spark, root, "pages"), start(spark, "url-filter"))
