"""Rules by hand, run weights against a plain model, and verdicts on urls that no rule covers."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodtick.llm.lookup import with_lookup
from moodtick.llm.url_filter import RUN, SMOOTHING, SYMBOLS, count_runs, judge_urls, run_weights
from moodtick.session import run_folder

SCHEMA = "page_id long, url string, host string, score string"


def judged(spark, urls):
    rows = spark.createDataFrame([(i, u, "own", "own") for i, u in enumerate(urls)], SCHEMA)
    return [tuple(r)[1:5] for r in sorted(judge_urls(rows, run_folder(spark, "test")).collect())]


def test_rules(spark):
    got = judged(spark, [
        "http://A.Example.NET/en/1", "https://example.net/de/1", "http://badexample.net/en/x", "http://x.net", "https://NET/?q",
        "ftp://fr.org/fr/x#y", "http://example.com/de/?a://net/", None, "", "example.net/en/", "http://x.com/EN/", "http://É.net/#"])
    assert [g[:3] for g in got] == [
        ("a.example.net", "/en/1", "example.net/en/"), ("example.net", "/de/1", "net/"), ("badexample.net", "/en/x", "net/"),
        ("x.net", "", None), ("net", "/", "net/"), ("fr.org", "/fr/x", "org/fr/"), ("example.com", "/de/", "example.com/de/"),
        ("", "", None), ("", "", None), ("", "", None), ("x.com", "/EN/", None), ("É.net", "/", "net/")]
    assert [g[3] for g in got[:3]] == ["allow", "block", "block"] and {g[3] for g in got} <= {"allow", "block"}


def test_weights_equal_a_plain_model(spark):
    good, bad = ["a.b/c", "a.b/cc", "a.x"], ["z.b/q", "z.z"]
    examples = spark.createDataFrame([(u, True) for u in good] + [(u, False) for u in bad], "address string, accepted boolean")
    runs = ["a.b/c", "\u0002a.b/", "zzzzz", "b/c\u0003"[-5:].rjust(5, "\u0002")]
    asked = spark.createDataFrame([(r, 1) for r in runs], "run string, n long")
    got = {r.run: r.weight for r in run_weights(asked, count_runs(examples)).collect()}

    def chance(urls, run):
        seen, after = Counter(), Counter()
        for u in urls:
            text = "\u0002" * (RUN - 1) + u + "\u0003"
            for end in range(RUN, len(text) + 1):
                for n in range(1, RUN + 1):
                    seen[text[end - n:end]] += 1
                    after[n, text[end - n:end - 1]] += 1
        p = 1 / SYMBOLS
        for n in range(1, RUN + 1):
            p = (seen[run[-n:]] + SMOOTHING * p) / (after[n, run[-n:-1]] + SMOOTHING)
        return p
    assert got == {r: pytest.approx(math.log(chance(good, r)) - math.log(chance(bad, r))) for r in runs}


def test_urls_without_a_rule_follow_the_models(spark):
    rng = random.Random(5)
    urls = []
    for i in range(900):  # made-up sites: casino paths are only on rejected hosts
        word = "".join(rng.choices("abcdefgh", k=5))
        urls.append((f"http://{word}.org/fr/news/{i}", f"http://{word}.net/casino/{i}", f"http://{word}.info/news/{i}",
                     f"http://{word}.info/casino/{i}")[i % 4])
    got = judged(spark, urls + ["http://long.info/casino/" + "casino" * 20_000])
    right = [g[3] == ("allow" if "/news/" in u else "block") for g, u in zip(got, urls, strict=False)]
    assert sum(right) >= 0.98 * len(right) and got[-1][3] == "block"
    assert judged(spark, []) == []


def test_lookup_with_frequent_and_null_keys(spark):
    keys = [None] * 500 + ["often"] * 2000 + [f"k{i}" for i in range(3000)] + ["k1", "unknown"]
    rows = spark.createDataFrame(list(enumerate(keys)), "row long, key string")
    table = rows.where("key is null or key <> 'unknown'").groupBy("key").agg(F.count("*").alias("n"), F.max("row").alias("last"))
    got = {r.row: (r.key, r["last"]) for r in with_lookup(rows, table, "key", F.col("row")).collect()}
    last = {k: i for i, k in enumerate(keys) if k != "unknown"}
    assert got == {i: (k, last.get(k)) for i, k in enumerate(keys)}
