"""Stored tables: upserts and day replacement are idempotent."""

import datetime as dt

from pyspark.sql import functions as F

from moodtick.plans.quotes import load_quote_batch
from moodtick.sources.quotes import current_quotes
from moodtick.sources.store import read_keyed, replace_partitions, upsert
from moodtick.tables import load
from tests.helpers import sorted_rows


def test_upsert_last_write_wins_and_rerun(spark, scratch):
    a = spark.createDataFrame([("X", 1, 1.0), ("Y", 1, 2.0)], "k string, d int, v double")
    b = spark.createDataFrame([("X", 1, 5.0), ("Z", 2, 3.0)], "k string, d int, v double")
    upsert(spark, f"{scratch}/t", a, ["k", "d"])
    upsert(spark, f"{scratch}/t", b, ["k", "d"])
    first = sorted_rows(read_keyed(spark, f"{scratch}/t").collect())
    upsert(spark, f"{scratch}/t", b, ["k", "d"])
    assert sorted_rows(read_keyed(spark, f"{scratch}/t").collect()) == first
    assert first == [("X", 1, 5.0), ("Y", 1, 2.0), ("Z", 2, 3.0)]


def test_quote_batches_equal_one_load(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    lines, companies = load(spark, root, "quote_lines"), load(spark, root, "companies")
    want = sorted_rows(current_quotes(lines, companies).collect())
    files = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    half = files[len(files) // 2]
    table, rejects = f"{scratch}/q", f"{scratch}/r"
    # newer half first, then the older half, then everything again
    load_quote_batch(spark, lines.where(F.col("source_file") >= half), companies, table, rejects)
    load_quote_batch(spark, lines.where(F.col("source_file") < half), companies, table, rejects)
    load_quote_batch(spark, lines, companies, table, rejects)
    got = read_keyed(spark, table).select("company_id", "day", "price", "volume", "change")
    assert sorted_rows(got.collect()) == want
    n_rejects = read_keyed(spark, rejects).count()
    assert n_rejects == read_keyed(spark, rejects).select("fetch_id").distinct().count()


def test_replace_partitions_touches_only_given_days(spark, scratch):
    d1, d2 = dt.date(2026, 8, 1), dt.date(2026, 8, 2)
    first = spark.createDataFrame([(d1, 1), (d2, 2)], "day date, v int")
    replace_partitions(first, f"{scratch}/p")
    replace_partitions(spark.createDataFrame([(d2, 9), (d2, 10)], "day date, v int"),
                       f"{scratch}/p")
    got = sorted((r.day, r.v) for r in spark.read.parquet(f"{scratch}/p").collect())
    assert got == [(d1, 1), (d2, 9), (d2, 10)]
