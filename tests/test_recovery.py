"""Closures, strict lines, number text, and jobs that go on after a failure or an empty day."""

import datetime as dt

from pyspark.sql import functions as F

from moodtick.functions.measures import number_text
from moodtick.operators.calendar import with_next_trading_day
from moodtick.plans.daily_run import run_day
from moodtick.plans.sentiment import aggregate_day
from moodtick.sources.posts import parse_lines
from moodtick.sources.store import read_keyed, upsert


def test_next_trading_day_after_closed_weeks(spark):
    closed = [(dt.date(2026, 3, 9) + dt.timedelta(k),) for k in range(12) if k % 7 < 5]
    days = spark.createDataFrame([(dt.date(2026, 3, 5),), (dt.date(2026, 3, 6),), (dt.date(2026, 3, 18),)], "day date")
    for listed, after in ((closed[:5], dt.date(2026, 3, 16)), (closed, dt.date(2026, 3, 23))):
        got = with_next_trading_day(days, spark.createDataFrame(listed, "day date"))
        got = {r.day: r.next_trading_day for r in got.collect()}
        assert got[dt.date(2026, 3, 5)] == dt.date(2026, 3, 6)
        assert got[dt.date(2026, 3, 6)] == after
    none = with_next_trading_day(days, spark.createDataFrame([], "day date")).collect()
    assert {r.next_trading_day for r in none if r.day.day == 6} == {dt.date(2026, 3, 9)}


def test_number_text_has_no_exponent(spark):
    texts = {0.0004: "0.0004", 12345678.9: "12345678.9", 1e7: "10000000.0", -0.9: "-0.9", 0.0: "0.0", 1e-5: "0.00001",
             1e21: "1000000000000000000000.0", 1.5e-19: "0.00000000000000000015", -1.25e-7: "-0.000000125",
             0.0001234567890123456: "0.0001234567890123456", -123456789.125: "-123456789.125"}
    rows = spark.createDataFrame([(x,) for x in texts], "x double").select("x", number_text(F.col("x")).alias("t"))
    assert {r.x: r.t for r in rows.collect()} == texts


def test_only_one_whole_json_object_is_a_post(spark):
    # made-up lines: valid ones, and ones corrupted on purpose
    good = ['{"id":1}', '\t{"id":1} ', '{"id":1,"extra":[1,{"a":2}]}', '{"id":1,"text":"[x] {y}"}', '{"id":1,"text":"{y"}',
            '{"id":1,"text":null,"entities":{"urls":[{"expanded_url":null},null,{"expanded_url":"5"}]}}']
    bad = ['{"id":1} trailing', '{"id":1}{"id":2}', "{'id':1}", '{"id":1}} more', '{"id":1}] more', '{"id":1},{"id":2}',
           '{"id":1,"text":5}', '{"id":1,"user":{"name":{"a":1}}}', '{"id":1,"lang":true}',
           '{"id":1,"entities":{"urls":[{"expanded_url":null},{"expanded_url":[1]}]}}', '{"id":1', '[{"id":1}]', '{"id":1,"lang":{"a":1}}', '{"id":1,"user":"x"}', "", None, "null", "﻿{}"]
    rows = spark.createDataFrame([(x,) for x in good + bad], "value string")
    got = parse_lines(rows).collect()
    assert [r.value for r in got if not r.corrupt] == good
    assert all(r.id == 1 for r in got if not r.corrupt)
    assert all(r.id is None for r in got if r.corrupt)


def test_upsert_after_an_interrupted_one(spark, scratch):
    table = f"{scratch}/t"
    upsert(spark, table, spark.createDataFrame([(1, "a")], "k int, v string"), ["k"])
    # made up: what a writer leaves that was killed before it finished
    spark.createDataFrame([(9, "half")], "k int, v string").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/v=2")
    assert [tuple(r) for r in read_keyed(spark, table).collect()] == [(1, "a")]
    upsert(spark, table, spark.createDataFrame([(2, "b")], "k int, v string"), ["k"])
    assert sorted(map(tuple, read_keyed(spark, table).collect())) == [(1, "a"), (2, "b")]


def test_day_without_posts_gives_no_rows(spark, data_dir, scratch):
    assert aggregate_day(spark, f"{data_dir}/sf0.001", "2020-01-01", scratch).count() == 0


def test_daily_run_remembers_its_predictions(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    run_day(spark, root, "2026-08-27", scratch)
    first = {r.company_id: r for r in read_keyed(spark, f"{scratch}/training/predictions").collect()}
    report = run_day(spark, root, "2026-08-28", scratch)
    got = {r.company_id: r for r in report.where("day = '2026-08-27'").collect()}
    methods = ("regression", "svm", "decisiontree")
    assert first
    for company, made in first.items():
        assert [made[m] for m in methods] == [got[company][m] for m in methods]
