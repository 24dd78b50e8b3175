"""The archive by day: lines are added once, only touched days change, and days can become empty."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from moodtick.plans.archive import landed_archive, load_landed_posts, load_lines, refresh_days
from moodtick.plans.posts import screen_companies
from moodtick.plans.sentiment import aggregate_day
from moodtick.sources.archive import add_lines, read_archive
from moodtick.sources.days import read_days, replace_days
from moodtick.tables import load
from tests.helpers import sorted_rows

LINES = "file_name string, line_no int, landed_at timestamp, value string"


def made_up_lines(spark):
    """Made-up landing files: several days, another language, corrupt lines, a file in progress."""
    def post(i, day, lang="en"):
        return json.dumps({"id": i, "created_at": f"Mon Aug {day:02d} 10:00:00 +0000 2026", "lang": lang, "text": "x",
                           "user": {"friends_count": 1, "followers_count": i}})
    at = dt.datetime(2026, 8, 30)
    rows = [("feed=kavro/events.1.json", 1, at, post(1, 3)), ("feed=kavro/events.1.json", 2, at, post(1, 3)),
            ("feed=kavro/events.1.json", 3, at, post(None, 4)), ("feed=kavro/events.1.json", 3, at, post(None, 4)),
            ("feed=CYVS/events.1.json", 1, at, post(5, 5, "es")), ("feed=CYVS/events.1.json", 2, at, "{broken"),
            ("feed=CYVS/events.1.json", 3, at, post(6, 6).replace("Mon", "Day")), ("feed=CYVS/events.2.json.tmp", 1, at, post(7, 7))]
    return spark.createDataFrame(rows, LINES)


@pytest.fixture()
def few_days(spark, data_dir, scratch):
    """A folder with the posts of a few days and the made-up lines."""
    posts = load(spark, f"{data_dir}/sf0.001", "posts")
    posts.where(F.col("created_at").rlike("Aug 0[2-5]|not")).write.parquet(f"{scratch}/few/posts.parquet")
    made_up_lines(spark).write.parquet(f"{scratch}/few/post_lines.parquet")
    return f"{scratch}/few"


def test_lines_in_batches_and_again_give_the_same_tables(spark, few_days, scratch):
    root, lines = few_days, made_up_lines(spark)
    for name, batches in (("once", [lines]), ("parts", [lines.where("line_no > 1"), lines, lines])):
        base = f"{scratch}/{name}"
        landed_archive(spark, root, base)
        before = refresh_days(spark, base)
        renewed = [{r.day for r in load_lines(batch, base).collect()} for batch in batches]
        if name == "once":
            first = sorted_rows(read_days(spark, f"{base}/daily_sentiment", before.schema).collect())
            assert renewed == [{dt.date(2026, 8, 3), dt.date(2026, 8, 4)}]
        else:
            assert renewed[-1] == set()
    assert sorted_rows(read_days(spark, f"{base}/daily_sentiment", before.schema).collect()) == first
    added = read_archive(spark, f"{base}/archive").where("file_name is not null").collect()
    assert sorted((r.feed, r.line_no, str(r.day)) for r in added) == [
        ("CYVS", 1, "2026-08-05"), ("CYVS", 3, "None"), ("KAVRO", 1, "2026-08-03"), ("KAVRO", 2, "2026-08-03"),
        ("KAVRO", 3, "2026-08-04")]
    old = {(r.company_id, r.day): r.total for r in before.collect()}
    for r in read_days(spark, f"{base}/daily_sentiment", before.schema).collect():
        assert r.total - r.landed == old.get((r.company_id, r.day), 0)


def test_a_refresh_makes_up_for_one_that_was_killed(spark, few_days, scratch):
    landed_archive(spark, few_days, scratch)
    refresh_days(spark, scratch)
    add_lines(made_up_lines(spark), f"{scratch}/archive")  # the run ends here, before its refresh
    assert {str(r.day) for r in load_landed_posts(spark, few_days, scratch).collect()} == {"2026-08-03", "2026-08-04"}


def test_an_emptied_day_has_no_rows(spark, scratch):
    days = [dt.date(2026, 8, d) for d in (1, 2, 3)]
    rows = spark.createDataFrame([(d, i) for i, d in enumerate(days * 2)], "day date, v int")
    replace_days(rows, scratch)
    left = replace_days(rows.where(F.col("day") == days[0]), scratch, lambda d: d < days[2])
    assert sorted(map(tuple, left.collect())) == [(days[0], 0), (days[0], 3), (days[2], 2), (days[2], 5)]
    assert replace_days(rows.limit(0), scratch).count() == 0


def test_a_daily_run_reads_only_its_day(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    daily = aggregate_day(spark, root, "2026-08-27", scratch)
    assert daily.count() > 0
    posts = read_archive(spark, landed_archive(spark, root, scratch)).where("day = '2026-08-27'")
    plan = posts._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_screening_ignores_repeated_deliveries(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    for name in ("companies", "posts"):
        table = load(spark, root, name)
        (table.union(table) if name == "posts" else table).write.parquet(f"{scratch}/{name}.parquet")
    assert sorted_rows(screen_companies(spark, scratch).collect()) == sorted_rows(screen_companies(spark, root).collect())
