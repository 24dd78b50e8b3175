"""Small hand-computed cases for the operators, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodtick.functions.measures import margin_direction, sentiment_code, up_label
from moodtick.operators import calendar, history, outcomes
from moodtick.operators.daily import daily_measures
from moodtick.operators.metrics import curve_areas
from moodtick.operators.routing import route_posts
from moodtick.schema import POST_SCHEMA
from moodtick.sources.posts import flatten_posts, parse_post_lines
from moodtick.sources.quotes import parse_quote_lines

D = dt.date.fromisoformat


def _posts(spark, rows):
    """Raw posts in the declared schema plus landing metadata (invented values)."""
    schema = T.StructType(POST_SCHEMA.fields + [T.StructField("feed", T.StringType()),
                                                T.StructField("landed_at", T.TimestampType())])
    full = []
    for r in rows:
        user = None if r.get("no_user") else {
            "screen_name": "u", "name": "U", "friends_count": r.get("friends"),
            "followers_count": r.get("followers"), "statuses_count": 1, "verified": False,
            "utc_offset": 0, "time_zone": None}
        links = r.get("links")
        entities = {"urls": None if links is None else [{"expanded_url": "x"}] * links,
                    "user_mentions": [], "hashtags": []}
        full.append((r["id"], r["created_at"], None, False, r.get("lang", "en"), 0, None,
                     entities, r.get("text", "t"), user, None, r.get("feed", "tsla"),
                     dt.datetime(2016, 7, 20)))
    return spark.createDataFrame(full, schema)


DAILY_ROWS = [
    dict(id=1, created_at="Mon Jul 18 10:00:00 +0000 2016", followers=100, friends=7, links=2, s=1),
    dict(id=2, created_at="Mon Jul 18 23:59:59 +0000 2016", followers=10, friends=0, links=0, s=-1),
    dict(id=3, created_at="Mon Jul 18 12:00:00 +0000 2016", followers=5, friends=3, links=None, s=0),
    dict(id=4, created_at="Mon Jul 18 13:00:00 +0000 2016", followers=None, friends=1, links=1, s=1),
    dict(id=5, created_at="Mon Jul 18 14:00:00 +0000 2016", lang="es", followers=900, friends=1,
         links=1, s=1),
    dict(id=6, created_at="Mon Jul 18 23:30:00 -0200 2016", followers=1, friends=1, links=1, s=1),
    dict(id=7, created_at="not a date", followers=1, friends=1, links=0, s=1),
]


@pytest.mark.parametrize("missing,neutral_urls", [(0, 0), (-1, -1)])
def test_daily_aggregate(spark, missing, neutral_urls):
    flat = flatten_posts(_posts(spark, DAILY_ROWS), missing_urls=missing)
    codes = spark.createDataFrame([(r["id"], r["s"]) for r in DAILY_ROWS], "id long, sentiment int")
    got = {r["day"]: r for r in daily_measures(flat.join(codes, "id")).collect()}
    assert set(got) == {D("2016-07-18"), D("2016-07-19")}
    a = got[D("2016-07-18")]
    assert (a.total, a.positive, a.neutral, a.negative) == (4, 103.0, 7.0, 10.0)
    assert (a.positive_urls, a.neutral_urls, a.negative_urls) == (3, neutral_urls, 0)
    b = got[D("2016-07-19")]
    assert (b.total, b.positive, b.neutral, b.negative, b.positive_urls) == (1, 2.0, 0.0, 0.0, 1)
    assert all(r.company_id == "TSLA" for r in got.values())


def test_weight_rules(spark):
    rows = [dict(id=1, created_at="Mon Jul 18 10:00:00 +0000 2016", followers=3, friends=-1),
            dict(id=2, created_at="Mon Jul 18 10:00:00 +0000 2016", followers=3, friends=None),
            dict(id=3, created_at="Mon Jul 18 10:00:00 +0000 2016", no_user=True),
            dict(id=4, created_at="Mon Jul 18 10:00:00 +0000 2016", lang="EN"),
            dict(id=5, created_at="2016-07-18T10:00:00Z"),
            dict(id=6, created_at="1468836000000"),
            dict(id=7, created_at="")]
    flat = {r.id: r for r in flatten_posts(_posts(spark, rows)).collect()}
    assert set(flat) == {1, 2, 3}
    assert flat[1].weight is None and flat[2].weight is None and flat[3].weight is None
    assert flat[3].followers is None and flat[3].n_urls == 0


HOLIDAYS_2016 = ["2016-07-04", "2016-09-05", "2016-10-12"]


def _holidays(spark, days=HOLIDAYS_2016):
    return spark.createDataFrame([(D(d),) for d in days], "day date")


def test_next_trading_day(spark):
    days = spark.createDataFrame([(D(d),) for d in
                                  ["2016-07-01", "2016-07-22", "2016-09-02", "2016-10-11"]],
                                 "day date")
    got = {r.day.isoformat(): r.next_trading_day.isoformat() for r in
           calendar.with_next_trading_day(days, _holidays(spark)).collect()}
    assert got == {"2016-07-01": "2016-07-05", "2016-07-22": "2016-07-25",
                   "2016-09-02": "2016-09-06", "2016-10-11": "2016-10-13"}


def test_trading_calendar_holiday_on_weekend(spark):
    cal = calendar.trading_calendar(spark, _holidays(spark, ["2016-07-09", "2016-07-11",
                                                             "2016-07-11"]),
                                    "2016-07-08", "2016-07-12")
    got = {r.day.isoformat(): (r.is_weekday, r.is_trading, r.next_trading_day.isoformat())
           for r in cal.collect()}
    assert got["2016-07-08"] == (True, True, "2016-07-12")
    assert got["2016-07-09"] == (False, False, "2016-07-12")
    assert got["2016-07-11"] == (True, False, "2016-07-12")
    assert got["2016-07-12"] == (True, True, "2016-07-13")


def _daily(spark, days):
    cols = ["total", "positive", "neutral", "negative", "positive_urls", "neutral_urls",
            "negative_urls"]
    rows = [("TSLA", D(d), i + 1, 1.0 * i, 2.0, 3.0, 1, 0, 0) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, ["company_id", "day"] + cols)


def test_trailing_days_need_three_calendar_days(spark):
    daily = _daily(spark, ["2016-07-15", "2016-07-16", "2016-07-17", "2016-07-18", "2016-07-20"])
    got = history.trailing_days(daily).collect()
    assert sorted(r.day.isoformat() for r in got) == ["2016-07-18", "2016-07-19"]
    row = [r for r in got if r.day == D("2016-07-18")][0]
    assert (row.d1_total, row.d2_total, row.d3_total) == (3, 2, 1)


def _quotes(spark, rows):
    return spark.createDataFrame([("TSLA", D(d), c) for d, c in rows],
                                 "company_id string, day date, change double")


def test_previous_session_and_asof(spark):
    q = _quotes(spark, [("2016-07-18", 0.5), ("2016-07-20", -0.25)])
    prev = history.previous_session_change(q, _holidays(spark)).collect()
    assert [r for r in prev if r.day == D("2016-07-20")] == []
    targets = spark.createDataFrame([("TSLA", D("2016-07-20"))], "company_id string, day date")
    asof = history.asof_previous_quote(targets, q).collect()
    assert [(r.prev_day, r.prev_change) for r in asof] == [(D("2016-07-18"), 0.5)]


def test_previous_session_skips_quote_on_holiday(spark):
    q = _quotes(spark, [("2016-10-11", 1.0), ("2016-10-12", 2.0), ("2016-10-13", 3.0)])
    prev = history.previous_session_change(q, _holidays(spark)).collect()
    assert [(r.day, r.prev_day, r.prev_change) for r in prev] == [
        (D("2016-10-13"), D("2016-10-11"), 1.0)]


def test_asof_without_earlier_quote(spark):
    q = _quotes(spark, [("2016-07-18", 0.5)])
    targets = spark.createDataFrame([("TSLA", D("2016-07-18")), ("IBM", D("2016-07-19"))],
                                    "company_id string, day date")
    got = {r.company_id: (r.prev_day, r.prev_change)
           for r in history.asof_previous_quote(targets, q).collect()}
    assert got == {"TSLA": (None, None), "IBM": (None, None)}


def test_labels_and_margins(spark):
    df = spark.createDataFrame([(-0.01,), (0.0,), (0.01,)], "x double")
    got = df.select(up_label(F.col("x")).alias("l"), margin_direction(F.col("x")).alias("m"))
    assert [(r.l, r.m) for r in got.collect()] == [(0, 0), (1, 1), (1, 1)]


def test_outcome_cells(spark):
    df = spark.createDataFrame([(0.0, 1), (-1.0, 0), (1.0, 0), (-1.0, 1), (1.0, None)],
                               "change double, prediction int")
    got = df.select(outcomes.classify_outcome(F.col("change"), F.col("prediction")).alias("o"))
    assert [r.o for r in got.collect()] == ["up_hit", "down_hit", "up_miss", "down_miss", None]


def test_recent_report_keeps_open_prediction(spark):
    preds = spark.createDataFrame([("TSLA", D("2016-07-21"), 0, 0, 1)],
                                  "company_id string, day date, regression int, svm int, "
                                  "decisiontree int")
    q = _quotes(spark, [("2016-07-20", 1.0)])
    got = outcomes.recent_report(preds, q).collect()
    assert [(r.day, r.change, r.decisiontree, r.regression, r.svm) for r in got] == [
        (D("2016-07-21"), None, 1, 0, 0)]


def test_routing_by_whole_words(spark):
    companies = spark.createDataFrame([
        ("TSLA", ["Tesla", "ElonMusk", " powerwall "]), ("IBM", ["ibm", "IBM"]),
        ("ORCL", ["oracle", "java"]), ("EMPT", []), ("NULL", None),
    ], "company_id string, keywords array<string>")
    posts = spark.createDataFrame([
        (1, "#Tesla and @IBM"), (2, "oracle java"), (3, "javascript"), (4, None),
        (5, "tesla's POWERWALL"), (6, "teslaish tesla_x"), (7, "TESLA news​ibm"),
    ], "id long, text string")
    got = sorted((r.id, r.company_id) for r in route_posts(posts, companies).collect())
    assert got == [(1, "IBM"), (1, "TSLA"), (2, "ORCL"), (5, "TSLA"), (7, "IBM"), (7, "TSLA")]


def test_quote_line_rejects(spark):
    lines = spark.createDataFrame([
        (1, '"IBM","N/A",N/A,N/A,N/A'), (2, ""), (3, "Symbol,Date,Price,Volume,Change"),
        (4, '"ibm","7/2/2016",10.5,100,+0.00'), (5, "IBM,07/02/2016,10.5,100,-0.35"),
        (6, '"IBM","2/30/2016",10.5,100,1.0'), (7, '"IBM","7/2/2016",NaN,100,1.0'),
        (8, '"IBM","7/2/2016",10.5'), (9, ' "IBM" , "7/2/2016" ,10.5,100,1.0'),
    ], "fetch_id long, line string")
    got = {r.fetch_id: r for r in parse_quote_lines(lines).collect()}
    assert [got[i].reason for i in range(1, 10)] == [
        "bad_value", "field_count", "bad_value", None, None, "bad_value", "bad_value",
        "field_count", None]
    assert (got[4].company_id, got[4].day, got[4].change) == ("IBM", D("2016-07-02"), 0.0)
    assert got[5].change == -0.35 and got[9].volume == 100


def test_sentiment_codes(spark):
    df = spark.createDataFrame([("pos",), ("neg",), ("neu",), (None,)], "c string")
    assert [r.s for r in df.select(sentiment_code(F.col("c")).alias("s")).collect()] == [
        1, -1, 0, 0]


def test_curve_areas_example(spark):
    df = spark.createDataFrame([("a", 0.9, 1), ("a", 0.8, 0), ("a", 0.8, 1), ("a", 0.3, 1),
                                ("a", 0.1, 0), ("b", 0.5, 1)], "g string, score double, label int")
    got = {r.g: r for r in curve_areas(df, ["g"]).collect()}
    assert got["a"].roc_area == pytest.approx(0.75)
    assert got["a"].pr_area == pytest.approx(0.847222, abs=1e-6)
    assert got["b"].roc_area is None and got["b"].pr_area == pytest.approx(1.0)


def test_parse_post_lines_quarantine(spark):
    # Landing lines invented for the test, including deliberately broken ones.
    good = '{"id": 5, "created_at": "Mon Jul 18 10:00:00 +0000 2016", "lang": "en", "x": 1}'
    rows = [
        ("feed=kavro/events.0.json", 1, good),
        ("feed=kavro/events.0.json", 2, ""),
        ("feed=kavro/events.0.json", 3, '{"id": 6, "text": "trunc'),
        ("feed=kavro/events.0.json", 4, '{"id": 7, "user": "someone"}'),
        ("feed=kavro/events.0.json", 5, "﻿" + good),
        ("feed=kavro/events.0.json", 6, "junk"),
        ("feed=kavro/events.1.json.tmp", 1, good),
    ]
    lines = spark.createDataFrame([(f, n, dt.datetime(2016, 7, 18), v) for f, n, v in rows],
                                  "file_name string, line_no int, landed_at timestamp, value string")
    got = {r.line_no: r for r in parse_post_lines(lines).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    assert [got[i].corrupt for i in range(1, 7)] == [False, True, True, True, True, True]
    assert got[1].feed == "KAVRO" and got[1].id == 5 and got[1].text is None
    assert all(got[i].id is None and got[i].user is None for i in range(2, 7))


def test_newest_records_are_bounded_and_ordered(spark):
    df = spark.createDataFrame([("A", D(f"2016-07-{d:02d}"), float(d)) for d in range(1, 10)]
                               + [("B", D("2016-07-01"), 1.0)],
                               "company_id string, day date, change double")
    got = {r.company_id: r.records for r in outcomes.newest_records(df, 3).collect()}
    assert [x.day.day for x in got["A"]] == [9, 8, 7]
    assert [x.change for x in got["B"]] == [1.0]


def test_read_posts_round_trip(spark, scratch):
    from moodtick.sources.posts import read_posts
    # JSON lines made up for the test, one of them broken on purpose.
    rows = spark.createDataFrame(
        [('{"id": 1, "lang": "en", "text": "kavro", "user": {"followers_count": 5}}',),
         ('{"id": 2, "lang": "es", "entities": {"urls": [{"expanded_url": "u"}]}}',),
         ('{"id": 3, "user": "not a struct"}',), ("not json",)], "value string")
    rows.coalesce(1).write.text(f"{scratch}/raw")
    got = {r.id: r for r in read_posts(spark, f"{scratch}/raw").collect() if r.id is not None}
    assert sorted(got) == [1, 2]
    assert got[1].user.followers_count == 5 and got[2].entities.urls[0].expanded_url == "u"
    flags = sorted(r.corrupt for r in read_posts(spark, f"{scratch}/raw").collect())
    assert flags == [False, False, True, True]
