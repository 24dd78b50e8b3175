"""Stream jobs: a stop and restart neither loses nor repeats rows; stream equals batch."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from moodtick.operators.daily import daily_measures
from moodtick.functions.measures import standin_sentiment
from moodtick.sources.landing import landed_lines
from moodtick.streaming.daily import (Seen, combine_partials, daily_batch, keep_on_time, run_daily_sentiment,
                                      settled_daily_sentiment, stream_posts)
from moodtick.streaming.intake import routed_lines, run_intake
from tests.helpers import sorted_rows

LINES = "file_name string, line_no int, landed_at timestamp, value string"


def _post(pid, created, text, lang="en"):
    # A post made up for the test.
    return json.dumps({"id": pid, "created_at": created, "lang": lang, "text": text,
                       "user": {"friends_count": 3, "followers_count": 10},
                       "entities": {"urls": [{"expanded_url": "x"}]}})


def _lines(spark):
    t0 = dt.datetime(2026, 8, 20, 12)
    rows = []
    for i in range(40):
        day = 20 + (i % 5)
        created = f"Thu Aug {day:02d} 10:00:00 +0000 2026"
        text = ["kavro up", "#Zeneth down", "kavro and zeneth", "nothing here"][i % 4]
        rows.append((f"feed=KAVRO/events.{i // 10}.json", i % 10 + 1,
                     t0 + dt.timedelta(hours=i), _post(i, created, text)))
    rows.append(("feed=KAVRO/events.0.json", 11, t0, "{broken"))
    rows.append(("feed=kavro/events.9.json.tmp", 1, t0, _post(99, "Thu Aug 20 10:00:00 +0000 2026",
                                                               "kavro")))
    # a very late post, landing after much newer ones
    rows.append(("feed=KAVRO/events.5.json", 1, t0 + dt.timedelta(days=5),
                 _post(77, "Mon Aug 03 10:00:00 +0000 2026", "kavro late")))
    return spark.createDataFrame(rows, LINES)


def _companies(spark):
    return spark.createDataFrame([("KAVRO", ["kavro"]), ("CYVS", ["Zeneth"])],
                                 "company_id string, keywords array<string>")


def _land(lines, folder, parts):
    (lines.repartitionByRange(parts, "landed_at").sortWithinPartitions("landed_at")
     .write.mode("overwrite").parquet(folder))
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    for k, f in enumerate(files):
        os.utime(os.path.join(folder, f), (1_700_000_000 + k, 1_700_000_000 + k))
    return [os.path.join(folder, f) for f in files]


def test_intake_restart_equals_batch(spark, scratch):
    lines = _lines(spark)
    files = _land(lines, f"{scratch}/all", 4)
    os.makedirs(f"{scratch}/landing")
    for f in files[:2]:
        os.link(f, f"{scratch}/landing/{os.path.basename(f)}")
    run_intake(spark, f"{scratch}/landing", _companies(spark), f"{scratch}/out", max_files=1)
    for f in files[2:]:
        os.link(f, f"{scratch}/landing/{os.path.basename(f)}")
    got = run_intake(spark, f"{scratch}/landing", _companies(spark), f"{scratch}/out")
    want = routed_lines(lines, _companies(spark))
    assert sorted_rows(got.collect()) == sorted_rows(want.collect())
    assert got.count() == got.select("company_id", "file_name", "line_no").distinct().count()
    archived = spark.read.text(f"{scratch}/out/archive").where(F.col("company_id") == "CYVS")
    assert archived.count() == want.where(F.col("company_id") == "CYVS").count()


def _brute_force_kept(rows, days=7):
    kept = []
    for r in rows:
        earlier = [o.ts for o in rows if o.landed_at < r.landed_at]
        if not earlier or r.ts >= max(earlier) - dt.timedelta(days=days):
            kept.append(r)
    return kept


def test_lateness_rule_matches_brute_force(spark, scratch):
    lines = _lines(spark)
    files = _land(lines, f"{scratch}/landing", 3)
    assert len(files) >= 2
    got = run_daily_sentiment(spark, f"{scratch}/landing", f"{scratch}/out", max_files=1)
    posts = stream_posts(lines).collect()
    kept_ids = sorted(r.id for r in _brute_force_kept(posts))
    assert 77 not in kept_ids
    want = daily_measures(stream_posts(lines).where(F.col("id").isin(kept_ids))
                          .withColumn("sentiment", standin_sentiment(F.col("id"))))
    assert sorted_rows(got.collect()) == sorted_rows(want.collect())


def test_keep_on_time_uses_earlier_batches(spark):
    lines = _lines(spark)
    posts = stream_posts(lines)
    far_future = int(dt.datetime(2026, 9, 30, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert keep_on_time(posts, Seen(far_future)).count() == 0
    assert keep_on_time(posts, Seen()).count() == len(_brute_force_kept(posts.collect()))


def test_lateness_with_an_instant_split_over_two_batches(spark, scratch):
    at = [dt.datetime(2026, 8, 20, 12, m, 0, us) for m, us in ((0, 0), (0, 5), (1, 0))]
    texts = [(1, "Thu Aug 20", at[0]), (2, "Thu Aug 20", at[1]), (3, "Sun Aug 30", at[1]),  # first batch
             (4, "Sat Aug 15", at[1]), (5, "Sat Aug 15", at[2]), (6, "Mon Aug 24", at[2])]
    rows = [("feed=KAVRO/events.1.json", i, landed, _post(i, f"{day} 10:00:00 +0000 2026", "x")) for i, day, landed in texts]
    handle = daily_batch(scratch, 7)
    for number, part in enumerate((rows[:3], rows[3:], rows[3:])):
        handle(spark.createDataFrame(part, LINES), min(number, 1))  # the second batch is run again
    kept = {r.day.day: r.total for r in combine_partials(spark.read.parquet(f"{scratch}/partials")).collect()}
    # post 4 landed with the newest one, not after it; post 5 landed after it and is too old
    assert kept == {20: 2, 30: 1, 15: 1, 24: 1}


def test_intake_of_raw_files_with_several_archive_files(spark, scratch):
    os.makedirs(f"{scratch}/raw/feed=KAVRO")
    lines = [_post(i, "Thu Aug 20 10:00:00 +0000 2026", "kavro") for i in range(23)] + ["", "{broken"]
    for name, part in (("1.json", lines[:9]), ("2.json", lines[9:]), ("3.json.tmp", lines)):
        with open(f"{scratch}/raw/feed=KAVRO/events.{name}", "w") as f:
            f.write("\n".join(part) + "\n")
    stream = landed_lines(spark.readStream, f"{scratch}/raw")
    got = run_intake(spark, stream, _companies(spark), f"{scratch}/out", roll_lines=5).collect()
    assert {(r.file_name, r.line_no, r.value) for r in got} == {
        (f"feed=KAVRO/events.{1 + (i > 8)}.json", i % 9 + 1 if i < 18 else i - 8, lines[i]) for i in range(23)}
    files = spark.read.text(f"{scratch}/out/archive").groupBy(F.input_file_name()).agg(F.collect_list("value").alias("v"))
    assert sorted(r.v for r in files.collect()) == sorted(lines[:23][k:k + 5] for k in range(0, 23, 5))
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 2


def test_settled_days_are_published_once(spark, scratch):
    lines = _lines(spark)
    files = _land(lines, f"{scratch}/all", 6)
    os.makedirs(f"{scratch}/landing")
    seen = set()
    for part in (files[:3], files[3:]):
        for f in part:
            os.link(f, f"{scratch}/landing/{os.path.basename(f)}")
        final = run_daily_sentiment(spark, f"{scratch}/landing", f"{scratch}/out", max_files=1, lateness_days=1)
        rows = sorted_rows(settled_daily_sentiment(spark, f"{scratch}/out").collect())
        assert len({r[:2] for r in rows}) == len(rows) and seen <= set(rows)
        seen = set(rows)
    newest = max(r.ts for r in stream_posts(lines).collect())
    assert seen == {r for r in sorted_rows(final.collect())
                    if dt.datetime.combine(r[1], dt.time()) + dt.timedelta(days=2) <= newest}
    assert seen


def test_intake_quarantines_corrupt_lines(spark, scratch):
    lines = _lines(spark)
    _land(lines, f"{scratch}/landing", 2)
    run_intake(spark, f"{scratch}/landing", _companies(spark), f"{scratch}/out")
    quarantined = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert [(r.file_name, r.line_no, r.value) for r in quarantined] == [
        ("feed=KAVRO/events.0.json", 11, "{broken")]


def test_settled_rows_are_final_and_old_enough(spark, scratch):
    lines = _lines(spark)
    _land(lines, f"{scratch}/landing", 2)
    final = run_daily_sentiment(spark, f"{scratch}/landing", f"{scratch}/out")
    settled = settled_daily_sentiment(spark, f"{scratch}/out")
    newest = max(r.ts for r in stream_posts(lines).collect())
    rows = settled.collect()
    assert all(r.day + dt.timedelta(days=8) <= newest.date() for r in rows)
    assert set(sorted_rows(rows)) <= set(sorted_rows(final.collect()))
