"""Laws of the feature jobs: no look-ahead, and serving equals training."""

from pyspark.sql import functions as F

from moodtick.operators.history import FEATURES, trailing_days
from moodtick.operators.daily import daily_measures
from moodtick.plans import features
from moodtick.plans.posts import standin_scored
from tests.helpers import sorted_rows


def test_dropping_a_days_posts_never_changes_its_features(spark, data_dir):
    scored = standin_scored(spark, f"{data_dir}/sf0.001")
    day = scored.groupBy("day").count().orderBy(F.col("count").desc()).first()["day"]
    full = trailing_days(daily_measures(scored)).where(F.col("day") == F.lit(day))
    without = trailing_days(daily_measures(scored.where(F.col("day") != F.lit(day)))) \
        .where(F.col("day") == F.lit(day))
    assert sorted_rows(full.collect()) == sorted_rows(without.collect())


def test_serving_equals_training_when_previous_quotes_agree(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    first, last = "2026-08-03", "2026-08-31"
    serve = features.serving_features(spark, root, first, last)
    asof = features.asof_previous_change(spark, root, first, last)
    train = features.training_set(spark, root).join(
        features.previous_session_change(spark, root).select("company_id", "day", "prev_day"),
        ["company_id", "day"])
    pairs = (train.alias("t").join(asof.alias("a"), ["company_id", "day"])
             .where(F.col("t.prev_day") == F.col("a.prev_day"))
             .join(serve.alias("s"), ["company_id", "day"]))
    rows = pairs.select(*[F.col(f"t.{f}").alias(f"t{f}") for f in FEATURES],
                        *[F.col(f"s.{f}").alias(f"s{f}") for f in FEATURES]).collect()
    assert rows
    for r in rows:
        assert [r[f"t{f}"] for f in FEATURES] == [r[f"s{f}"] for f in FEATURES]
