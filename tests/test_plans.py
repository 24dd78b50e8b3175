"""Plan shape: pushdown, pruning, broadcast dimensions and no Python in SQL jobs."""

from moodtick.plans import posts, quotes
from moodtick.plans.sentiment import sql_daily_sentiment


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flatten_reads_only_needed_columns_and_pushes_language(spark, data_dir):
    plan = _plan(posts.daily_sentiment_by_feed(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)]" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    for unused in ("retweeted_status", "source", "in_reply_to_screen_name", "hashtags"):
        assert unused not in scan


def test_routing_broadcasts_the_keyword_table(spark, data_dir):
    plan = _plan(posts.route_posts(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_quotes_and_daily_stay_in_the_jvm(spark, data_dir):
    for df in (quotes.current_quotes(spark, f"{data_dir}/sf0.001"),
               posts.daily_sentiment_by_feed(spark, f"{data_dir}/sf0.001")):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sql_function_has_no_python(spark, data_dir):
    plan = _plan(sql_daily_sentiment(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scoring_broadcasts_model_tables_and_stays_in_the_jvm(spark, data_dir, scratch):
    from moodtick.operators.sentiment import SentimentModel, fit_sentiment_model
    from moodtick.sources.posts import flatten_posts
    from moodtick.tables import load
    root = f"{data_dir}/sf0.001"
    fit_sentiment_model(load(spark, root, "labelled_text")).write.parquet(f"{scratch}/m")
    model = SentimentModel(spark.read.parquet(f"{scratch}/m"))
    scored = model.classify(flatten_posts(load(spark, root, "posts")))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
