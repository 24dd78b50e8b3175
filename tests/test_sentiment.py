"""The n-gram sentiment model: counting laws and classifier behaviour."""

from pyspark.sql import functions as F

from moodtick.operators import sentiment
from moodtick.operators.sentiment import SentimentModel, fit_sentiment_model
from moodtick.plans.sentiment import train_sentiment_model
from moodtick.tables import load


def _labelled(spark):
    # Short labelled texts made up for the test, with dirty labels and repeats.
    rows = [(1, "great win love", "pos"), (2, "love great results", " POS"),
            (3, "awful crash loss", "neg"), (4, "crash awful broken", "neg "),
            (5, "meeting on monday", "neu"), (6, "ab", "pos"), (7, None, "neg"),
            (8, "great win love", "neg"), (9, "ignored", "Neutral"), (10, "x", None)]
    return spark.createDataFrame(rows, "sample_id long, text string, category string")


def test_counts_and_priors(spark):
    model = {(r.category, r.gram): r["count"] for r in fit_sentiment_model(_labelled(spark)).collect()}
    assert model[("pos", None)] == 3 and model[("neg", None)] == 3 and model[("neu", None)] == 1
    assert model[("pos", "gre")] == 2 and model[("neg", "gre")] == 1
    grams_pos = sum(v for (c, g), v in model.items() if c == "pos" and g is not None)
    assert grams_pos == (len("great win love") - 2) + (len("love great results") - 2)


def test_counts_sum_law_on_real_text(spark, data_dir):
    labelled = load(spark, f"{data_dir}/sf0.001", "labelled_text")
    model = fit_sentiment_model(labelled)
    got = dict(model.where(F.col("gram").isNotNull()).groupBy("category")
               .agg(F.sum("count")).collect())
    clean = F.lower(F.trim(F.col("category")))
    want = dict(labelled.where(clean.isin("pos", "neg", "neu") & F.col("text").isNotNull())
                .groupBy(clean).agg(F.sum(F.greatest(F.length("text") - 2, F.lit(0))))
                .collect())
    assert got == want


def test_classifier_beats_majority_on_training_rows(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    model = SentimentModel(train_sentiment_model(spark, root, f"{scratch}/model"))
    labelled = load(spark, root, "labelled_text")
    clean = F.lower(F.trim(F.col("category")))
    rows = labelled.where(clean.isin("pos", "neg", "neu") & F.col("text").isNotNull()) \
        .withColumn("want", F.when(clean == "pos", 1).when(clean == "neg", -1).otherwise(0))
    scored = model.classify(rows).collect()
    right = sum(r.sentiment == r.want for r in scored)
    majority = max(sum(r.want == v for r in scored) for v in (-1, 0, 1))
    assert right > majority * 1.2


def test_equal_texts_equal_codes_and_null_text(spark, scratch):
    labelled = _labelled(spark)
    fit_sentiment_model(labelled).write.parquet(f"{scratch}/m")
    model = SentimentModel(spark.read.parquet(f"{scratch}/m"))
    texts = spark.createDataFrame([(1, "great win"), (2, "great win"), (3, None), (4, "")],
                                  "k int, text string")
    got = {r.k: r.sentiment for r in model.classify(texts).collect()}
    assert got[1] == got[2]
    assert got[3] == got[4]
    alone = {r.k: r.sentiment for r in model.classify(texts.where("k = 1")).collect()}
    assert alone[1] == got[1]


def test_holdout_quality_laws(spark, data_dir):
    from moodtick.plans.sentiment import sentiment_holdout_quality
    rows = sentiment_holdout_quality(spark, f"{data_dir}/sf0.01").collect()
    assert sorted(r.category for r in rows) == ["neg", "neu", "pos"]
    actual = sum(r.n_actual for r in rows)
    assert actual == sum(r.n_predicted for r in rows) > 0
    accuracy = sum(r.n_correct for r in rows) / actual
    assert accuracy > max(r.n_actual for r in rows) / actual
    assert all(r.n_correct <= min(r.n_actual, r.n_predicted) for r in rows)


def test_sql_function_classifies_any_text_like_the_batch_job(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    model = SentimentModel(train_sentiment_model(spark, root, f"{scratch}/model"))
    model.register("mood")
    posts = load(spark, root, "posts").select("text")
    # made-up texts that no table holds: odd ones, and mixtures of known words
    other = spark.createDataFrame([(t,) for t in (None, "", "ab", "\U0001f600\U0001f600x", "never seen zqx " * 50)], "text string")
    mixed = posts.select(F.concat("text", F.lit(" "), F.reverse("text")).alias("text"))
    scored = model.classify(posts.union(other).union(mixed)).withColumn("own", F.expr("mood(text)"))
    codes = {(r.sentiment, r.own) for r in scored.select("sentiment", "own").distinct().collect()}
    assert len(codes) > 1 and all(a == b for a, b in codes)


def test_scoring_compiles_every_step_and_never_shuffles_grams_for_a_small_model(spark, scratch, monkeypatch):
    fit_sentiment_model(_labelled(spark)).write.parquet(f"{scratch}/m")
    # made-up texts: short ones, characters of one to four bytes, and bytes that are no text
    texts = spark.createDataFrame([(t,) for t in (None, "", "ab", "abc", "great € win", "\U0001f600é crash",
                                                  "love awful broken results")], "text string").union(
        spark.sql("SELECT CAST(X'67726561FF74C3' AS STRING)"))

    def scored():
        model = SentimentModel(spark.read.parquet(f"{scratch}/m")).classify(texts)
        return model._jdf.queryExecution().executedPlan().toString(), {(r.text, r.sentiment) for r in model.collect()}

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan, codes = scored()
        assert "lambdafunction" not in plan  # Spark interprets these, once for each character
        assert plan.count("BroadcastExchange") == 2
        monkeypatch.setattr(sentiment, "BROADCAST_ROWS", 0)
        plan, joined = scored()
        assert "BroadcastExchange" not in plan and joined == codes and len(codes) == 8
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
