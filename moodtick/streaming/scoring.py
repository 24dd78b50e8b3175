"""Classify landed posts as they arrive, writing each micro-batch exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtick.operators.sentiment import SentimentModel
from moodtick.streaming.daily import stream_posts
from moodtick.streaming.source import batch_path, landing_stream, run_to_end

SCORED_COLUMNS = ["file_name", "line_no", "company_id", "id", "ts", "day", "followers",
                  "friends", "n_urls", "sentiment"]


def scoring_batch(model: SentimentModel, out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        posts = stream_posts(batch).persist()
        scored = model.classify(posts).select(*SCORED_COLUMNS)
        scored.write.mode("overwrite").parquet(batch_path(f"{out}/scored", batch_id))
        posts.unpersist()
    return handle


def run_scoring(spark: SparkSession, landing: str | DataFrame, model: SentimentModel, out: str,
                max_files: int = 4) -> DataFrame:
    """Consume what has landed and return every scored post written so far."""
    run_to_end(landing_stream(spark, landing, max_files), scoring_batch(model, out),
               f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/scored").select(*SCORED_COLUMNS)
