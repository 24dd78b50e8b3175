"""Corpus preparation: from landed documents to token files, in five stages.

Each stage takes ``(spark, docs, root)`` and works on all rows that the stage before it kept.
``root`` holds the landed tables ``labels`` and ``benchmark`` that two of the stages read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.llm.decontamination import drop_leaks
from moodtick.llm.mixing import mean_rates, mix
from moodtick.llm.ngram_join import keep_one_per_component
from moodtick.llm.token_output import read_token_files, write_token_files
from moodtick.llm.toxicity import fit_toxicity, score_toxicity
from moodtick.llm.work import start, written
from moodtick.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents whose toxicity score is below 0.5."""
    folder = start(spark, "drop-toxic")
    key = F.xxhash64("doc_id", "text")  # a doc_id may be missing or shared
    scores = score_toxicity(docs.select(key.alias("doc_id"), "text"), fit_toxicity(docs, load(spark, root, "labels")))
    toxic = written(scores.where("score >= 0.5").select(F.col("doc_id").alias("row_key")).distinct(), folder, "toxic")
    return docs.withColumn("row_key", key).join(toxic, "row_key", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_component(docs, start(spark, "drop-copies"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return drop_leaks(docs, load(spark, root, "benchmark"), start(spark, "drop-leaks"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents so that small sources weigh more than their size, and shuffle them."""
    return mix(docs, written(mean_rates(docs), start(spark, "mix"), "rates"))


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token files and describe each document from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(docs, tokenizer, start(spark, "tokens")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the landed documents; each stage's result is written and read again."""
    folder = start(spark, "corpus")
    docs = load(spark, root, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, root), folder, f"stage-{k}")
    return docs
