"""License notices found by diagonal voting.

Every pair of neighbouring words of a text is hashed and joined with the places where license
templates hold the same pair. Matches that belong together have the same distance between text and
template, so they vote for one diagonal. Diagonals next to each other, as an added or missing word
makes them, are merged before a span is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtick.llm.work import start
from moodtick.tables import load

# Phrases that count wherever their words stand consecutively, and their labels.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]
# The Creative Commons licenses and how their names are written out.
CREATIVE_COMMONS = {
    "by": "attribution", "by-sa": "attribution sharealike", "by-nd": "attribution noderivatives",
    "by-nc": "attribution noncommercial", "by-nc-sa": "attribution noncommercial sharealike",
    "by-nc-nd": "attribution noncommercial noderivatives"}
# Longer notices, found with small changes too. Openings of the public license texts.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files the software to deal in the software without restriction"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    *[(f"cc-{kind}", f"licensed under cc {kind.replace('-', ' ')}") for kind in CREATIVE_COMMONS],
    *[(f"cc-{kind}", f"licensed under a creative commons {name}") for kind, name in CREATIVE_COMMONS.items()],
]
# Words that a span may add or miss between two of its diagonals.
DRIFT = 2
# Share of a notice's word pairs that a span must hold; short templates must match whole.
COVERAGE = 0.7
WHOLE_BELOW = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str | Column) -> Column:
    """Lower-cased words: runs of ASCII letters and digits and of all other scripts' characters."""
    lowered = F.translate(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def template_places(spark: SparkSession, templates: list[tuple[str, str, bool]]) -> DataFrame:
    """One row for each pair of neighbouring words of each template (label, text, is_base)."""
    rows = [(n, label, text, base) for n, (label, text, base) in enumerate(templates)]
    frame = spark.createDataFrame(rows, "template int, label string, text string, base boolean")
    listed = frame.withColumn("words", words("text")).withColumn("pairs", F.size("words") - 1)
    return (listed.select("template", "label", "base", "pairs", F.posexplode(pair_hashes("words")).alias("at", "pair"))
            .where("at < pairs"))


def pair_hashes(column: str) -> Column:
    """xxhash64 of each word of an array and its follower."""
    return F.zip_with(F.col(column), F.slice(column, 2, F.greatest(F.size(column), F.lit(1))),
                      lambda a, b: F.xxhash64(a, b))


def find_spans(docs: DataFrame, templates: list[tuple[str, str, bool]]) -> DataFrame:
    """Accepted spans of templates: (row_key, label, base, first_word, last_word, score).

    ``row_key`` is a hash of doc_id and text, so repeated rows share their spans. A template must
    have two words or more.
    """
    places = F.broadcast(template_places(docs.sparkSession, templates))  # bounded by the template list
    pairs = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), words("text").alias("words"))
    pairs = pairs.select("row_key", F.posexplode(pair_hashes("words")).alias("place", "pair"))
    votes = (pairs.join(places, "pair")
             .groupBy("row_key", "template", "label", "base", "pairs", (F.col("place") - F.col("at")).alias("diagonal"))
             .agg(F.countDistinct("at").alias("votes"), F.min("place").alias("low"), F.max("place").alias("high")))
    whole = votes.where(f"votes = pairs AND (base OR pairs < {WHOLE_BELOW})")
    loose = votes.where(f"NOT base AND pairs >= {WHOLE_BELOW} AND votes > 1")
    order = Window.partitionBy("row_key", "template").orderBy("diagonal")
    fresh = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT, F.lit(True)).cast("int")
    merged = (loose.withColumn("fresh", fresh).withColumn("run", F.sum("fresh").over(order))
              .groupBy("row_key", "template", "label", "base", "pairs", "run")
              .agg(F.sum("votes").alias("votes"), F.min("low").alias("low"), F.max("high").alias("high")))
    merged = merged.where(F.col("votes") >= COVERAGE * F.col("pairs")).where("high - low < 1.5 * pairs + 2")
    score = F.least(F.lit(1.0), F.col("votes") / F.col("pairs")).alias("score")
    columns = ["row_key", "label", "base", F.col("low").alias("first_word"), (F.col("high") + 1).alias("last_word"), score]
    spans = whole.select(*columns).union(merged.select(*columns))
    # where several notices begin at one word, the longest counts: a name may go on after another one
    longest = F.max("last_word").over(Window.partitionBy("row_key", "first_word", "base"))
    return spans.withColumn("longest", longest).where("base OR last_word = longest").drop("longest")


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]] | None = None,
                  notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """License labels of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of the phrases), first_word and last_word (smallest and
    largest start of such a place, else null), base_labels, labels (notices too; both distinct,
    sorted and joined by commas) and score (the best share of a template found, 0 without one).
    Null and empty texts have no words and no labels. Repeated rows each get their row back.
    """
    templates = [(*t, True) for t in phrases or PHRASES] + [(*t, False) for t in notices or NOTICES]
    spans = find_spans(docs, templates)
    start_word = F.when(F.col("base"), F.col("first_word"))

    def join_labels(label: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(label)), ",")
    found = spans.groupBy("row_key").agg(
        F.count_if("base").alias("n_base"), F.min(start_word).alias("first_word"), F.max(start_word).alias("last_word"),
        join_labels(F.when(F.col("base"), F.col("label"))).alias("base_labels"),
        join_labels(F.col("label")).alias("labels"), F.max("score").alias("score"))
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
                       F.size(words("text")).cast("long").alias("n_words"))
    return rows.join(found, "row_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every landed document."""
    start(spark, "license-scan")
    return scan_licenses(load(spark, root, "documents"))
