"""Labelled rows that a classifier may learn from, and the hold-out rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of all rows that no classifier learns from; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % FOLDS == 0, F.lit(False))


def labelled_rows(labels: DataFrame, label: str) -> DataFrame:
    """All labelled keys outside the hold-out, each once, as (doc_id, label).

    Keys without a label, and keys labelled both ways, are left out.
    """
    return (labels.where(f"doc_id is not null and {label} in (0, 1)").where(~held_out())
            .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
            .where("label = other").select("doc_id", "label"))


def training_rows(labels: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` of the ``labelled_rows`` of each class, in hash order."""
    rows, ordered = labelled_rows(labels, label), F.xxhash64("doc_id")
    return (rows.where("label = 1").orderBy(ordered).limit(limit)
            .union(rows.where("label = 0").orderBy(ordered).limit(limit)))
