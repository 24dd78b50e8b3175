"""Joining many rows with a table of unique keys, where some keys may have very many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is frequent if more than this share of all rows has it, so at most 1 / SHARE keys are.
SHARE = 0.001


def with_lookup(rows: DataFrame, table: DataFrame, key: str, spread: Column) -> DataFrame:
    """Left join of ``rows`` with ``table`` on ``key``; a null key matches a null key.

    ``table`` has each key once and, as ``n``, the number of rows with that key. The few frequent
    keys are broadcast. Their rows are spread over all tasks by ``spread``, which must depend on
    the row alone, so no task gets all rows of one key.
    """
    total = table.agg(F.sum("n").alias("n")).first().n or 0
    names = [F.col(f"`{c}`") for c in rows.columns]
    values = [c for c in table.columns if c not in (key, "n")]
    frequent = F.broadcast(table.where(F.col("n") > SHARE * total).select(
        F.col(key).alias("_often"), F.struct(*values).alias("_found")))
    rare = table.where(F.col("n") <= SHARE * total).select(F.col(key).alias("_rare"), F.struct(*values).alias("_sought"))
    rows = rows.select("*", F.lit(0).alias("_own")).join(frequent, F.col(key).eqNullSafe(F.col("_often")), "left")
    place = F.when(F.col("_found").isNull(), 0).otherwise(1 + F.pmod(F.hash(spread), F.lit(10_000)))
    rows = rows.withColumn("_own", place).join(
        rare.withColumn("_place", F.lit(0)), F.col(key).eqNullSafe(F.col("_rare")) & (F.col("_own") == F.col("_place")), "left")
    found = F.coalesce("_found", "_sought")
    return rows.select(*names, *[found[c].alias(c) for c in values])
