"""Reach-weighted daily sentiment measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtick.schema import MEASURES

_CLASSES = (("positive", 1), ("neutral", 0), ("negative", -1))


def daily_measures(scored: DataFrame, sentiment_col: str = "sentiment",
                   keys: tuple = ("company_id", "day"), with_urls: bool = False,
                   legacy: bool = False, extra: tuple[Column, ...] = ()) -> DataFrame:
    """The seven daily measures per key: volume, weight per class, links per class.

    ``total`` counts rows, repeats included. A class weight sums ``weight`` over
    the rows of that class; NULL weights add nothing and an empty sum is 0.
    With ``legacy`` the class weight is a plain sum of per-row terms (the weight
    for the class, else 0), which is NULL only when every term is NULL. One
    ``agg`` call computes everything, ``extra`` aggregates too, so Spark aggregates partially before the
    shuffle and a hot company costs no more than one row per task.
    """
    s = F.col(sentiment_col)
    aggs = [F.count(F.lit(1)).alias("total")]
    for name, code in _CLASSES:
        if legacy:
            aggs.append(F.sum(F.when(s == code, F.col("weight")).otherwise(F.lit(0.0)))
                        .alias(name))
        else:
            aggs.append(F.coalesce(F.sum(F.when(s == code, F.col("weight"))),
                                   F.lit(0.0)).alias(name))
    for name, code in _CLASSES:
        aggs.append(F.sum(F.when(s == code, F.col("n_urls")).otherwise(F.lit(0)))
                    .cast("bigint").alias(f"{name}_urls"))
    if with_urls:
        aggs.append(F.coalesce(F.sum("n_urls"), F.lit(0)).cast("bigint").alias("urls"))
    out = scored.groupBy(*keys).agg(*aggs, *extra)
    return out.select(*keys, *MEASURES, *out.columns[len(keys) + len(MEASURES):])


def measure_columns(prefix: str = "") -> list[Column]:
    return [F.col(f"{prefix}{m}") for m in MEASURES]
