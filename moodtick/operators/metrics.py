"""Hold-out quality measures computed exactly from scores, per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def accuracy_table(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, accuracy and error rate per group."""
    hit = (F.col("prediction") == F.col("label")).cast("double")
    return (scored.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))
            .withColumn("error_rate", 1.0 - F.col("accuracy")))


def curve_areas(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Areas under the ROC and precision-recall curves of ``score`` against ``label``.

    Every distinct score is a threshold (ties form one point). Counts are first
    collapsed per (group, score), so the ordered window only sees one row per
    distinct score. ROC starts at (0, 0); PR starts at recall 0 with the
    precision of the highest threshold. Both use trapezoids. ``roc_area`` is
    NULL when a group lacks either label, ``pr_area`` when it has no positive.
    """
    pts = (scored.groupBy(*keys, "score")
           .agg(F.sum(F.col("label")).cast("double").alias("pos"),
                F.sum(1 - F.col("label")).cast("double").alias("neg")))
    w_cum = (Window.partitionBy(*keys).orderBy(F.col("score").desc())
             .rowsBetween(Window.unboundedPreceding, 0))
    w_all = Window.partitionBy(*keys)
    w_prev = Window.partitionBy(*keys).orderBy(F.col("score").desc())
    pts = (pts.withColumn("tp", F.sum("pos").over(w_cum))
           .withColumn("fp", F.sum("neg").over(w_cum))
           .withColumn("P", F.sum("pos").over(w_all))
           .withColumn("N", F.sum("neg").over(w_all)))
    pts = (pts.withColumn("tpr", F.try_divide("tp", "P"))
           .withColumn("fpr", F.try_divide("fp", "N"))
           .withColumn("precision", F.col("tp") / (F.col("tp") + F.col("fp"))))
    first_precision = F.first("precision").over(
        w_prev.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    pts = (pts.withColumn("tpr0", F.coalesce(F.lag("tpr").over(w_prev), F.lit(0.0)))
           .withColumn("fpr0", F.coalesce(F.lag("fpr").over(w_prev), F.lit(0.0)))
           .withColumn("prec0", F.coalesce(F.lag("precision").over(w_prev), first_precision)))
    roc = (F.col("fpr") - F.col("fpr0")) * (F.col("tpr") + F.col("tpr0")) / 2
    pr = (F.col("tpr") - F.col("tpr0")) * (F.col("precision") + F.col("prec0")) / 2
    return (pts.groupBy(*keys)
            .agg(F.sum(roc).alias("roc_area"), F.sum(pr).alias("pr_area"),
                 F.max("P").alias("_P"), F.max("N").alias("_N"))
            .select(*keys,
                    F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("roc_area"))
                    .alias("roc_area"),
                    F.when(F.col("_P") > 0, F.col("pr_area")).alias("pr_area")))


def holdout_metrics(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Accuracy, error rate and both curve areas per group."""
    return (accuracy_table(scored, keys).join(curve_areas(scored, keys), keys)
            .select(*keys, "n", "accuracy", "error_rate", "roc_area", "pr_area"))
