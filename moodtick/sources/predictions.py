"""Stored direction predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.schema import METHODS


def current_predictions(prediction_log: DataFrame) -> DataFrame:
    """The predictions in force per company and day: the latest write wins.

    Writes sharing the latest ``written_at`` are ordered by the three predictions
    (NULL lowest); the greatest wins.
    """
    latest = F.max(F.struct("written_at", *METHODS)).alias("w")
    return (prediction_log.groupBy("company_id", "day").agg(latest)
            .select("company_id", "day", *[F.col(f"w.{m}").alias(m) for m in METHODS]))
