"""Company dimension jobs."""

from pyspark.sql import DataFrame, SparkSession

from moodtick.session import run_folder
from moodtick.sources.companies import load_companies as normalise
from moodtick.sources.companies import ticker_list as tickers
from moodtick.tables import load


def load_companies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the normalised company table (to ``out`` or a fresh run folder) and read it back."""
    path = out or f"{run_folder(spark, 'companies')}/companies"
    normalise(load(spark, root, "companies")).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ticker_list(spark: SparkSession, root: str) -> DataFrame:
    """The comma-joined ids the quote download requests."""
    return tickers(load(spark, root, "companies"))
