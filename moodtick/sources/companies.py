"""The tracked-company dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.functions.text import normalise_keywords


def load_companies(companies: DataFrame) -> DataFrame:
    """Companies with normalised keyword lists (trimmed, lower-cased, distinct, sorted).

    A company with no keywords routes no post but is still tracked for quotes
    and reports.
    """
    return companies.select(
        "company_id", "name",
        normalise_keywords(F.col("keywords")).alias("keywords"),
        "landing_path")


def keyword_pairs(companies: DataFrame) -> DataFrame:
    """One row per (keyword, company_id) of the normalised dimension."""
    return (companies
            .select("company_id", F.explode(normalise_keywords(F.col("keywords")))
                    .alias("keyword"))
            .distinct())


def ticker_list(companies: DataFrame) -> DataFrame:
    """The comma-joined tracked ids the quote download requests, and their number."""
    ids = companies.select("company_id").distinct()
    return ids.agg(
        F.array_join(F.sort_array(F.collect_list("company_id")), ",").alias("tickers"),
        F.count("*").alias("n"))
