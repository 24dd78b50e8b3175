"""Keyword routing of posts to companies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.functions.text import tokens
from moodtick.sources.companies import keyword_pairs


def route_posts(posts: DataFrame, companies: DataFrame, id_col: str = "id",
                text_col: str = "text") -> DataFrame:
    """One row per distinct (id, company_id) whose text names a company keyword.

    A text names a keyword when one of its tokens (lower-cased, split at every
    character that is not a letter, digit or underscore) equals it. Each post
    is exploded into its distinct tokens and equi-joined with the (keyword,
    company) pairs; the pairs table is bounded by the company dimension and is
    broadcast after a size check, so the tokens never shuffle and only matches
    reach the final de-duplication.
    """
    words = posts.select(F.col(id_col).alias("id"),
                         F.explode(F.array_distinct(tokens(F.col(text_col)))).alias("keyword"))
    pairs = keyword_pairs(companies)
    return words.join(pairs, "keyword").select("id", "company_id").distinct()
