"""Boilerplate lines, dropped by how many pages of their site hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.llm.html import host, html_lines
from moodtick.llm.lookup import with_lookup
from moodtick.llm.work import start, written
from moodtick.tables import load

# A line is boilerplate if more than this share of its site's pages hold it.
RATIO = 0.1
# A line on fewer pages than this must be on most pages of its site.
FEW_PAGES = 4


def boilerplate(lines: DataFrame, ratio: float = RATIO) -> DataFrame:
    """For each site of ``lines`` (site, lines): its number of pages (n) and its boilerplate's hashes.

    A site has at most (mean lines of a page) / ratio of them, so its array stays small however
    many pages it has. Both counts are summed within tasks before they are shuffled.
    """
    pages = lines.groupBy("site").agg(F.count("*").alias("n"))
    held = lines.select("site", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line"))
    held = held.groupBy("site", "line").agg(F.count("*").alias("holders")).where("holders > 1")
    often = (F.col("holders") > ratio * F.col("n")) & ((F.col("holders") >= FEW_PAGES) | (2 * F.col("holders") > F.col("n")))
    common = held.join(pages, "site").where(often).groupBy("site").agg(F.collect_list("line").alias("common"))
    return pages.join(common, "site")


def drop_boilerplate(lines: DataFrame, folder: str, ratio: float = RATIO) -> DataFrame:
    """Drop each site's boilerplate from ``lines`` (site, lines, and any other columns).

    Returns the other columns, site, text (the kept lines), n_lines and n_dropped; other columns with
    one of these names give way. A page without lines, and one whose lines are all boilerplate, keeps
    its row with an empty text. Pages without a site count as one site, the empty one, and repeated
    rows as pages of their own. A line counts once a page. An empty table gives no row.
    """
    made = ("lines", "site", "text", "n_lines", "n_dropped")
    others = [F.col(f"`{c}`") for c in lines.columns if c not in made]
    rows = lines.select(F.coalesce("site", F.lit("")).alias("site"),
                        F.coalesce("lines", F.array().cast("array<string>")).alias("lines"),
                        F.struct(F.lit(0).alias("none"), *others).alias("row"))
    common = written(boilerplate(rows, ratio), folder, "boilerplate")
    found = with_lookup(rows, common, "site", F.col("lines"))
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.array_contains("common", F.xxhash64(x))))
    found = found.withColumn("kept", kept)
    return found.select("row.*", "site", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("n_lines"),
                        (F.size("lines") - F.size("kept")).alias("n_dropped")).drop("none")


def pages_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Text of every landed page without the lines that its site repeats."""
    pages = load(spark, root, "pages").select("page_id", host("url").alias("site"), html_lines("html").alias("lines"))
    return drop_boilerplate(pages, start(spark, "line-dedup"))
