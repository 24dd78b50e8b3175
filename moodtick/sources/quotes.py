"""Landed quote lines: parsing with rejects, the quote in force, and the keyed store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtick.functions.dates import quote_date
from moodtick.functions.text import strip_space

_PRICE = r"^[0-9]+(\.[0-9]+)?$"
_CHANGE = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_VOLUME = r"^[0-9]+$"


def _field(parts, i):
    """Field ``i``: white space stripped, then one pair of surrounding quotes."""
    return F.regexp_replace(strip_space(F.get(parts, i)), r'^"(.*)"$', "$1")


def parse_quote_lines(quote_lines: DataFrame) -> DataFrame:
    """Parse headerless ``symbol,date,price,volume,change`` lines.

    Each field is stripped of white space, then of surrounding double quotes.
    ``reason`` is NULL for a valid line, ``field_count`` when there are not
    exactly five fields, else ``bad_value``. Typed columns are set only for
    valid lines. One output row per input row; nothing is dropped or raised.
    """
    parts = F.split(F.coalesce(F.col("line"), F.lit("")), ",", -1)
    staged = quote_lines.select(
        "*",
        F.size(parts).alias("_n"),
        _field(parts, 0).alias("_sym"),
        _field(parts, 1).alias("_date"),
        _field(parts, 2).alias("_price"),
        _field(parts, 3).alias("_volume"),
        _field(parts, 4).alias("_change"),
    )
    day = quote_date(F.col("_date"))
    price = F.when(F.col("_price").rlike(_PRICE), F.col("_price").try_cast("double"))
    volume = F.when(F.col("_volume").rlike(_VOLUME), F.col("_volume").try_cast("bigint"))
    change = F.when(F.col("_change").rlike(_CHANGE), F.col("_change").try_cast("double"))
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    valid_values = ((F.col("_sym") != "") & day.isNotNull() & finite(price)
                    & volume.isNotNull() & finite(change))
    reason = (F.when(F.col("_n") != 5, F.lit("field_count"))
              .when(~valid_values, F.lit("bad_value")))
    typed = staged.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return typed.select(
        *quote_lines.columns,
        "reason",
        F.when(ok, F.upper(F.col("_sym"))).alias("company_id"),
        F.when(ok, day).alias("day"),
        F.when(ok, price).alias("price"),
        F.when(ok, volume).alias("volume"),
        F.when(ok, change).alias("change"),
    )


def tracked_candidates(parsed: DataFrame, companies: DataFrame) -> DataFrame:
    """Valid parsed quotes of tracked companies (a semi join on the company dimension)."""
    tracked = companies.select("company_id")
    return (parsed.where(F.col("reason").isNull())
            .join(tracked, "company_id", "left_semi"))


def latest_print(candidates: DataFrame) -> DataFrame:
    """One row per (company_id, day): the print with the latest ``fetched_at``,
    ties broken by the larger ``fetch_id``. Keeps the two ordering columns."""
    order = F.struct("fetched_at", "fetch_id")
    payload = F.struct("price", "volume", "change", "fetched_at", "fetch_id")
    return (candidates.groupBy("company_id", "day")
            .agg(F.max_by(payload, order).alias("q"))
            .select("company_id", "day", "q.price", "q.volume", "q.change",
                    "q.fetched_at", "q.fetch_id"))


def current_quotes(quote_lines: DataFrame, companies: DataFrame) -> DataFrame:
    """The quote in force per tracked company and day: a later fetch supersedes."""
    cands = tracked_candidates(parse_quote_lines(quote_lines), companies)
    return latest_print(cands).select("company_id", "day", "price", "volume", "change")


def rejected_quote_lines(parsed: DataFrame, companies: DataFrame) -> DataFrame:
    """Lines that cannot enter the quote table: the parse reason, or ``untracked``."""
    cols = ["fetch_id", "fetched_at", "source_file", "line", "reason"]
    tracked = companies.select("company_id")
    bad = parsed.where(F.col("reason").isNotNull()).select(*cols)
    untracked = (parsed.where(F.col("reason").isNull())
                 .join(tracked, "company_id", "left_anti")
                 .withColumn("reason", F.lit("untracked")).select(*cols))
    return bad.unionByName(untracked)
