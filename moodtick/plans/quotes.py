"""Quote jobs: parsing, the quote in force, rejects, the keyed quote store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.functions.measures import up_label
from moodtick.session import run_folder
from moodtick.sources import quotes as q
from moodtick.sources.store import upsert
from moodtick.tables import load


def parse_quote_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed quote line, typed when valid, with a reason when not."""
    return q.parse_quote_lines(load(spark, root, "quote_lines")).select(
        "fetch_id", "fetched_at", "line", "reason", "company_id", "day", "price",
        "volume", "change")


def current_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The quote in force per tracked company and day."""
    return q.current_quotes(load(spark, root, "quote_lines"), load(spark, root, "companies"))


def rejected_quote_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quote lines that cannot enter the quote table, each with its reason."""
    parsed = q.parse_quote_lines(load(spark, root, "quote_lines"))
    return q.rejected_quote_lines(parsed, load(spark, root, "companies"))


def label_direction(spark: SparkSession, root: str) -> DataFrame:
    """Up (1) or down (0) label of every quote in force; a flat day is up."""
    return current_quotes(spark, root).select(
        "company_id", "day", "change", up_label(F.col("change")).alias("label"))


def company_quotes(spark: SparkSession, root: str, company: str = "KAVRO") -> DataFrame:
    """One company's quote history, day and change, newest first."""
    cid = company.strip().upper()
    return (current_quotes(spark, root).where(F.col("company_id") == F.lit(cid))
            .select("day", "change").orderBy(F.col("day").desc()))


def load_quote_batch(spark: SparkSession, lines: DataFrame, companies: DataFrame,
                     table: str, rejects: str) -> DataFrame:
    """Upsert one batch of landed lines into the keyed quote table at ``table``.

    The stored rows keep ``fetched_at`` and ``fetch_id``, and the latest print
    wins across batches too, so loading in several batches, loading a batch
    twice, or loading an older print late all give the same table. Rejected and
    untracked lines of the batch are upserted into ``rejects`` by ``fetch_id``
    with their reason. The batch's parsed lines feed both outputs, so they are
    checkpointed once (a batch is one or a few landed files).
    """
    parsed = q.parse_quote_lines(lines).checkpoint()
    upsert(spark, rejects, q.rejected_quote_lines(parsed, companies), ["fetch_id"])
    batch = q.latest_print(q.tracked_candidates(parsed, companies))
    return upsert(spark, table, batch, ["company_id", "day"], order=["fetched_at", "fetch_id"])


def ingest_quotes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load all landed quote lines of tracked companies into an empty keyed table."""
    base = out or run_folder(spark, "quotes")
    stored = load_quote_batch(spark, load(spark, root, "quote_lines"),
                              load(spark, root, "companies"),
                              f"{base}/quotes", f"{base}/quote_rejects")
    return stored.select("company_id", "day", "price", "volume", "change")
