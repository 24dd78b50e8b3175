"""Derived WARC records: metadata and plain text of captured responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtick.llm.html import html_text
from moodtick.llm.work import start
from moodtick.tables import load

CAPTURED = "1970-01-01T00:00:00Z"


def record_id(*columns: str | Column) -> Column:
    """A record identifier that depends on the columns alone, so that a rerun gives the same one."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in columns]
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        F.md5(F.concat_ws("\n", *parts)), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def digest(block: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(block.cast("binary"), 256))


def page_responses(pages: DataFrame, captured: str = CAPTURED) -> DataFrame:
    """Describe landed pages (page_id, url, html) as response records.

    Their capture time is not known, so all get ``captured``.
    """
    payload = F.coalesce("html", F.lit(""))
    return pages.select("page_id", record_id("page_id", "url", payload).alias("record_id"),
                        F.coalesce("url", F.lit("")).alias("target_uri"), F.lit(captured).alias("date"),
                        F.lit("text/html").alias("content_type"), digest(payload).alias("payload_digest"),
                        payload.alias("payload"))


def source_headers(http_head: Column) -> Column:
    """The header fields of an HTTP response head as metadata lines, ``source-http-<name>: <value>``.

    The status line, and lines that hold no field, are left out; a folded line joins the one before.
    """
    lines = F.split(F.regexp_replace(F.coalesce(http_head, F.lit("")), r"\r?\n[ \t]+", " "), r"\r?\n")
    fields = F.filter(lines, lambda x: x.rlike(r"^[^\s:]+:"))
    return F.array_join(F.transform(fields, lambda x: F.concat(
        F.lit("source-http-"), F.lower(F.substring_index(x, ":", 1)), F.lit(": "),
        F.trim(F.regexp_replace(x, r"^[^:]*:", "")), F.lit("\r\n"))), "")


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each response: its metadata, and its visible text as a conversion.

    ``responses`` has record_id, target_uri, date, content_type, payload_digest and payload, and may
    have http_head, the status line and header fields as captured. Both records refer to the response
    by its identifier and keep its URI and date. The metadata hold the source's type, length and
    digest, its title, the digest of the text, and the source's header fields. A response without a
    payload gives an empty conversion. Repeated rows give repeated records; an empty table gives none.

    Returns the other columns, record_type, record_id, refers_to, target_uri, date, content_type,
    digest and content. Another column with the name of one of these is left out.
    """
    own = ["record_id", "target_uri", "date", "content_type", "payload_digest", "payload", "http_head"]
    others = [c for c in responses.columns if c not in [*own, "record_type", "refers_to", "digest", "content"]]
    # the other columns travel in one, so that no working column can take the place of theirs
    told = responses.select(*[c for c in own if c in responses.columns],
                            F.struct(F.lit(0), *[F.col(f"`{c}`") for c in others]).alias("others"))
    told = told.withColumn("plain", html_text("payload"))
    title = F.trim(F.regexp_replace(F.regexp_extract(F.coalesce("payload", F.lit("")),
                                                     r"(?is)<title[^>]*>([^<]*)", 1), r"\s+", " "))
    facts = F.concat(*[x for name, value in (
        ("source-content-type", F.col("content_type")),
        ("source-content-length", F.octet_length(F.coalesce("payload", F.lit(""))).cast("string")),
        ("source-payload-digest", F.col("payload_digest")), ("title", title),
        ("conversion-block-digest", digest(F.col("plain"))))
        for x in (F.lit(f"{name}: "), F.coalesce(value, F.lit("")), F.lit("\r\n"))],
        *([source_headers(F.col("http_head"))] if "http_head" in responses.columns else []))

    def record(kind: str, content_type: str, content: Column) -> Column:
        return F.struct(F.lit(kind).alias("record_type"), record_id(F.lit(kind), "record_id").alias("record_id"),
                        F.col("record_id").alias("refers_to"), "target_uri", "date",
                        F.lit(content_type).alias("content_type"), digest(content).alias("digest"),
                        content.alias("content"))
    both = F.array(record("metadata", "application/warc-fields", F.col("facts")),
                   record("conversion", "text/plain; charset=utf-8", F.col("plain")))
    return (told.withColumn("facts", facts).select("others", F.explode(both).alias("r"))
            .select(*[F.col("others")[c].alias(c) for c in others], "r.*"))


def serialized(records: DataFrame) -> DataFrame:
    """Each record as WARC/1.1 text, without the two line ends that close it."""
    head = [("WARC-Type", "record_type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
            ("WARC-Target-URI", "target_uri"), ("WARC-Date", "date"), ("WARC-Block-Digest", "digest"),
            ("Content-Type", "content_type")]
    lines = [x for name, column in head for x in (F.lit(f"{name}: "), F.coalesce(column, F.lit("")), F.lit("\r\n"))]
    return records.select(F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("Content-Length: "),
                                   F.octet_length("content").cast("string"), F.lit("\r\n\r\n"), "content").alias("value"))


def write_warc(records: DataFrame, folder: str) -> None:
    """Write records as gzipped WARC files below ``folder``, which must not exist."""
    serialized(records).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def page_derivatives(spark: SparkSession, root: str) -> DataFrame:
    """Metadata and conversion records of every landed page."""
    start(spark, "warc")
    return derive_records(page_responses(load(spark, root, "pages")))
