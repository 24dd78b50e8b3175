"""Continuous intake: route valid landed posts to companies and archive their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtick.functions.text import tokens
from moodtick.sources.companies import keyword_pairs
from moodtick.sources.posts import parse_post_lines
from moodtick.streaming.source import batch_path, landing_stream, run_to_end

# Lines per archive file before it rolls over.
ROLL_LINES = 10_000


def route_parsed(parsed: DataFrame, companies: DataFrame) -> DataFrame:
    """Valid lines of ``parse_post_lines`` with every company that their text names.

    Only file name, line number and words are matched; the line itself joins the matches.
    """
    valid = parsed.where(~F.col("corrupt"))
    words = valid.select("file_name", "line_no", F.explode(F.array_distinct(tokens(F.col("text")))).alias("keyword"))
    found = words.join(keyword_pairs(companies), "keyword").select("company_id", "file_name", "line_no").distinct()
    lines = valid.select("file_name", "line_no", "id", "value").dropDuplicates(["file_name", "line_no"])
    return found.join(lines, ["file_name", "line_no"]).select("company_id", "file_name", "line_no", "id", "value")


def routed_lines(lines: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per (valid line, company it routes to) with the untouched JSON line.

    Lines of files still being written and corrupt lines are left out; identical
    lines at different file positions are kept each time.
    """
    return route_parsed(parse_post_lines(lines, keep_value=True), companies)


def archive_files(rows: DataFrame, lines: int = ROLL_LINES) -> DataFrame:
    """Deal each company's ``rows`` to archive files of ``lines`` lines, in landing-file order.

    Adds ``part``, the number of the file. Lines are numbered within their landing file, and counts per
    landing file tell where each one's numbers begin, so no task has to see a whole company.
    """
    file = ["company_id", "file_name"]
    before = Window.partitionBy("company_id").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*file).agg(F.count("*").alias("_n")).select(
        *file, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*file).orderBy("line_no"))
    return (rows.withColumn("_place", place).join(starts, file)
            .withColumn("part", F.floor((F.col("_start") + F.col("_place") - 1) / lines)).drop("_place", "_start"))


def intake_batch(companies: DataFrame, out: str, roll_lines: int = ROLL_LINES):
    """The per-batch handler: archive text per company, an index of what was kept,
    and a quarantine of corrupt lines."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_post_lines(batch, keep_value=True).persist()
        (parsed.where(F.col("corrupt")).select("file_name", "line_no", "landed_at", "value")
         .write.mode("overwrite").parquet(batch_path(f"{out}/quarantine", batch_id)))
        rows = route_parsed(parsed, companies).persist()
        # one row for each archive file, which keeps its lines together and in order
        line = F.struct("file_name", "line_no", "value")
        lines = F.transform(F.array_sort(F.collect_list(line)), lambda x: x["value"])
        (archive_files(rows, roll_lines).groupBy("company_id", "part").agg(F.array_join(lines, "\n").alias("value"))
         .drop("part").write.mode("overwrite").option("maxRecordsPerFile", 1)
         .partitionBy("company_id").text(batch_path(f"{out}/archive", batch_id)))
        rows.write.mode("overwrite").parquet(batch_path(f"{out}/index", batch_id))
        rows.unpersist()
        parsed.unpersist()
    return handle


def run_intake(spark: SparkSession, landing: str | DataFrame, companies: DataFrame, out: str,
               max_files: int = 4, roll_lines: int = ROLL_LINES) -> DataFrame:
    """Consume what has landed (resuming from ``<out>/checkpoint``) and return the
    archive index: company, file, line, post id and the raw line."""
    run_to_end(landing_stream(spark, landing, max_files), intake_batch(companies, out, roll_lines),
               f"{out}/checkpoint")
    return (spark.read.schema("company_id string, file_name string, line_no int, "
                              "id bigint, value string")
            .parquet(f"{out}/index").select("company_id", "file_name", "line_no", "id", "value"))
