"""The landing-log stream and the idempotent per-batch sink."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

LANDING_SCHEMA = "file_name string, line_no int, landed_at timestamp, value string"


def landing_stream(spark: SparkSession, landing: str | DataFrame, max_files: int = 4) -> DataFrame:
    """Stream the landing folder, ``max_files`` landing-log files per micro-batch,
    oldest first, so batches arrive in landing order. A stream of lines is taken as it is;
    ``sources.landing.landed_lines`` makes one from raw JSON files."""
    if isinstance(landing, DataFrame):
        return landing
    return (spark.readStream.schema(LANDING_SCHEMA)
            .option("maxFilesPerTrigger", max_files)
            .option("latestFirst", "false")
            .parquet(landing))


def batch_path(out: str, batch_id: int) -> str:
    return f"{out}/batch_id={batch_id}"


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None],
               checkpoint: str) -> None:
    """Run ``handle`` on every micro-batch of what has landed, then stop.

    ``trigger(availableNow=True)`` consumes everything present, in several
    batches, and a later call resumes from the checkpoint.
    """
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
