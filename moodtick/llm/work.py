"""Tables that a job writes once and reads several times, in the cluster's shared folder."""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession

from moodtick.session import run_folder, ship_package


def start(spark: SparkSession, name: str) -> str:
    """Ship the package to the executors and name a fresh shared folder for this run."""
    ship_package(spark)
    return run_folder(spark, name)


def written(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table below ``folder`` and read it back: later steps survive lost executors."""
    path = f"{folder}/{name}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def remove(spark: SparkSession, folder: str, name: str) -> None:
    """Remove a table that ``written`` made in this run and that nothing reads any more."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    with contextlib.suppress(FileNotFoundError):
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
