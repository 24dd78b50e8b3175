"""Tables stored by day, of which a write replaces whole days.

Each write goes to a folder of its own, ``<root>/rows/run=<n>/day=<day>/``. A small keyed table,
``<root>/days``, names the write that holds each day now. It is renewed last and in one step, so a
run that is killed leaves the table as it was. A write says which days it covers: those that got no
row have none from then on. Earlier writes stay until the owner of the folder removes them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from moodtick.sources.store import folder_names, read_keyed, write_keyed


def spread_by_day(rows: DataFrame) -> DataFrame:
    """Rows dealt by day, for writing them partitioned: Spark splits large days and joins small
    ones by the sizes that it finds while shuffling, without a look at the data before."""
    return rows.hint("rebalance", "day")


def stored_days(spark: SparkSession, root: str) -> dict[dt.date, int]:
    """The days that have rows, each with the number of the write that holds them."""
    days = read_keyed(spark, f"{root}/days")  # one row for each calendar day
    return {} if days is None else {r.day: r.run for r in days.collect()}


def read_days(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The days in force of a table with the columns of ``schema``; no row where nothing was written."""
    folders = [f"{root}/rows/run={run}/day={day}" for day, run in sorted(stored_days(spark, root).items())]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/rows").parquet(*folders).select(*schema.names)


def replace_days(rows: DataFrame, root: str, covers: Callable[[dt.date], bool] = lambda day: True) -> DataFrame:
    """Store ``rows`` as all there is for the days that ``covers`` accepts; other days stay."""
    spark = rows.sparkSession
    run = 1 + max((int(name[4:]) for name in folder_names(spark, f"{root}/rows", "run=")), default=0)
    spread_by_day(rows).write.partitionBy("day").parquet(f"{root}/rows/run={run}")
    written = [dt.date.fromisoformat(name[4:]) for name in folder_names(spark, f"{root}/rows/run={run}", "day=")]
    days = {day: r for day, r in stored_days(spark, root).items() if not covers(day)} | dict.fromkeys(written, run)
    write_keyed(spark, f"{root}/days", spark.createDataFrame(list(days.items()), "day date, run int").coalesce(1))
    return read_days(spark, root, rows.schema)
