"""The raw post archive, stored by the day a post was written.

Posts enter it in loads, ``<archive>/load=<n>/day=<day>/``; a load counts once it is complete. Posts
without a readable creation time are kept too, under a day that is NULL. Posts from landing files
carry their file name and line number, which is how a line that lands again is recognised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodtick.functions.dates import post_instant, utc_day
from moodtick.schema import POST_FIELDS, POST_SCHEMA
from moodtick.sources.days import spread_by_day
from moodtick.sources.posts import parse_post_lines
from moodtick.sources.store import folder_names

ARCHIVE_SCHEMA = T.StructType([
    *POST_SCHEMA.fields,
    T.StructField("feed", T.StringType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("load", T.IntegerType()), T.StructField("day", T.DateType())])


def loads(spark: SparkSession, archive: str) -> list[int]:
    """Numbers of the completed loads."""
    return sorted(int(name[5:]) for name in folder_names(spark, archive, "load=", completed=True))


def read_archive(spark: SparkSession, archive: str, after: int = 0) -> DataFrame:
    """All archived posts, or those of the loads after number ``after``."""
    folders = [f"{archive}/load={n}" for n in loads(spark, archive) if n > after]
    if not folders:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).option("basePath", archive).parquet(*folders)


def add_posts(posts: DataFrame, archive: str) -> None:
    """Archive posts as they are, repeats included, as one load."""
    spark = posts.sparkSession
    number = 1 + max((int(name[5:]) for name in folder_names(spark, archive, "load=")), default=0)
    for column in ("file_name", "line_no"):
        if column not in posts.columns:
            posts = posts.withColumn(column, F.lit(None).cast(ARCHIVE_SCHEMA[column].dataType))
    rows = posts.select(*POST_FIELDS, "feed", "landed_at", "file_name", "line_no",
                        utc_day(post_instant(F.col("created_at"))).alias("day"))
    spread_by_day(rows).write.partitionBy("day").parquet(f"{archive}/load={number}")


def add_lines(lines: DataFrame, archive: str) -> None:
    """Archive the valid posts of landed lines that it doesn't hold yet, each line once.

    Lines of files still being written and corrupt lines are left out; see ``parse_post_lines``.
    """
    line = ["file_name", "line_no"]
    known = read_archive(lines.sparkSession, archive).where("file_name is not null").select(*line)
    fresh = lines.dropDuplicates(line).join(known, line, "left_anti")
    add_posts(parse_post_lines(fresh).where("not corrupt"), archive)
