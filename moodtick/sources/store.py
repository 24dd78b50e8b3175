"""Stored tables on plain Parquet: keyed upserts and whole-partition replacement.

A keyed table lives in version folders ``<root>/v=<n>/``. In force is the newest one whose write
was completed, which its ``_SUCCESS`` file shows. An upsert merges the new rows into it by key and
writes the next version, so a run that fails or is killed at any point leaves the table as it was.
One writer per table is assumed. Earlier versions stay until the owner of the folder removes them.
Keyed tables grow by one row per company and day, so rewriting them is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def folder_names(spark: SparkSession, root: str, prefix: str, completed: bool = False) -> list[str]:
    """Names of the folders in ``root`` that start with ``prefix``; ``completed`` ones hold a whole write."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = new_path(root)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return []
    found = [f.getPath() for f in store.listStatus(folder) if f.getPath().getName().startswith(prefix)]
    return [p.getName() for p in found if not completed or store.exists(new_path(p, "_SUCCESS"))]


def read_keyed(spark: SparkSession, root: str) -> DataFrame | None:
    """The version in force of a keyed table, or None when it was never written."""
    done = [int(name[2:]) for name in folder_names(spark, root, "v=", completed=True)]
    return spark.read.parquet(f"{root}/v={max(done)}") if done else None


def write_keyed(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the next version of a keyed table and put it in force."""
    path = f"{root}/v={1 + max((int(name[2:]) for name in folder_names(spark, root, 'v=')), default=0)}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def upsert(spark: SparkSession, root: str, new_rows: DataFrame, keys: list[str],
           order: list[str] | None = None) -> DataFrame:
    """Merge ``new_rows`` into the keyed table at ``root`` by ``keys``.

    Without ``order`` a new row replaces the stored row of its key (the last write
    wins), and duplicate keys within ``new_rows`` must not occur. With ``order``,
    the row with the greatest ``order`` tuple wins among stored and new rows, so
    loading older data after newer data changes nothing.
    """
    old = read_keyed(spark, root)
    if order is None:
        merged = new_rows if old is None else (
            old.join(new_rows.select(*keys), keys, "left_anti")
            .unionByName(new_rows))
    else:
        both = new_rows if old is None else old.unionByName(new_rows)
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order]))
        merged = both.withColumn("_rank", rank).where("_rank = 1").drop("_rank")
    return write_keyed(spark, root, merged)


def replace_partitions(df: DataFrame, root: str, partition_col: str = "day",
                       spread: list[str] | None = None) -> None:
    """Overwrite only the ``partition_col`` values present in ``df``; others stay.

    Rows are range-partitioned on ``partition_col`` and the ``spread`` columns, so
    a large partition value is split over several tasks while each task writes
    files for only a few values (no task holds a whole day, and the file count
    stays near the task count).
    """
    cols = [partition_col] + list(spread or [])
    (df.repartitionByRange(*cols)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col)
     .parquet(root))


def read_partitioned(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """A day-partitioned table, or None when nothing was written yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(root)
    except AnalysisException:
        return None
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
