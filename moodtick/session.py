"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every moodtick job assumes: UTC day boundaries, adaptive execution
# (runtime coalescing, skew-join splitting, broadcast conversion) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "moodtick",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with moodtick's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, models and stream checkpoints below it, so they
    survive the loss of any executor. The setting belongs to the cluster; this
    function only reads it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: moodtick jobs need a shared folder "
            "to write tables and checkpoints into")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_folder(spark)}/moodtick/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``moodtick`` importable on executors (pandas functions run there).

    Zips the installed package into a fresh driver-side folder and adds it with
    ``addPyFile``, which copies it to every executor; once per application. Not
    needed when the package is installed on the cluster's Python.
    """
    import os
    import shutil
    import tempfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="moodtick-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "moodtick"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="moodtick")
    spark.sparkContext.addPyFile(archive)
