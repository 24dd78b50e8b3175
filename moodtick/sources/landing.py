"""Landing folders of raw JSON files, one post a line, as batch or stream input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader


def landed_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """The lines of all ``feed=<ID>/<name>.json`` files below ``folder``, untouched.

    ``reader`` is ``spark.read`` or ``spark.readStream``. Returns file_name, line_no (from 1),
    landed_at (when the file was finished) and value. Files with another ending, like the ``.tmp``
    of a file still being written, are passed over. A file is read as a whole to number its lines,
    so intake should start a new one every few thousand lines.
    """
    files = (reader.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.json").load(folder))
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1)
    # the line end of the last line doesn't begin another one
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n")
    return (files.select(name.alias("file_name"), F.col("_metadata.file_modification_time").alias("landed_at"),
                         F.posexplode(lines).alias("line_no", "value"))
            .select("file_name", (F.col("line_no") + 1).alias("line_no"), "landed_at", "value"))
