"""Jobs over a data folder: each takes (spark, root, **parameters) and returns a DataFrame.

``root`` holds the landed tables as ``<name>.parquet``. Jobs that keep state write
it below the session's shared folder (``spark.checkpoint.dir``).
"""
