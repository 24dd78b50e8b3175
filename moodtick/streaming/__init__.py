"""Structured Streaming jobs over the post landing folder.

The landing folder receives landing-log files: Parquet files whose rows are the
lines of raw landing files (``file_name``, ``line_no``, ``landed_at``, ``value``),
in the order they landed. Each job reads it with ``readStream`` and handles
every micro-batch in ``foreachBatch``, writing the batch's output to a folder
named by its batch id with overwrite, so a replayed batch replaces itself and
a restart from the checkpoint neither loses nor repeats rows.
"""
