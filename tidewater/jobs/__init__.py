"""Runnable jobs: each takes a session and a folder of input tables.

The folder holds one Parquet table per input (``sales_records.parquet``,
``user_events.parquet``, ``landing_lines.parquet``).  Jobs that write
place their output in a new folder under the session's shared scratch
location (``spark.checkpoint.dir``) and return DataFrames read back from
what they wrote.
"""
