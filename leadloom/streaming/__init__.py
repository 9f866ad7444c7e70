"""Structured Streaming versions of the recurring jobs.

Every stream reads a landing folder of Parquet files (oldest first), keeps its
progress in a checkpoint folder and writes each micro-batch into
``<out>/.../batch=<id>`` with overwrite, so a replayed micro-batch replaces its own
output and a restart neither loses nor repeats input. Results are read back with
the ``current_*`` functions.
"""
