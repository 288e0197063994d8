"""Incremental jobs on Structured Streaming.

Each job reads its input as a stream of files, keeps progress in a
checkpoint folder and writes to a Parquet sink, so a stopped job resumes
where it left off without losing or repeating rows. ``run_until_caught_up``
processes everything available and stops, which is how a scheduled
incremental run (or a test) drives them.
"""
