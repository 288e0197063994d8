"""Named jobs over a data folder.

Each function takes a Spark session and the folder holding the Parquet tables
(``comment_rows``, ``publications``, ...) and returns the job's result as a
DataFrame. They are the entry points a scheduler or notebook calls.
"""
