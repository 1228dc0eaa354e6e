"""Whole jobs over a data-set folder (one Parquet table per name).

Each ``*_job(spark, folder)`` reads the tables it needs from ``folder``,
runs the operators and returns the result as a DataFrame; jobs that write
tables return a read of what they wrote.  Output folders are new folders
under the shared folder the session names in ``spark.checkpoint.dir``,
unless a target is passed.
"""
