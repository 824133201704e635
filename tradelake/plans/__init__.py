"""Batch jobs over the layers, and ready-made jobs over a folder of tables.

``batch`` rebuilds silver, backfills gold from bronze and compacts layers;
``catalog`` holds one function per job taking (spark, folder of tables); ``job_sql`` holds SQL
statements of the results of jobs that plain SQL can state.
"""

__all__ = []
