"""SQL statements of the results of jobs that plain SQL can state.

Each statement reads the tables as views named after them and is kept in
``sql/<job>.sql`` beside the job's code. Tests run it on DuckDB and compare
with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def job_sql(job: str) -> str:
    """The SQL statement of ``job`` (a function name in ``catalog``)."""
    return resources.files("tradelake.plans").joinpath("sql", f"{job}.sql").read_text()


#: Jobs in ``catalog`` that have an SQL statement.
JOBS_WITH_SQL = ("rounded_prices", "trimmed_trades", "conformed_trades")
