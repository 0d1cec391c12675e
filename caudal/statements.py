"""Reference SQL queries that define each job's expected output.

The queries use the DuckDB dialect and read the input tables by name. They are written for clarity
rather than speed, and serve as an independent cross-check of the Spark implementations.
"""

from collections.abc import Callable
from importlib import resources


def load_job_sql(job: Callable) -> str | None:
    """Load ``<job>.sql`` from the job's package, or return None if the job has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
