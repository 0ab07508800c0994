"""Reference DuckDB SQL queries that define each job's expected result.

A job whose result can be specified exactly has a ``<job>.sql`` file next to its module. The query favors
clarity over scalability, and the tests compare the job's output against it.
It runs on views named after the bank's tables and may reference the CTEs in ``cleaned_tables.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def with_cleaned_tables(query: str) -> str:
    """Prepend the CTEs from ``cleaned_tables.sql`` to make the query self-contained."""
    shared_ctes = (
        Path(__file__).with_name("cleaned_tables.sql").read_text(encoding="utf-8")
    )
    return f"{shared_ctes}SELECT * FROM (\n{query}\n)"


def get_job_sql(job: Callable) -> str | None:
    """Return the job's reference SQL, or None if the job has no unique correct result."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        with_cleaned_tables(path.read_text(encoding="utf-8")) if path.exists() else None
    )
