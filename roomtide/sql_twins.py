"""Reference SQL implementations of the jobs, for DuckDB.

A job's reference query is the ``.sql`` file named after it, next to its module. It is written for
clarity rather than scale, and the tests compare its result with the job's. Queries refer to the
stored tables by name and may use the CTEs in ``shared_selections.sql``.
"""

from collections.abc import Callable
from importlib import resources


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query to form a complete statement."""
    shared_ctes = (resources.files(__package__) / "shared_selections.sql").read_text(
        "utf-8"
    )
    return f"{shared_ctes}\nSELECT * FROM (\n{query}\n)"


def get_reference_sql(job: Callable) -> str | None:
    """Return a job's complete reference query, or None if it has no SQL equivalent."""
    sql_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None
