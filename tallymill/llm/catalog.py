"""Registry of corpus jobs, keyed by name."""

from importlib import resources

from tallymill.catalog import get_public_functions
from tallymill.llm import jobs

JOBS = get_public_functions(jobs)


def get_reference_sql(job_name: str) -> str | None:
    """Return the job's independent DuckDB reference query, or None if the job cannot be expressed in SQL."""
    sql_file = resources.files(__package__) / "sql" / f"{job_name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
