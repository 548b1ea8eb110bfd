"""Registry of built-in jobs. A job takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import resources
from itertools import groupby
from types import ModuleType

from pyspark.sql import DataFrame

from tallymill.evaluation import jobs as evaluation
from tallymill.features import jobs as features
from tallymill.graph import jobs as graph
from tallymill.ingest import jobs as ingest
from tallymill.learning.jobs import (
    classifiers,
    logistic,
    regression,
    trees,
    unsupervised,
)
from tallymill.mining import jobs as mining
from tallymill.recommend import jobs as recommend
from tallymill.streaming import jobs as streaming
from tallymill.text import jobs as text
from tallymill.vehicles import jobs as vehicles


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the modules' public functions in definition order, excluding imported ones."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS: dict[str, Callable[..., DataFrame]] = {
    **get_public_functions(vehicles, ingest, text, graph, mining, recommend, features),
    **get_public_functions(logistic, regression, trees, classifiers, unsupervised),
    **get_public_functions(evaluation, streaming),
}


def get_docstring_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0]


def area_of(name: str) -> str:
    """Return the package that a job belongs to, such as 'vehicles'."""
    return JOBS[name].__module__.split(".")[1]


def describe_jobs() -> str:
    """Return a Markdown list of all jobs and their summaries, grouped by package."""
    lines = ["# Jobs", "", "Run one with `python -m tallymill run JOB DATA_DIR`."]
    for package, names in groupby(JOBS, area_of):
        lines += [
            "",
            f"## {package}",
            "",
            *(f"- `{name}`: {get_docstring_summary(JOBS[name])}" for name in names),
        ]
    return "\n".join(lines).replace("``", "`") + "\n"


def get_reference_sql(name: str) -> str | None:
    """Return the job's independent DuckDB reference query, or None if the job cannot be expressed in SQL."""
    sql_file = resources.files("tallymill") / area_of(name) / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
