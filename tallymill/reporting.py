"""Auxiliary job reports, such as per-class metrics, logged to the ``tallymill`` logger at INFO level."""

import logging

from pyspark.sql import DataFrame

from tallymill.plans.workspace import scratch_folder

log = logging.getLogger(__name__)

MAX_LOGGED_ROWS = 200


def report(title: str, df: DataFrame, path: str | None = None) -> None:
    """Log a DataFrame and write it to ``path`` if given.

    A DataFrame that is too large to log is only written, to a scratch directory if there is no ``path``.
    """
    rows = df.limit(MAX_LOGGED_ROWS + 1).collect()
    if len(rows) <= MAX_LOGGED_ROWS:
        log.info(
            "%s:\n%s",
            title,
            "\n".join("\t".join(map(str, row)) for row in [df.columns, *sorted(rows)]),
        )
    else:
        path = path or str(scratch_folder(df.sparkSession, "report") / "table")
    if path:
        df.write.parquet(path)
        log.info("%s: written to %s", title, path)
