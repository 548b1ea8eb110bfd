"""Test helpers for comparing results and building small tables."""

import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.sources.tables import SCHEMAS


def write_parquet(path: Path, rows: Iterable[Sequence], schema: str, **options) -> None:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), path, **options
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write each table as Parquet and return the directory. Rows must follow the column order in ``SCHEMAS``."""
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", rows, SCHEMAS[name])
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    non_float_mask = [not pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> list:
        floats_last = sorted(zip(non_float_mask, row), key=lambda pair: not pair[0])
        return [(value is not None, value) for _, value in floats_last]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def collect_column_arrays(df: DataFrame, *sort_columns: str) -> dict[str, np.ndarray]:
    """Collect each column as a NumPy array. Vector columns become 2D arrays."""
    table = df.toArrow()
    table = (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    )
    return {name: np.array(table[name].to_pylist()) for name in table.column_names}


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    assert actual.columns == expected.column_names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. After an action, this is the executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


class ShuffleMetrics(NamedTuple):
    partitioning: str
    columns: list[str]
    rows: int
    size: int


def get_shuffle_metrics(plan) -> list[ShuffleMetrics]:
    """Return shuffle metrics for each exchange in a physical plan. The plan must have run with AQE disabled."""
    children = plan.children()
    metrics = plan.metrics()
    shuffles = [
        shuffle
        for i in range(children.size())
        for shuffle in get_shuffle_metrics(children.apply(i))
    ]
    if plan.nodeName() == "Exchange":
        metric_values = (
            metrics.apply(name).value()
            for name in ("shuffleRecordsWritten", "dataSize")
        )
        shuffles.append(
            ShuffleMetrics(
                plan.outputPartitioning().toString(),
                list(plan.schema().names()),
                *metric_values,
            )
        )
    return shuffles


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of a text output directory in part-file order."""
    return [
        line
        for file in sorted(output_dir.glob("part-*"))
        for line in file.read_text().split("\n")[:-1]
    ]


def roc_area(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as 0.5."""
    negative_scores = np.sort(scores[labels == 0])
    num_below, num_at_or_below = (
        np.searchsorted(negative_scores, scores[labels == 1], side)
        for side in ("left", "right")
    )
    return float((num_below + num_at_or_below).mean() / 2 / len(negative_scores))


def _is_close(found, wanted) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return found == wanted
