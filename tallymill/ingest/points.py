"""Parsers for numeric points in dense and sparse text formats."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    array_prepend,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    replace,
    size,
    split,
    transform,
    when,
    zip_with,
)

from tallymill.functions.generators import eval_once
from tallymill.functions.numbers import DECIMAL_PATTERN
from tallymill.functions.text import is_full_match
from tallymill.functions.vectors import all_finite

DEFAULT_SPARSE_WIDTH = 40


@dataclass(frozen=True)
class DenseLayout:
    """Line format with ``width`` space-separated features, preceded by a label and ``label_separator`` if set."""

    width: int
    label_separator: str | None = None

    @property
    def pattern(self) -> str:
        label_pattern = (
            f"{DECIMAL_PATTERN}{self.label_separator}" if self.label_separator else ""
        )
        return f"{label_pattern}{DECIMAL_PATTERN}(?: {DECIMAL_PATTERN}){{{self.width - 1}}}+"


DENSE_LAYOUTS = {
    "space": DenseLayout(10, " "),
    "comma": DenseLayout(2, ","),
    "pair": DenseLayout(1, ","),
    "bare": DenseLayout(3),
    "counts": DenseLayout(30),
}


def parse_dense_points(lines_df: DataFrame, layout: DenseLayout) -> DataFrame:
    """Replace ``line`` with ``label`` (null for unlabelled layouts) and ``features``, dropping malformed lines."""
    valid_df = lines_df.filter(is_full_match(col("line"), layout.pattern))
    return _parse_label_and_features(valid_df, lit(layout.label_separator is not None))


def parse_mixed_dense_points(lines_df: DataFrame) -> DataFrame:
    """Parse dense points of mixed layouts in one scan, using each row's ``layout`` as a ``DENSE_LAYOUTS`` key."""
    matches_layout = coalesce(
        *[
            when(col("layout") == name, is_full_match(col("line"), layout.pattern))
            for name, layout in DENSE_LAYOUTS.items()
        ]
    )
    labelled_layouts = [
        name for name, layout in DENSE_LAYOUTS.items() if layout.label_separator
    ]
    valid_df = lines_df.filter(col("layout").isin(*DENSE_LAYOUTS) & matches_layout)
    return _parse_label_and_features(valid_df, col("layout").isin(labelled_layouts))


def parse_sparse_points(
    lines_df: DataFrame, width: int = DEFAULT_SPARSE_WIDTH
) -> DataFrame:
    """Parse LIBSVM lines 'label index:value ...' into ``label``, ``features`` (length ``width``) and ``non_zero``.

    Lines are dropped unless their indices are strictly increasing and between 1 and ``width`` inclusive. Spark's
    built-in LIBSVM reader would fail the entire load on such a line.
    """
    well_formed_df = lines_df.filter(
        is_full_match(col("line"), f"{DECIMAL_PATTERN}(?: [0-9]++:{DECIMAL_PATTERN})*+")
    )
    numbers, gaps = col("numbers"), col("gaps")
    indices = F.filter(numbers, lambda _, i: i % 2 == 1)
    # Number of zeros before each entry and after the last one; negative if an index is out of order or out of range.
    gap_sizes = zip_with(
        array_prepend(indices, 0.0),
        array_append(indices, width + 1.0),
        lambda left, right: right - left - 1,
    )
    dense_segments = transform(
        gaps,
        lambda gap, i: concat(
            array_repeat(lit(0.0), gap.cast("int")), F.slice(numbers, 2 * i + 3, 1)
        ),
    )
    return (
        _with_parsed_numbers(well_formed_df)
        .withColumn("gaps", eval_once(gap_sizes))
        .filter(array_min(gaps) >= 0)
        .select(
            *lines_df.drop("line").columns,
            numbers[0].alias("label"),
            eval_once(flatten(dense_segments)).alias("features"),
        )
        .withColumn("non_zero", size(array_remove("features", 0.0)))
    )


def _with_parsed_numbers(lines_df: DataFrame) -> DataFrame:
    """Parse well-formed lines into a ``numbers`` array, dropping rows where a value overflows a double."""
    normalised_line = replace(replace("line", lit(","), lit(" ")), lit(":"), lit(" "))
    numbers = split(normalised_line, " ").try_cast("array<double>")
    return lines_df.withColumn("numbers", eval_once(numbers)).filter(
        all_finite(col("numbers"))
    )


def _parse_label_and_features(lines_df: DataFrame, has_label: Column) -> DataFrame:
    numbers = col("numbers")
    return _with_parsed_numbers(lines_df).select(
        *lines_df.drop("line").columns,
        when(has_label, numbers[0]).alias("label"),
        when(has_label, F.slice(numbers, 2, size(numbers)))
        .otherwise(numbers)
        .alias("features"),
    )
