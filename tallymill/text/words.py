"""Word count operators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, explode

from tallymill.functions.generators import eval_once
from tallymill.functions.text import has_content, lines, is_full_match, split_fields
from tallymill.operators.ordering import with_row_number
from tallymill.paths import Location
from tallymill.plans.lineage import checkpoint
from tallymill.sources.text_files import write_lines


def split_lines(documents: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``line``, including empty lines."""
    return documents.select(explode(lines(col("text"))).alias("line"))


def split_words(df: DataFrame, column: str = "line") -> DataFrame:
    """Replace ``column`` with one row per ``word``, splitting on single spaces. Supports batch and streaming input.

    Leading spaces, consecutive spaces and empty lines produce the word ''; trailing spaces are ignored.
    """
    return df.withColumn("word", explode(split_fields(col(column)))).drop(column)


def count_words(text_lines: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``word``, preserving case and punctuation."""
    return split_words(text_lines).groupBy("word").agg(count("*").alias("occurrences"))


def list_words_descending(text_lines: DataFrame) -> DataFrame:
    """Count words that are neither blank nor all digits, sorted by word descending and numbered from 1 in ``place``."""
    word = col("word")
    # Prevent filter pushdown below the aggregation, so the regexes run once per distinct word, not per occurrence.
    counts = count_words(text_lines).withColumn("word", eval_once(word))
    filtered_counts = checkpoint(
        counts.filter(has_content(word) & ~is_full_match(word, "[0-9]+"))
    )
    sorted_counts, _ = with_row_number(filtered_counts, [word.desc()], "place", first=1)
    return sorted_counts


def write_word_list(counts: DataFrame, path: str | Location) -> None:
    """Write one 'word: count' line per row, preserving the order of ``counts``."""
    write_lines(counts, concat_ws(": ", "word", "occurrences"), path)
