"""Batch commands that process files and tables."""

import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill import catalog
from tallymill.cli.options import parse_options
from tallymill.graph.closure import compute_transitive_closure
from tallymill.graph.links import parse_links
from tallymill.graph.ranking import compute_pagerank
from tallymill.ingest.access_log import parse_access_log, aggregate_requests
from tallymill.ingest.ratings import parse_ratings
from tallymill.mining.baskets import parse_baskets
from tallymill.mining.itemsets import derive_rules, describe_itemsets, mine_itemsets
from tallymill.recommend import splits
from tallymill.sources.tables import StoredTable
from tallymill.sources.text_files import read_lines, read_numbered_lines
from tallymill.text import words
from tallymill.vehicles import plates

log = logging.getLogger(__name__)


def jobs() -> None:
    """List the built-in jobs."""
    print(catalog.describe_jobs(), end="")


def run(
    spark: SparkSession, job: str, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run a ready-made job on a folder of tables. Its models and other files are kept only with --output-dir."""
    if job not in catalog.JOBS:
        raise SystemExit(f"there is no job {job!r}; the command 'jobs' lists them")
    job_func = catalog.JOBS[job]
    if output_dir and "output_dir" not in inspect.signature(job_func).parameters:
        raise SystemExit(f"{job} writes no files; use --save to store its result")
    return (
        job_func(spark, data_dir, output_dir)
        if output_dir
        else job_func(spark, data_dir)
    )


def top_plates(spark: SparkSession, path: str, *, count: int = 10) -> DataFrame:
    """Find the most frequent license plates in Parquet files with an hphm column."""
    return plates.most_frequent_plates(spark.read.parquet(path), count)


def sorted_plates(spark: SparkSession, path: str, *, count: int = 10) -> DataFrame:
    """Show passes for the first plates in Parquet files, sorted by first part descending and second part ascending."""
    return plates.first_plates_by_parts(spark.read.parquet(path), count)


def readable_plates(
    spark: SparkSession,
    store: str,
    table: str,
    columns: Sequence[str],
    *,
    options: Sequence[str] = (),
) -> DataFrame:
    """Count passes per readable license plate. The first of the given columns holds the plate.

    The store is a data directory, 'catalog', a JDBC URL or kudu://MASTERS. --options takes KEY=VALUE pairs for the
    store, such as the partitioning options of a JDBC read.
    """
    passes = StoredTable(store, table, parse_options(options)).scan(spark, columns)
    return plates.count_readable_plates(passes, columns[0])


def preview(
    spark: SparkSession, table: str, *, register: str | None = None
) -> DataFrame:
    """Show ten vehicle records from a catalog table; --register first registers a Parquet archive under that name."""
    if register:
        spark.catalog.createTable(table, register, "parquet")
    return plates.preview_table(spark, table)


def word_count(spark: SparkSession, path: str) -> DataFrame:
    """Count the occurrences of each word in text files."""
    return words.count_words(read_lines(spark, path))


def word_list(spark: SparkSession, path: str, output: str) -> None:
    """Write word counts for text files as 'word: count' lines in descending order, excluding blanks and numbers."""
    words.write_word_list(words.list_words_descending(read_lines(spark, path)), output)


def log_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate request counts and bytes by address, user and request from web server access logs."""
    return aggregate_requests(parse_access_log(read_lines(spark, path)))


def pagerank(spark: SparkSession, path: str, iterations: int) -> DataFrame:
    """Compute PageRank from edge list files of 'source target' lines."""
    return compute_pagerank(parse_links(read_lines(spark, path)), iterations)


def closure(spark: SparkSession, path: str) -> DataFrame:
    """All pairs of pages joined by a path, in files of lines 'source target'."""
    result = compute_transitive_closure(parse_links(read_lines(spark, path)))
    log.info("%d pairs of pages are connected", result.count)
    return result.paths


def itemsets(spark: SparkSession, path: str, *, min_support: float = 0.3) -> DataFrame:
    """Mine frequent itemsets from files with one basket per line."""
    return describe_itemsets(
        mine_itemsets(parse_baskets(read_lines(spark, path)), min_support)
    )


def rules(
    spark: SparkSession,
    store: str,
    table: str,
    *,
    min_confidence: float = 0.8,
    options: Sequence[str] = (),
) -> DataFrame:
    """Derive association rules from a stored table of itemsets (products) and their counts (baskets)."""
    itemset_counts = StoredTable(store, table, parse_options(options)).scan(
        spark, ["products", "baskets"]
    )
    return derive_rules(itemset_counts, min_confidence)


def holdout(
    spark: SparkSession,
    path: str,
    output: str,
    *,
    first: int = 1,
    last: int = 10,
    max_test: int | None = None,
) -> None:
    """Split rating files into training and test sets, holding out each user's ratings numbered --first to --last."""
    ratings = splits.with_rating_number(parse_ratings(read_numbered_lines(spark, path)))
    splits.write_splits(
        ratings,
        {f"{first}-{last}": splits.is_held_out(ratings, first, last, max_test)},
        output,
    )


def folds(spark: SparkSession, path: str, output: str, *, count: int = 5) -> None:
    """Split rating files into consecutive folds, and write a training set and a test set for each."""
    ratings = splits.with_consecutive_folds(
        parse_ratings(read_numbered_lines(spark, path)), count
    )
    splits.write_splits(ratings, splits.fold_test_conditions(count), output)
