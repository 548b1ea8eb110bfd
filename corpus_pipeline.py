"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage takes the session, the output of the previous stage, and the data directory. All stages except the last only
filter rows and preserve any extra input columns. Every stage processes long texts without truncation and returns an
empty result for empty input.
"""

import argparse
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.decontamination import drop_contaminated
from tallymill.llm.exact import drop_exact_duplicates
from tallymill.llm.jobs import END_ID, SEQUENCE_TOKENS, TOKENIZER_FILE
from tallymill.llm.language import fit_language_model, keep_identified
from tallymill.llm.packing import pack_documents, explode_segments
from tallymill.llm.simhash import drop_near_duplicates
from tallymill.plans.workspace import output_folder
from tallymill.session import build_session
from tallymill.sources.tables import table_path

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or with no dominant language among those learned from ``lang``.

    Null and empty texts are dropped. A null ``lang`` or id does not exclude a row, and duplicate rows are all kept or
    all dropped.
    """
    _set_default_batch_size(spark)
    return keep_identified(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null, empty and blank texts are treated as equal. Null ids sort last, and identical rows are deduplicated too.
    """
    _set_default_batch_size(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id from each cluster of SimHash near-duplicates.

    Null and empty texts share the fingerprint 0. Null ids sort last, and identical rows are deduplicated too.
    """
    _set_default_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept. A null id does not exclude a row, and duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its token ``ids`` and its position in a packed sequence.

    A null or empty text yields only the end token. Null ids and duplicate rows are packed too; other columns are
    dropped.
    """
    tokenizer_file = str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return explode_segments(
        pack_documents(docs, tokenizer_file, END_ID, SEQUENCE_TOKENS)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``. Each result is written to a directory named after its stage and read back."""
    output_root = output_folder(spark, output_dir)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = str(output_root / name)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def _set_default_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset, since executors retain the memory of the largest batch sent to Python."""
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a table of documents."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result of every stage")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
