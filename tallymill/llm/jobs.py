"""Jobs that run each corpus operator with production parameters on the ``documents`` table of a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tallymill.llm.class_model import score_fluency
from tallymill.llm.credentials import PATTERN_RULES, find_secrets
from tallymill.llm.decontamination import find_overlaps
from tallymill.llm.documents import in_fold
from tallymill.llm.exact import find_exact_duplicates
from tallymill.llm.language import fit_language_model, identify_languages
from tallymill.llm.lines import remove_common_blocks
from tallymill.llm.packing import pack_documents, explode_segments
from tallymill.llm.quality import score_quality
from tallymill.llm.sharding import document_bytes, write_shards
from tallymill.llm.simhash import find_near_duplicates
from tallymill.plans.parallelism import repartition_small_input
from tallymill.plans.workspace import output_folder
from tallymill.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
SHARD_BYTES = 16 << 20


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on positive and unlabelled examples.

    One third of the documents is excluded from training for evaluation and flagged as ``held_out``.
    """
    positives = _table(spark, data_dir, "labels").filter(col("quality") == 1)
    held_out = in_fold(1, 3)
    scored, _ = score_quality(
        _read_documents(spark, data_dir), positives, training=~held_out
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking SimHash fingerprints of 4-word shingles within Hamming distance 4."""
    components = find_near_duplicates(_read_documents(spark, data_dir))
    return components.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into cost-balanced 4,096-token sequences and return each segment with a checksum of its token ids.

    The tokenizer is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = str(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    segments = explode_segments(
        pack_documents(
            _table(spark, data_dir, "documents"),
            tokenizer_file,
            END_ID,
            SEQUENCE_TOKENS,
        )
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_cost",
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's fluency with a bigram model of 64 word classes and an add-one unigram baseline.

    One seventh of the documents is excluded from training and flagged as ``held_out``.
    """
    held_out = in_fold(2, 7)
    scored, _ = score_fluency(_read_documents(spark, data_dir), training=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its bytes. One third of the documents is ``held_out`` from training."""
    held_out = in_fold(1, 3)
    model = fit_language_model(_table(spark, data_dir, "documents").filter(~held_out))
    predictions = identify_languages(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain at least 80% of the 5-word shingles of an item in the ``benchmark`` table."""
    return find_overlaps(
        _read_documents(spark, data_dir), _table(spark, data_dir, "benchmark")
    ).drop("doc_key")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines and blocks, of any length, that also appear in an earlier document."""
    return remove_common_blocks(_read_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and mark the longest in each group as canonical."""
    return find_exact_duplicates(_table(spark, data_dir, "documents")).drop("doc_key")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passwords, keys and tokens in every document.

    ``spans`` lists all matches as ``kind:start:end``. Matches from pattern rules are also counted by kind, and
    ``base_sha256`` is the digest of the list of those matches.
    """
    pattern_kinds = [rule.kind for rule in PATTERN_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def hash_shards(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to shards of at most 16 MiB of text, and return each document's shard assignment."""
    docs = _table(spark, data_dir, "documents")
    path = str(output_folder(spark, output_dir) / "shards")
    write_shards(docs, path, SHARD_BYTES)
    sharded_docs = spark.read.schema(
        docs.select("doc_id", "text", lit("").alias("shard")).schema
    ).parquet(path)
    return sharded_docs.select("doc_id", "shard", document_bytes().alias("text_bytes"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        _table(spark, data_dir, "documents").select("doc_id", "text"),
        bytes_per_task=1 << 20,
    )
