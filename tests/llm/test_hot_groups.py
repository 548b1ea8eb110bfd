"""Shuffle and skew tests: hot keys must not overload one task, and unaffected texts must not be shuffled."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, expr, lit, spark_partition_id

from tallymill.llm import naming
from tallymill.llm.decontamination import find_overlaps
from tallymill.llm.documents import (
    document_key,
    filter_kept_documents,
    exclude_documents,
)
from tallymill.llm.exact import find_exact_duplicates
from tallymill.llm.lines import remove_common_blocks
from tallymill.llm.sharding import assign_shards
from tallymill.plans.bounded import create_local_dataframe
from tallymill.settings import BROADCAST_BYTES
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

NUM_DUPLICATES = 600

# This AQE rule would prune a join with no matches, along with its upstream shuffles, from the reported plan.
_EMPTY_RELATION_RULE = (
    "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
)


def make_duplicate_docs(spark, text: str, doc_id_expr: str = "7L") -> DataFrame:
    return spark.range(0, NUM_DUPLICATES, numPartitions=6).select(
        expr(doc_id_expr).alias("doc_id"), lit(text).alias("text")
    )


@pytest.fixture
def largest_shuffle(spark, monkeypatch, configure) -> Callable[[DataFrame], float]:
    """Return a function that gets the maximum shuffle row count of a collected DataFrame, including its checkpoints."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.optimizer.excludedRules", _EMPTY_RELATION_RULE)
    dataframe_cls = type(spark.range(0))
    checkpoint_inputs = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpoint_inputs.append(df) or original_checkpoint(df),
    )

    def get_max_shuffle_rows(result_df: DataFrame) -> float:
        plans = "".join(
            get_physical_plan(df, "formatted") for df in [*checkpoint_inputs, result_df]
        )
        return max(
            map(float, re.findall(r"ShuffleQueryStage .*rowCount=([^,)]+)", plans))
        )

    return get_max_shuffle_rows


def test_duplicate_rows_are_ranked_across_multiple_tasks(spark, monkeypatch, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    original_checkpoint = naming.checkpoint
    level_dfs = []
    monkeypatch.setattr(
        naming,
        "checkpoint",
        lambda df: level_dfs.append(original_checkpoint(df)) or level_dfs[-1],
    )
    groups_df = find_exact_duplicates(make_duplicate_docs(spark, generate_text(1, 20)))
    assert collect_sorted_rows(groups_df.groupBy("group_size", "kept").count()) == [
        (NUM_DUPLICATES, False, NUM_DUPLICATES - 1),
        (NUM_DUPLICATES, True, 1),
    ]
    assert (
        max(
            count
            for _, count in level_dfs[0].groupBy(spark_partition_id()).count().collect()
        )
        < 0.6 * NUM_DUPLICATES
    )


def test_common_lines_are_not_shuffled_per_occurrence(spark, largest_shuffle):
    cleaned_df = remove_common_blocks(
        make_duplicate_docs(
            spark, "\n".join(generate_text(seed, 30) for seed in range(10)), "id"
        )
    )
    assert sorted(row["n_removed"] for row in cleaned_df.collect()) == [0] + [10] * (
        NUM_DUPLICATES - 1
    )
    assert largest_shuffle(cleaned_df) <= NUM_DUPLICATES


def test_duplicate_contaminated_document_is_verified_once_per_task(
    spark, largest_shuffle
):
    benchmark_df = create_local_dataframe(
        spark, [(1, generate_text(1, 20))], "item_id bigint, text string"
    )
    overlaps_df = find_overlaps(
        make_duplicate_docs(spark, generate_text(1, 40)).checkpoint(), benchmark_df
    )
    assert [(row["doc_id"], row["containment"]) for row in overlaps_df.collect()] == [
        (7, 1.0)
    ]
    assert largest_shuffle(overlaps_df) < NUM_DUPLICATES


def test_excludes_documents_without_broadcast_or_full_shuffle(
    spark, configure, largest_shuffle
):
    configure(BROADCAST_BYTES.key, -1)
    docs_df = with_conflicting_columns(make_duplicate_docs(spark, "text", "id"))
    filtered_df = exclude_documents(
        docs_df, docs_df.filter("doc_id < 20").select(document_key())
    )
    assert filtered_df.columns == docs_df.columns
    assert sorted(row["doc_id"] for row in filtered_df.collect()) == list(
        range(20, NUM_DUPLICATES)
    )
    assert largest_shuffle(filtered_df) == 20


def test_salted_joins_preserve_map_columns(spark, as_if_large):
    docs_df = (
        make_duplicate_docs(spark, "text")
        .withColumn("meta", create_map(lit("host"), lit("a")))
        .checkpoint()
    )
    keys_df = docs_df.select(document_key(), lit(True).alias("kept"))
    assert filter_kept_documents(docs_df, keys_df).collect() == [
        (7, "text", {"host": "a"})
    ]
    assert exclude_documents(docs_df, keys_df).isEmpty()
    assert (
        assign_shards(docs_df, 1 << 20).collect()
        == [(7, "text", {"host": "a"}, "b")] * NUM_DUPLICATES
    )
