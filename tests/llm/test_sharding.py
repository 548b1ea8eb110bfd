import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from tallymill.llm import jobs
from tallymill.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, in_order
from tests.support import collect_sorted_rows


def expected_shards(docs, max_bytes: int) -> list[tuple]:
    def split_bucket(prefix: str, rows: list[tuple]) -> list[tuple]:
        if (
            sum(len((text or "").encode()) for _, text, _ in rows) <= max_bytes
            or len(rows) == 1
        ):
            return [(doc_id, text, f"b{prefix}") for doc_id, text, _ in rows]
        children = {
            prefix
            + bit: [row for row in rows if f"{row[2] % 2**64:064b}"[len(prefix)] == bit]
            for bit in "01"
        }
        return [row for child in children.items() for row in split_bucket(*child)]

    return in_order(
        split_bucket(
            "",
            collect_sorted_rows(
                docs.select("doc_id", "text", xxhash64("doc_id", "text"))
            ),
        )
    )


def make_skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(3)
    return [
        (doc_id, "é" * min(int(rng.paretovariate(0.8)), 3000))
        for doc_id in range(count)
    ]


def collect_shards(docs, max_bytes: int) -> list[tuple]:
    return collect_sorted_rows(
        assign_shards(docs, max_bytes).select("doc_id", "text", "shard")
    )


@pytest.mark.parametrize("max_bytes", [400, 7000, 10**9])
def test_splits_only_oversized_buckets(spark, max_bytes):
    docs = make_corpus(spark, make_skewed_rows(2000))
    assert collect_shards(docs, max_bytes) == expected_shards(docs, max_bytes)


def test_shards_edge_case_rows_without_broadcast_joins(odd_docs, as_if_large):
    assert collect_shards(odd_docs, 1000) == expected_shards(odd_docs, 1000)


def test_shard_name_prefixes_are_stable_as_corpus_grows(spark):
    before, after = (
        collect_shards(make_corpus(spark, make_skewed_rows(count)), 7000)
        for count in (500, 2000)
    )
    assert all(new[2].startswith(old[2]) for old, new in zip(before, after))


def test_excess_duplicate_rows_go_to_overflow_shards(spark):
    sizes = Counter(
        shard
        for _, _, shard in collect_shards(
            make_corpus(spark, [(None, "abc")] * 8 + [(1, "abcdefghij")]), 10
        )
    )
    assert sorted(sizes.values()) == [1, 2, 3, 3]


def test_write_shards_round_trips_with_one_file_per_shard(spark, odd_docs, tmp_path):
    write_shards(
        odd_docs.withColumn("shard", lit("old")), str(tmp_path / "shards"), 1000
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df.drop("shard")) == collect_sorted_rows(
        odd_docs
    )
    assert (
        len(list(tmp_path.glob("shards/shard=b*/part-*")))
        == written_df.select("shard").distinct().count()
        > 2
    )
    assert written_df.count() == len(EDGE_CASE_ROWS)


def test_hash_shards_job_writes_all_input_documents(spark, data_dir, supplied):
    actual = collect_sorted_rows(jobs.hash_shards(spark, data_dir).drop("shard"))
    assert actual == [(doc_id, len((text or "").encode())) for doc_id, text in supplied]
