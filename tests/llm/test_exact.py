import hashlib
import random
import re
from collections import defaultdict
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tallymill.llm import naming
from tallymill.llm.exact import drop_exact_duplicates, find_exact_duplicates
from tallymill.plans.bounded import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, in_order
from tests.support import collect_sorted_rows


def expected_exact_dedup(rows) -> list[tuple]:
    groups, expected = defaultdict(list), []
    for doc_id, text in rows:
        sort_key = (-len(text or ""), doc_id is None, doc_id or 0)
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((*sort_key, doc_id))
    for content, members in groups.items():
        doc_ids, digest = [member[-1] for member in sorted(members)], hashlib.sha256(
            content.encode()
        ).hexdigest()
        expected += [
            (doc_id, doc_ids[0], len(doc_ids), rank == 0, digest)
            for rank, doc_id in enumerate(doc_ids)
        ]
    return in_order(expected)


def test_handles_edge_case_rows(odd_docs):
    assert collect_sorted_rows(
        find_exact_duplicates(odd_docs, block_bytes=1 << 17).drop("doc_key")
    ) == expected_exact_dedup(EDGE_CASE_ROWS)


def test_distinguishes_large_texts_differing_by_one_byte(spark):
    padding = "0123456789 " * 400_000
    rows = [
        (1, f"{padding}a{padding}"),
        (2, f"{padding}b{padding}"),
        (3, f"{padding} a {padding}"),
    ]
    assert collect_sorted_rows(
        find_exact_duplicates(make_corpus(spark, rows)).drop("doc_key")
    ) == expected_exact_dedup(rows)


@pytest.mark.parametrize("block_bytes", [1, 3])
def test_handles_shared_blocks_across_multiple_levels(spark, as_if_large, block_bytes):
    rng = random.Random(block_bytes)
    rows = list(
        enumerate(
            "".join(rng.choices("aaaé1, \n", k=rng.randint(0, 9))) for _ in range(500)
        )
    )
    assert collect_sorted_rows(
        find_exact_duplicates(make_corpus(spark, rows), block_bytes).drop("doc_key")
    ) == expected_exact_dedup(rows)


def test_keeps_one_row_per_duplicate_group_with_all_columns(spark):
    rows = [
        (1, "a b", "y"),
        (1, "a b", "x"),
        (0, "ab", "z"),
        (1, "c", None),
        (None, "d", "w"),
        (None, "d", "w"),
    ]
    deduped_df = drop_exact_duplicates(make_corpus(spark, rows, "row string"))
    assert deduped_df.columns == ["doc_id", "text", "row"]
    assert collect_sorted_rows(deduped_df) == [
        (None, "d", "w"),
        (1, "a b", "x"),
        (1, "c", None),
    ]


def test_value_spanning_range_partitions_gets_one_rank(spark, configure, as_if_large):
    configure("spark.sql.shuffle.partitions", 9)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    values = [b"hot" if i % 3 else str(i % 50).encode() for i in range(600)]
    df = create_local_dataframe(
        spark,
        zip(values, values, range(600)),
        "original binary, value binary, tie bigint",
    )
    ranked_rows = collect_sorted_rows(
        naming.with_value_ranks(df, "tie").select("original", "name")
    )
    assert len(ranked_rows) == 600
    assert (
        len(set(ranked_rows))
        == len({rank for _, rank in ranked_rows})
        == len(set(values))
    )


def test_values_with_colliding_hashes_get_distinct_ranks(monkeypatch):
    monkeypatch.setattr(
        naming.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    batch = pa.record_batch(
        {"value": [b"a", b"a", b"b", b"c", b"d", b"e"], "route": [1, 1, 1, 2, 3, 3]}
    )
    *ranked_batches, boundary_batch = naming.number_runs(
        iter([batch[:1], batch[1:4], batch[4:]])
    )
    assert pa.concat_batches(ranked_batches)["name"].to_pylist() == [1, 1, 2, 3, 4, 5]
    assert boundary_batch.to_pydict() == {
        "value": [b"a", b"b", b"d", b"e"],
        "name": [1, 2, 4, 5],
    }
