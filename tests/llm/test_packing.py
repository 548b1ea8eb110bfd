import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallymill.llm import jobs
from tallymill.llm.packing import (
    CostModel,
    Segment,
    pack_balanced,
    assign_pools,
    pack_documents,
    explode_segments,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import collect_sorted_rows

EDGE_CASE_TEXTS = [
    "It's  A <|endoftext|>x 's",
    "é ́a ΟΔΟΣ Σ",
    "a b  c\r\n",
    "x" * 300 + " 1234",
    "a \x01 b\x01",
]


def encode_with_eos(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def assert_contiguous_spans(spans: dict[int, list[tuple[int, int]]]) -> dict[int, int]:
    """Assert that each key's (start, length) spans are contiguous from 0, and return the end offset per key."""
    end_offsets = dict.fromkeys(spans, 0)
    for key, pairs in spans.items():
        for start, length in sorted(pairs):
            assert start == end_offsets[key] and length > 0
            end_offsets[key] += length
    return end_offsets


def assert_tokens_packed_once(
    sequences_df, rows, tokenizer_file: str, capacity: int
) -> None:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    segments = explode_segments(sequences_df).collect()
    token_counts = Counter()
    sequence_spans = defaultdict(list)
    for segment in segments:
        ids = np.frombuffer(segment.ids, "<u4").tolist()
        token_counts.update(
            (segment.doc_id, segment.doc_tokens, *pair)
            for pair in enumerate(ids, segment.start)
        )
        sequence_spans[segment.sequence_id].append((segment.offset, segment.length))
    encoded_docs = [(doc_id, encode_with_eos(tokenizer, text)) for doc_id, text in rows]
    assert token_counts == Counter(
        (doc_id, len(ids), *pair)
        for doc_id, ids in encoded_docs
        for pair in enumerate(ids)
    )
    assert max(assert_contiguous_spans(sequence_spans).values()) <= capacity


def test_packs_documents_table(spark, data_dir, supplied, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded_docs = {
        doc_id: np.array(encode_with_eos(tokenizer, text), "<u4")
        for doc_id, text in supplied
    }
    doc_spans = defaultdict(list)
    sequence_spans = defaultdict(list)
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
        sequence_id,
        offset,
        _,
    ) in collect_sorted_rows(jobs.packed_pieces(spark, data_dir)):
        assert (checksum, doc_tokens) == (
            zlib.crc32(encoded_docs[doc_id][start : start + length]),
            len(encoded_docs[doc_id]),
        )
        doc_spans[doc_id].append((start, length))
        sequence_spans[sequence_id].append((offset, length))
    assert assert_contiguous_spans(doc_spans) == {
        doc_id: len(ids) for doc_id, ids in encoded_docs.items()
    }
    sequence_lengths = list(assert_contiguous_spans(sequence_spans).values())
    assert 0.99 * 4096 < np.mean(sequence_lengths) <= max(sequence_lengths) <= 4096


def test_handles_edge_case_rows(odd_docs, tokenizer_file):
    sequences_df = pack_documents(
        odd_docs, tokenizer_file, 2, capacity=100, pool_bytes=300_000
    )
    assert_tokens_packed_once(sequences_df, EDGE_CASE_ROWS, tokenizer_file, 100)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_supports_whitespace_sensitive_and_insensitive_tokenizers(
    spark, tokenizer_file, name
):
    path = str(Path(tokenizer_file).with_name(name))
    rows = [*enumerate(EDGE_CASE_TEXTS), (9, None)]
    assert_tokens_packed_once(
        pack_documents(make_corpus(spark, rows), path, 2, capacity=8, pool_bytes=90),
        rows,
        path,
        8,
    )


def test_sequences_are_independent_of_partitioning(spark, tokenizer_file):
    docs_df = make_corpus(
        spark,
        [(seed, generate_text(seed, 20 + seed % 3)) for seed in range(100)]
        + [(0, "again")] * 200,
    )
    input_dfs = docs_df, docs_df.repartition(7)
    baseline_df, repartitioned_df = (
        pack_documents(df, tokenizer_file, 2, 200, pool_bytes=5000) for df in input_dfs
    )
    assert sorted(baseline_df.collect()) == sorted(repartitioned_df.collect())


def test_heavily_duplicated_row_is_distributed_across_pools(spark):
    docs_df = make_corpus(
        spark, [(None, "again")] * 1000 + [(doc_id, "other") for doc_id in range(2000)]
    )
    pool_sizes = [
        size
        for _, size in collect_sorted_rows(
            assign_pools(docs_df, 100 * 69).groupBy("pool").count()
        )
    ]
    assert (sum(pool_sizes), len(pool_sizes)) == (3000, 30)
    assert max(pool_sizes) < 150


def test_assigns_document_to_lowest_cost_sequence_not_shortest():
    sequences = pack_balanced([6, 4, 3, 2], 10, CostModel(linear=0, quadratic=1))
    assert sequences == [
        [Segment(0, 0, 6)],
        [Segment(1, 0, 4), Segment(2, 0, 3), Segment(3, 0, 2)],
    ]


def test_splits_document_only_when_no_sequence_has_capacity():
    assert sorted(pack_balanced([7, 7, 6], 10, CostModel())) == [
        [(0, 0, 7), (2, 0, 3)],
        [(1, 0, 7), (2, 3, 3)],
    ]


def test_quadratic_model_balances_cost_better_than_token_count():
    rng = random.Random(1)
    cost_model = CostModel(quadratic=1 / 512)
    lengths = [min(int(rng.lognormvariate(4.5, 0.8)) + 1, 600) for _ in range(3000)]

    def compute_cost_std(model: CostModel) -> float:
        return np.std(
            [
                sum(cost_model(segment.length) for segment in segments)
                for segments in pack_balanced(lengths, 4096, model)
            ]
        )

    assert compute_cost_std(cost_model) < compute_cost_std(CostModel(quadratic=0))
