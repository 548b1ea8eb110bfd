import random

import pytest

from tallymill.llm import jobs
from tallymill.llm.lines import MAX_RARE_COUNT, remove_common_blocks
from tallymill.llm.patience import MatchingBlock, find_matching_blocks
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, in_order, generate_text
from tests.support import collect_sorted_rows


def expected_line_dedup(rows, min_chars: int) -> list[tuple]:
    """Remove, by brute force, every block of lines with at least ``min_chars`` characters seen in an earlier document."""
    seen_hashes, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = [] if text is None else text.split("\n")
        stripped, blocks = [line.strip(" \t\r\x0b\x0c") for line in lines], []
        for start in range(len(lines)):
            num_chars = block_hash = 0
            for stop in range(start + 1, len(lines) + 1):
                num_chars, block_hash = num_chars + len(stripped[stop - 1]), hash(
                    (block_hash, stripped[stop - 1])
                )
                blocks += [(block_hash, start, stop)] * (num_chars >= min_chars)
        removed = sorted(
            {
                i
                for block_hash, start, stop in blocks
                if block_hash in seen_hashes
                for i in range(start, stop)
            }
        )
        seen_hashes.update(block_hash for block_hash, _, _ in blocks)
        cleaned_text = (
            None
            if text is None
            else "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
        results[doc_id, text] = (
            doc_id,
            cleaned_text,
            len(lines),
            len(removed),
            removed,
        )
    return in_order(results[row] for row in rows)


def test_matches_reference_on_documents_table(spark, data_dir, supplied):
    assert collect_sorted_rows(
        jobs.deduplicated_lines(spark, data_dir)
    ) == expected_line_dedup(supplied, 1)


def test_handles_edge_case_rows_without_broadcast(odd_docs, as_if_large):
    assert collect_sorted_rows(remove_common_blocks(odd_docs)) == expected_line_dedup(
        EDGE_CASE_ROWS, 1
    )


@pytest.mark.parametrize("max_rare_count", [0, 4, 10**6])
def test_removes_moved_and_repeated_blocks_regardless_of_max_rare_count(
    spark, max_rare_count
):
    rng = random.Random(max_rare_count)
    lines = [
        "",
        " \r",
        "a",
        " a ",
        "bé",
        "ccc",
        "dddd",
        *(f"long line {i}" for i in range(200)),
    ]
    texts = (
        "\n".join(rng.choices(lines, [100] * 7 + [1] * 200, k=rng.randint(1, 25)))
        for _ in range(60)
    )
    rows = list(zip(rng.sample(range(-99, 99), 60), texts))
    assert collect_sorted_rows(
        remove_common_blocks(make_corpus(spark, rows), 8, max_rare_count)
    ) == expected_line_dedup(rows, 8)


def test_near_duplicate_keeps_only_unique_lines(spark):
    first, second, unique_line = (generate_text(seed, 30) for seed in range(3))
    rows = [
        (1, f"Title\n{first}\n\n{second}\nEnd"),
        (2, f"Title\n{first}\n{unique_line}\n{second}\nEnd"),
        (3, "Title\nEnd"),
    ]
    assert collect_sorted_rows(
        remove_common_blocks(make_corpus(spark, rows)).select("doc_id", "text")
    ) == [rows[0], (2, unique_line), (3, "")]


@pytest.mark.parametrize("copies", [3, MAX_RARE_COUNT + 20])
def test_removes_short_boilerplate_between_unique_lines(spark, copies):
    # The boilerplate text is synthetic.
    template = "first {0}\nSubscribe to our newsletter today\nsecond {0}\n\nthird {0}\n*\nlast {0}"
    rows = [(doc_id, template.format(doc_id)) for doc_id in range(copies)]
    cleaned_rows = [
        (doc_id, f"first {doc_id}\nsecond {doc_id}\n\nthird {doc_id}\nlast {doc_id}")
        for doc_id, _ in rows[1:]
    ]
    assert collect_sorted_rows(
        remove_common_blocks(make_corpus(spark, rows)).select("doc_id", "text")
    ) == [rows[0], *cleaned_rows]


@pytest.mark.parametrize(
    ("later", "earlier", "blocks"),
    [
        ("", "abc", []),
        ("xabcy", "zzabcw", [MatchingBlock(1, 2, 3)]),
        ("xcdeaby", "abcde", [MatchingBlock(1, 2, 3)]),
        ("x..a..y", "z...a...w", [MatchingBlock(1, 2, 5)]),
        ("xaay", "zaaaw", []),
    ],
)
def test_patience_diff_anchors_on_longest_common_subsequence_of_unique_elements(
    later, earlier, blocks
):
    assert find_matching_blocks(later, earlier) == blocks
