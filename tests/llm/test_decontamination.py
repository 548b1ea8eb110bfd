"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
from fractions import Fraction

import pytest
import regex

from tallymill.llm import decontamination
from tallymill.llm.decontamination import drop_contaminated, find_overlaps
from tallymill.plans.bounded import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    in_order,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def make_benchmark(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "item_id bigint, text string")
    )


def shingles(text: str | None, width: int) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(width))))


def brute_force_overlaps(rows, items, threshold: str) -> list[tuple]:
    overlaps = []
    for item_id, item_text in set(items):
        for width in [width for width in range(5, 0, -1) if shingles(item_text, width)][
            :1
        ]:
            item_shingles = shingles(item_text, width)
            shared_counts = [
                (doc_id, len(item_shingles & shingles(text, width)))
                for doc_id, text in set(rows)
            ]
            min_shared = Fraction(threshold) * len(item_shingles)
            overlaps += [
                (doc_id, item_id, count, len(item_shingles))
                for doc_id, count in shared_counts
                if count >= min_shared
            ]
    return in_order(overlaps)


def collect_overlaps(docs_df, benchmark_df, threshold: str) -> list[tuple]:
    return collect_sorted_rows(
        find_overlaps(docs_df, benchmark_df, threshold=float(threshold)).drop(
            "doc_key", "containment"
        )
    )


@pytest.mark.parametrize("threshold", ["0.8", "0.35", "1"])
def test_overlaps_match_brute_force_for_perturbed_items_of_varying_length(
    spark, threshold
):
    rng = random.Random(5)
    items = [
        (size, generate_text(size, size)) for size in (5, 9, 14, 20, 21, 37, 54, 130)
    ]
    rows = []
    for doc_id in range(400):
        words = rng.choice(items)[1].split()
        words = words[rng.randint(0, len(words) // 4) :]
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(len(words))] = "other"
        padding = generate_text(1000 + doc_id, rng.choice([0, 300]))
        rows.append(
            (
                doc_id,
                f"{padding} {rng.choice([' ', ', ', chr(10)]).join(words).upper()}. {padding}",
            )
        )
    expected = brute_force_overlaps(rows, items, threshold)
    assert (
        collect_overlaps(
            make_corpus(spark, rows), make_benchmark(spark, items), threshold
        )
        == expected
    )
    assert 20 < len(expected) < len(rows)


def test_handles_edge_case_rows_without_broadcast(spark, odd_docs, as_if_large):
    prefix = generate_text(1, 20)
    suffix = EDGE_CASE_ROWS[-1][1][-150:]
    items = [
        (1, prefix),
        (1, prefix),
        (2, prefix.upper()),
        (None, suffix),
        (3, None),
        (4, "?"),
        (5, "12, 34"),
    ]
    expected = brute_force_overlaps(EDGE_CASE_ROWS, items, "0.8")
    assert collect_overlaps(odd_docs, make_benchmark(spark, items), "0.8") == expected
    assert {item_id for _, item_id, _, _ in expected} == {None, 1, 2, 5}


def test_drops_only_contaminated_rows(spark, odd_docs):
    clean_df = drop_contaminated(
        odd_docs, make_benchmark(spark, [(1, generate_text(1, 20))])
    )
    assert clean_df.columns == odd_docs.columns
    assert [row[:2] for row in collect_sorted_rows(clean_df)] == in_order(
        row for row in EDGE_CASE_ROWS if row[1] != generate_text(1, 60)
    )


def test_shared_template_does_not_generate_candidate_pairs(spark, monkeypatch):
    template = generate_text(0, 20, "bb")
    original_checkpoint = decontamination.checkpoint
    row_counts = {}
    items = [
        (item_id, f"{template} {item_id} {generate_text(item_id, 39)}")
        for item_id in range(50)
    ]
    rows = [
        (doc_id, f"{template} {doc_id} {generate_text(doc_id, 39)}")
        for doc_id in range(48, 148)
    ]

    def checkpoint_spy(df):
        row_counts[frozenset(df.columns)] = df.count()
        return original_checkpoint(df)

    monkeypatch.setattr(decontamination, "checkpoint", checkpoint_spy)
    assert collect_overlaps(
        make_corpus(spark, rows), make_benchmark(spark, items), "0.8"
    ) == [(48, 48, 56, 56), (49, 49, 56, 56)]
    assert row_counts[frozenset(["doc_key", "item", "width"])] == 2


def test_empty_benchmark_matches_nothing(spark):
    assert find_overlaps(
        make_corpus(spark, [(1, generate_text(1, 20))]), make_benchmark(spark, [])
    ).isEmpty()


def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch):
    docs_df = make_corpus(spark, [(1, generate_text(1, 20))])
    plans = []
    original_checkpoint = type(docs_df).checkpoint
    monkeypatch.setattr(
        type(docs_df),
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    plans.append(
        get_physical_plan(
            find_overlaps(docs_df, make_benchmark(spark, [(1, generate_text(1, 9))]))
        )
    )
    assert not regex.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))
