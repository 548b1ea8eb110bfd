import random

import numpy as np
import pytest
import xxhash

from tallymill.llm import jobs
from tallymill.llm.components import find_connected_components
from tallymill.llm.hamming import find_hamming_edges
from tallymill.llm.simhash import drop_near_duplicates, find_near_duplicates
from tallymill.plans.bounded import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    in_order,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import collect_sorted_rows


def reference_simhash(text: str | None) -> int:
    words = tokenize_words(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_groups(
    fingerprints: set[int], radius: int
) -> dict[int, frozenset[int]]:
    """Map each fingerprint to its connected component using all-pairs Hamming distances."""
    groups = {}
    for start in fingerprints:
        if start not in groups:
            group, frontier = set(), {start}
            while frontier:
                group |= frontier
                frontier = {
                    b
                    for b in fingerprints - group
                    if any(((a ^ b) % 2**64).bit_count() <= radius for a in frontier)
                }
            groups |= dict.fromkeys(group, frozenset(group))
    return groups


def components(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = brute_force_groups({fingerprint for _, fingerprint in doc_fingerprints}, 4)
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        min_doc_ids.setdefault(groups[fingerprint], doc_id)
    return in_order(
        (doc_id, fingerprint, min_doc_ids.get(groups[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    )


def make_near_duplicate_chain() -> list[tuple]:
    """Build texts that each differ from the previous one by one word, transitively linking distant fingerprints."""
    rng = random.Random(1)
    words = generate_text(50, 400).split()
    rows = []
    for doc_id in rng.sample(range(1000, 2000), 80):
        words[rng.randrange(len(words))] = str(doc_id)
        rows.append((doc_id, " ".join(words)))
    return rows


def test_simhash_components_job_matches_reference(spark, data_dir, supplied):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in components(supplied)
    ]
    assert collect_sorted_rows(jobs.simhash_components(spark, data_dir)) == expected


def test_edge_cases_and_chains_match_reference_without_broadcast_joins(
    spark, as_if_large
):
    rows = EDGE_CASE_ROWS + make_near_duplicate_chain()
    actual_df = find_near_duplicates(
        with_conflicting_columns(make_corpus(spark, rows))
    ).select("doc_id", "fingerprint", "component_id")
    assert in_order(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in collect_sorted_rows(actual_df)
    ) == components(rows)


def test_deduplication_keeps_one_row_per_component(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        None,
        -(2**63),
        1,
        1,
        2,
        5,
        6,
        7,
    ]


@pytest.mark.parametrize(
    ("radius", "variants_per_stem"),
    [(0, 10**6), (2, 1), (3, 10**6), (4, 10**6), (4, 9000)],
)
def test_hamming_edge_components_match_brute_force(spark, radius, variants_per_stem):
    rng, fingerprints = random.Random(radius), {0, -1, -(2**63)}
    for centre in [rng.getrandbits(64) for _ in range(3)]:
        bits = rng.sample(range(64), 22)
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 7))))
            - 2**63
            for _ in range(70)
        }
    edges = find_hamming_edges(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint bigint"),
        len(fingerprints),
        radius,
        variants_per_stem,
    )
    roots = {
        node: min(group)
        for node, group in brute_force_groups(fingerprints, radius).items()
    }
    assert dict(collect_sorted_rows(find_connected_components(edges))) == {
        node: root for node, root in roots.items() if node != root
    }


def test_connected_components_of_long_path_star_and_self_loop(spark):
    path = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
    ]
    expected = [
        *((node, 0) for node in range(1, 200)),
        *((node, 300) for node in [*range(301, 400), 999]),
    ]
    assert (
        collect_sorted_rows(
            find_connected_components(
                create_local_dataframe(spark, edges, "one bigint, other bigint")
            )
        )
        == expected
    )


def test_chain_of_100k_edges_forms_single_component(spark):
    roots = find_connected_components(
        spark.range(100_000).selectExpr("id", "id + 1 AS other")
    )
    assert collect_sorted_rows(roots.groupBy("root").count()) == [(0, 100_000)]
