"""Line-level deduplication: remove the blocks of lines that a document shares with an earlier one.

Candidate pairs are found by joining on line *shingles* (the ``clue`` column). By default, a shingle is the hash of a
single line of any length, and only blank lines are hashed together with their neighbours. For a rare shingle, each
document is paired with the earliest one that contains it, the pair is aligned with patience diff, and the matching
blocks are removed from the later document. A frequent shingle indicates boilerplate or mass duplication. It generates
no pairs, but its lines are still removed from all but the earliest document.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallymill.functions.generators import eval_once
from tallymill.functions.text import decode_utf8
from tallymill.llm.batches import (
    lengths_to_offsets,
    offsets_to_group_ids,
    make_text_udf,
)
from tallymill.llm.documents import document_key, extract_document_id, document_text
from tallymill.llm.patience import find_matching_blocks
from tallymill.operators.joins import LookupTable
from tallymill.plans.lineage import checkpoint
from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_RARE_COUNT = 100

_LINE_INDEX_SCHEMA = "hashes array<bigint>, sizes array<int>, clues array<struct<clue bigint, start int, stop int>>"
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_common_blocks(
    docs: DataFrame, min_block_chars: int = 1, max_rare_count: int = MAX_RARE_COUNT
) -> DataFrame:
    """Remove every line that also appears in a document with a smaller id.

    Blank lines are removed only as part of a common block that contains text. ``min_block_chars`` is the minimum size
    of a block to remove; increase it to keep short common blocks.

    Lines are split on line feeds, and are compared and measured with surrounding whitespace trimmed. A shingle is rare
    if it occurs at most ``max_rare_count`` times. Returns ``doc_id``, the remaining ``text``, ``n_lines`` (before
    removal), ``n_removed`` and ``removed_lines`` (zero-based) for every row. Lines repeated only within a single
    document are kept.

    A null text stays null and has no lines; an empty text is one empty line. Long texts are not truncated. Null ids
    sort last, and different texts with the same id are ordered by hash. Duplicate rows count as one document and
    produce identical output rows. Empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    index_udf = make_text_udf(
        partial(_index_lines, max(min_block_chars, 1)), _LINE_INDEX_SCHEMA
    )
    line_index = checkpoint(
        docs.select(document_key(), index_udf(document_text()).alias("of")).select(
            "doc_key", "of.*"
        )
    )
    rare, frequent = _find_duplicate_shingles(line_index, max_rare_count)
    boilerplate = frequent.select(
        "doc_key", sequence("start", col("stop") - 1).alias("lines")
    )
    pairs = _build_document_pairs(rare, line_index)
    aligned = pairs.mapInArrow(
        partial(_align_pairs, min_block_chars), boilerplate.schema.toNullable()
    )
    duplicate_lines = aligned.union(boilerplate).select(
        "doc_key", explode("lines").alias("line")
    )
    removals = duplicate_lines.groupBy("doc_key").agg(
        sort_array(collect_set("line")).alias("removed")
    )
    texts = docs.select(document_key(), decode_utf8(col("text")).alias("text"))
    return _delete_lines(LookupTable(removals, ["doc_key"]).join_to_few(texts, "left"))


def find_duplicate_lines(
    later: list[int],
    sizes: list[int],
    earlier: list[int],
    shingles: list[tuple[int, int, int]],
    min_chars: int,
) -> list[int]:
    """Return the indices of lines in ``later`` within blocks of at least ``min_chars`` shared with ``earlier``.

    Alignment preserves the order of both documents, so it misses moved or repeated blocks. These are aligned
    separately using ``shingles``, each a tuple of (start in ``later``, stop in ``later``, start in ``earlier``).
    """
    char_offsets = list(accumulate(sizes, initial=0))
    duplicates = set()

    def align(start: int, stop: int, earlier_start: int, earlier_stop: int) -> None:
        for block in find_matching_blocks(
            later[start:stop], earlier[earlier_start:earlier_stop]
        ):
            lines = range(start + block.later, start + block.later + block.length)
            if char_offsets[lines.stop] - char_offsets[lines.start] >= min_chars:
                duplicates.update(lines)

    align(0, len(later), 0, len(earlier))
    for start, stop, earlier_start in shingles:
        if not duplicates.issuperset(range(start, stop)):
            align(start, stop, earlier_start, earlier_start + stop - start)
    return sorted(duplicates)


def _find_duplicate_shingles(
    line_index: DataFrame, max_rare_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return rare and frequent shingle occurrences outside their earliest document, with the first as ``origin``."""
    shingles = line_index.select("doc_key", inline("clues"))
    count = col("count")
    origin = F.min(struct("doc_key", "start", "stop")).alias("origin")
    repeated = checkpoint(
        shingles.groupBy("clue")
        .agg(origin, F.count("*").alias("count"))
        .filter(count > 1)
    )
    frequent = LookupTable(
        repeated.filter(count > max_rare_count), ["clue"], load="count"
    )
    # Drop frequent shingles first to avoid join skew: they cannot match, but each would shuffle all its rows to one task.
    rare = frequent.join_to_few(shingles, "left_anti").join(
        repeated.filter(count <= max_rare_count), "clue"
    )
    is_duplicate = col("doc_key") != col("origin.doc_key")
    return rare.filter(is_duplicate), frequent.join_to_few(shingles).filter(
        is_duplicate
    )


def _build_document_pairs(shingles: DataFrame, line_index: DataFrame) -> DataFrame:
    """Return one row per document pair, with each side's lines from the first shared shingle to the last."""
    pairs = shingles.groupBy("doc_key", col("origin.doc_key").alias("origin_key")).agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        F.min("origin.start").alias("origin_start"),
        F.max("origin.stop").alias("origin_stop"),
        collect_list(array("start", "stop", "origin.start")).alias("clues"),
    )
    lines = line_index.select("doc_key", "hashes", "sizes").dropDuplicates(["doc_key"])
    doc_slice = col("start") + 1, col("stop") - col("start")
    origin_slice = col("origin_start") + 1, col("origin_stop") - col("origin_start")
    return (
        pairs.join(lines, "doc_key")
        .withColumns(
            {
                "hashes": F.slice("hashes", *doc_slice),
                "sizes": F.slice("sizes", *doc_slice),
            }
        )
        .join(
            lines.select(
                col("doc_key").alias("origin_key"), col("hashes").alias("earlier")
            ),
            "origin_key",
        )
        .select(
            "doc_key",
            "start",
            "origin_start",
            "hashes",
            "sizes",
            F.slice("earlier", *origin_slice),
            "clues",
        )
    )


def _align_pairs(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed = []
        for start, origin_start, later, sizes, earlier, shingles in zip(
            *(column.to_pylist() for column in batch.columns[1:])
        ):
            relative_spans = [
                (low - start, high - start, origin_low - origin_start)
                for low, high, origin_low in shingles
            ]
            removed.append(
                [
                    start + i
                    for i in find_duplicate_lines(
                        later, sizes, earlier, relative_spans, min_chars
                    )
                ]
            )
        yield pa.record_batch(
            {
                "doc_key": batch["doc_key"],
                "lines": pa.array(removed, pa.list_(pa.int32())),
            }
        )


def _delete_lines(docs: DataFrame) -> DataFrame:
    with_lines = docs.withColumn("lines", eval_once(split("text", "\n")))
    line_count = coalesce(array_size("lines"), lit(0))
    removed = coalesce("removed", array())
    remaining = transform(
        array_except(sequence(lit(0), line_count - 1), removed),
        lambda i: col("lines")[i],
    )
    return with_lines.select(
        extract_document_id(col("doc_key")).alias("doc_id"),
        when(isnull("removed"), col("text"))
        .otherwise(array_join(remaining, "\n"))
        .alias("text"),
        line_count.alias("n_lines"),
        size(removed).alias("n_removed"),
        removed.alias("removed_lines"),
    )


def _index_lines(min_chars: int, texts: pa.Array) -> pa.StructArray:
    """Compute the line hashes, line lengths and shingles of each text."""
    split_texts = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(split_texts.flatten())
    doc_offsets = lengths_to_offsets(pc.list_value_length(split_texts).to_numpy())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lines.cast(pa.large_binary()).to_pylist()),
        np.uint64,
    )
    sizes = pc.utf8_length(lines).cast(pa.int32())
    doc_indices = offsets_to_group_ids(doc_offsets)
    starts, stops = _shingle_spans(
        sizes.to_numpy(),
        doc_offsets[doc_indices],
        doc_offsets[doc_indices + 1],
        min_chars,
    )
    doc_starts = doc_offsets[doc_indices[starts]]
    spans = [(bound - doc_starts).astype(np.int32) for bound in (starts, stops)]
    shingles = pa.StructArray.from_arrays(
        [_span_hashes(hashes, starts, stops), *spans], ["clue", "start", "stop"]
    )
    lists = [
        (doc_offsets, hashes.view(np.int64)),
        (doc_offsets, sizes),
        (np.searchsorted(starts, doc_offsets), shingles),
    ]
    fields = [pa.ListArray.from_arrays(offsets, values) for offsets, values in lists]
    return pa.StructArray.from_arrays(fields, ["hashes", "sizes", "clues"])


def _shingle_spans(
    sizes: np.ndarray, doc_starts: np.ndarray, doc_stops: np.ndarray, min_chars: int
) -> tuple[np.ndarray, ...]:
    """Return the shortest spans of at least ``min_chars`` that start or end at each line, within document boundaries.

    Every line in a block of at least that size is covered by such a span inside the block.
    """
    char_offsets = lengths_to_offsets(sizes)
    line_indices = np.arange(len(sizes))
    stops = np.searchsorted(char_offsets, char_offsets[:-1] + min_chars)
    starts = np.searchsorted(char_offsets, char_offsets[1:] - min_chars, "right") - 1
    forward = line_indices * len(char_offsets) + stops
    backward = starts * len(char_offsets) + line_indices + 1
    return np.divmod(
        np.union1d(forward[stops <= doc_stops], backward[starts >= doc_starts]),
        len(char_offsets),
    )


def _span_hashes(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a polynomial rolling hash of the line hashes in each span, using prefix sums."""
    factors = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    powers, inverses = (
        np.cumprod(np.full(len(hashes), factor, np.uint64)) for factor in factors
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    return ((prefix_sums[stops] - prefix_sums[starts]) * inverses[starts]).view(
        np.int64
    )
