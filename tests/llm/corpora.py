"""Small test corpora and helpers. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallymill.plans.bounded import create_local_dataframe

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "ri", "to", "na", "mi", "su"],
    "bb": ["sch", "ber", "ung", "ein", "tz", "ö"],
    "cc": ["да", "ни", "ко", "ст", "ра", "ве"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_key row kept copies score features trusted draw found rank count lang_pred fingerprint root leader name value "
    "data size chars pool ids training words item width lines removed spans hash bytes cell bucket with.dot"
).split()


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def tokenize_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


EDGE_CASE_ROWS = [
    (1, generate_text(1, 60)),
    (1, generate_text(1, 60)),
    (1, generate_text(2, 60)),
    (None, generate_text(1, 60)),
    (None, generate_text(3, 40, "bb")),
    (None, None),
    (2, None),
    (3, ""),
    (4, " \t\r\n\x0b\x0c"),
    (5, "Ünï CODE \U0001f600 İ\x00 a\x1cb\x85c"),
    (6, "12 34"),
    (-(2**63), generate_text(4, 30, "cc")),
    (2**63 - 1, generate_text(4, 30, "cc") + "\n"),
    (7, "\n".join(generate_text(seed, 500) for seed in range(100, 500))),
]


def make_corpus(spark, rows: Iterable[Sequence], extra_schema: str = "") -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns in the DDL string ``extra_schema``."""
    return create_local_dataframe(
        spark,
        rows,
        f"doc_id bigint, text string{', ' * bool(extra_schema)}{extra_schema}",
    )


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, matching ``collect_sorted_rows`` for rows without floats."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
