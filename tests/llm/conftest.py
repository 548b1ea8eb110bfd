import os
from pathlib import Path

import pytest

from tallymill.llm.jobs import TOKENIZER_FILE
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, with_conflicting_columns
from tests.support import collect_sorted_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case corpus with nulls, duplicate rows and IDs, empty and very long texts, and conflicting column names."""
    return with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def supplied(spark, data_dir) -> list[tuple]:
    return collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
