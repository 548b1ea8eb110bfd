"""Tests common to all corpus jobs, plus end-to-end pipeline tests."""

import runpy
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from tallymill.llm.catalog import JOBS, get_reference_sql
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, generate_text
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_parquet

LEAKED_TEXT = generate_text(77, 30)


def write_corpus(corpus_dir: Path, documents=(), labels=(), benchmark=()) -> str:
    write_parquet(
        corpus_dir / "documents.parquet",
        documents,
        "doc_id bigint, text string, lang string",
    )
    write_parquet(corpus_dir / "labels.parquet", labels, "doc_id bigint, quality int")
    write_parquet(
        corpus_dir / "benchmark.parquet", benchmark, "item_id bigint, text string"
    )
    return str(corpus_dir)


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_jobs_match_reference_sql(spark, data_dir, tmp_path, name):
    items = [(1, generate_text(1, 20)), (2, "12 34"), (None, None)]
    for corpus_dir in (
        data_dir,
        write_corpus(
            tmp_path, [(*row, None) for row in EDGE_CASE_ROWS[:-1]], benchmark=items
        ),
    ):
        assert_same_rows(
            JOBS[name](spark, corpus_dir), run_sql(corpus_dir, get_reference_sql(name))
        )


@pytest.mark.parametrize("job", [*JOBS.values(), corpus_pipeline.run])
def test_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_job_runs_from_cli(spark, tmp_path, monkeypatch, capsys):
    corpus_dir = write_corpus(tmp_path, [(4711, "text", None)])
    monkeypatch.setattr(
        "sys.argv",
        [
            "tallymill.llm",
            "hash-shards",
            corpus_dir,
            "--output-dir",
            str(tmp_path / "out"),
        ],
    )
    runpy.run_module("tallymill.llm", run_name="__main__")
    assert "4711" in capsys.readouterr().out
    assert list(tmp_path.glob("out/shards/shard=b/part-*"))


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 3000, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 4)
    ]
    dropped_by_stage = {
        "language_id": [(20, "12 + 34", "aa"), (21, None, None)],
        "exact_dedup": [
            (22, clean_rows[0][1].replace(" ", "", 9), "aa"),
            (23, clean_rows[1][1], None),
        ],
        "simhash_near_dedup": [(24, clean_rows[3][1] + " kari", "aa")],
        "decontamination": [
            (25, f"{generate_text(25, 900)}\n{LEAKED_TEXT.title()}.", "aa")
        ],
    }
    remaining_rows = clean_rows + [
        row for rows in dropped_by_stage.values() for row in rows
    ]
    segments_df = corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, remaining_rows, benchmark=[(1, LEAKED_TEXT)]),
        str(tmp_path / "out"),
    )
    for stage, dropped_rows in dropped_by_stage.items():
        remaining_rows = [row for row in remaining_rows if row not in dropped_rows]
        assert (
            collect_sorted_rows(spark.read.parquet(str(tmp_path / "out" / stage)))
            == remaining_rows
        )
    token_check_df = segments_df.groupBy("doc_id").agg(
        F.sum(length("ids")) == 4 * F.max("doc_tokens")
    )
    assert collect_sorted_rows(token_check_df) == [
        (doc_id, True) for doc_id, _, _ in clean_rows
    ]


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, odd_docs, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, benchmark=[(1, generate_text(2, 20)), (None, None)]
    )
    docs_df = odd_docs.withColumn("lang", when(col("doc_id") == 1, "aa"))
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.columns == [*odd_docs.columns, "lang"]
    assert [row[0] for row in collect_sorted_rows(docs_df)] == [
        None,
        1,
        5,
        7,
        2**63 - 1,
    ]
    assert collect_sorted_rows(
        pack_stage(spark, docs_df, corpus_dir).select("doc_id").distinct()
    ) == collect_sorted_rows(docs_df.select("doc_id"))
