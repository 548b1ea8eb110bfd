"""Test shared storage, file I/O and physical query plans."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymill.catalog import JOBS
from tallymill.plans.bounded import collect_at_most
from tallymill.plans.lineage import checkpoint, checkpoint_with_metrics
from tallymill.plans.parallelism import run_concurrently, repartition_small_input
from tallymill.plans.workspace import (
    CHECKPOINT_SETTING,
    enable_checkpoints,
    scratch_folder,
)
from tallymill.sources.tables import StoredTable
from tallymill.sources.text_files import read_numbered_lines
from tests.support import get_physical_plan, collect_sorted_rows, write_parquet


def test_checkpoint_and_scratch_dirs_use_session_config(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    existing_files = set(checkpoint_dir.glob("*/rdd-*/part-*"))
    checkpointed_df, metrics = checkpoint_with_metrics(
        spark.range(4), total=F.sum("id"), endless=F.max(lit(float("inf")))
    )
    assert metrics == {"total": 6, "endless": float("inf")}
    assert checkpointed_df.count() == 4
    assert set(checkpoint_dir.glob("*/rdd-*/part-*")) - existing_files
    assert str(scratch_folder(spark, "notes")).startswith(f"file:{checkpoint_dir}/")


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(8):
        df = checkpoint(
            df.join(df.toDF("other"), col("id") == col("other")).drop("other")
        )
    assert df._jdf.logicalPlan().stats().sizeInBytes() < 1 << 63
    assert collect_sorted_rows(df) == [(0,), (1,), (2,)]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        enable_checkpoints(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_at_most(spark.range(4), 3, "things")


def test_repartitions_only_inputs_with_few_files(spark, tmp_path):
    for i in range(spark.sparkContext.defaultParallelism):
        write_parquet(tmp_path / f"part {i}.parquet", [(i,)], "id int")
    assert "Exchange" in get_physical_plan(
        repartition_small_input(
            spark.read.parquet(str(tmp_path / "part 0.parquet")), bytes_per_task=1
        )
    )
    assert "Exchange" not in get_physical_plan(
        repartition_small_input(spark.read.parquet(str(tmp_path)), bytes_per_task=1)
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (5, 0, 2)]) == [
        5,
        0,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0])


def test_lines_are_numbered_across_files_and_splits(
    spark, configure, as_if_large, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 64)
    for name, numbers in (("a.txt", range(30)), ("b.txt", range(30, 130))):
        (tmp_path / name).write_text("".join(f"{number}\n" for number in numbers))
    assert collect_sorted_rows(read_numbered_lines(spark, str(tmp_path))) == [
        (number, str(number)) for number in range(130)
    ]


def test_appends_rows_to_catalog_table(spark):
    for _ in range(2):
        StoredTable("catalog", "appended").append(
            spark.range(2).withColumn("unread", lit("x"))
        )
    assert collect_sorted_rows(
        StoredTable("catalog", "appended").scan(spark, ["id"])
    ) == [(0,), (0,), (1,), (1,)]


def test_job_does_not_overwrite_existing_output(spark, awkward_dir, tmp_path):
    JOBS["people_teenagers"](spark, awkward_dir, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "people")).dtypes[1:] == [
        ("name", "string"),
        ("age", "int"),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        JOBS["people_teenagers"](spark, awkward_dir, str(tmp_path))


def test_plate_top10_reads_one_column_and_shuffles_once(spark, awkward_dir):
    plan = get_physical_plan(JOBS["plate_top10"](spark, awkward_dir))
    assert "ReadSchema: struct<hphm:binary>" in plan
    assert "TakeOrderedAndProject" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("browse_events_parse", "from_json"),
        ("access_log_rollup", "regexp_replace"),
        ("ratings_load", "split"),
    ],
)
def test_each_row_is_parsed_once(spark, awkward_dir, name, parser):
    assert (
        len(
            re.findall(
                rf"\b{parser}\(", get_physical_plan(JOBS[name](spark, awkward_dir))
            )
        )
        == 1
    )


def test_topic_filter_is_pushed_down_to_scan(spark, awkward_dir):
    assert "EqualTo(topic,user_trace)" in get_physical_plan(
        JOBS["browse_events_parse"](spark, awkward_dir)
    )
