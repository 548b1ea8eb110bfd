"""Tests for the CLI commands, using small synthetic input files."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest

from tallymill.catalog import JOBS, get_reference_sql
from tallymill.cli.main import main
from tallymill.sources.tables import SCHEMAS
from tests.support import read_output_lines, collect_sorted_rows, write_parquet


@pytest.fixture
def command(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its output rows."""

    def run(*arguments):
        table = f"result_{len(list(tmp_path.iterdir()))}"
        main([*map(str, arguments), "--save", str(tmp_path), table])
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / f"{table}.parquet"))
        )

    return run


@pytest.fixture
def text_file(tmp_path):
    def write(*lines: str) -> str:
        path = tmp_path / f"input_{len(list(tmp_path.iterdir()))}.txt"
        path.write_text("".join(line + "\n" for line in lines))
        return str(path)

    return write


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "top-plates",
        "sorted-plates",
        "readable-plates a b",
        "preview",
        "word-count",
        "word-list",
        "pagerank a",
    ],
)
def test_missing_argument_prints_usage(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2
    assert capsys.readouterr().err.startswith("usage: tallymill")


def test_job_list_is_up_to_date(capsys):
    main(["jobs"])
    output = capsys.readouterr().out
    assert output.count("\n- `") == len(JOBS)
    assert output == (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")


def test_runs_job_by_name(awkward_dir, capsys):
    main(["run", "plate_top10", awkward_dir])
    assert "未识别" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no job"):
        main(["run", "plate_top11", awkward_dir])


def test_plate_commands_read_string_columns_from_files_and_catalog(command, tmp_path):
    archive_path = tmp_path / "passes.parquet"
    passes = [("1", "A", "7"), ("2", "A", None), ("3", "-", "7")]
    write_parquet(archive_path, passes, "clxxbh string, hphm string, puid string")
    assert command("top-plates", archive_path, "--count", 1) == [(1, "A", 2)]
    assert command("sorted-plates", archive_path) == [(1, "A", 2), (2, "-", 1)]
    assert command("readable-plates", tmp_path, "passes", "hphm", "puid") == [("A", 2)]
    assert len(command("preview", "archive_of_passes", "--register", archive_path)) == 3
    assert command("readable-plates", "catalog", "archive_of_passes", "hphm") == [
        ("A", 2)
    ]


def test_text_commands(command, text_file, tmp_path):
    text_path = text_file("b a  b 12 ", "c")
    assert command("word-count", text_path) == [
        ("", 1),
        ("12", 1),
        ("a", 1),
        ("b", 2),
        ("c", 1),
    ]
    main(["word-list", text_path, str(tmp_path / "list")])
    assert read_output_lines(tmp_path / "list") == ["c: 1", "b: 2", "a: 1"]
    assert command("log-rollup", text_path) == [(None, None, None, 2, 0)]
    assert [(word, len(vector)) for word, vector in command("word-vectors", text_path)][
        -1
    ] == ("c", 3)


def test_graph_commands(command, text_file):
    edges_path = text_file("a b", "a c", "b c")
    assert dict(command("pagerank", edges_path, 1)) == pytest.approx(
        {"b": 0.575, "c": 1.425}
    )
    assert command("closure", text_file("a b", "b c")) == [
        ("a", "b", 1),
        ("a", "c", 2),
        ("b", "c", 1),
    ]


def test_frequent_itemsets_and_association_rules(command, text_file, tmp_path):
    assert command("itemsets", text_file("a b", "a", ""), "--min-support", 0.5) == [
        ("a", 1, 2)
    ]
    itemset_counts = [(["a"], 15), (["b"], 35), (["b", "a"], 12), (["c", "d"], 9)]
    write_parquet(
        tmp_path / "sets.parquet",
        itemset_counts,
        "products array<string>, baskets bigint",
    )
    assert command("rules", tmp_path, "sets") == [("a", "b", 12, 0.8)]


def test_rating_split_and_factorise_commands(spark, text_file, tmp_path):
    ratings_path = text_file("2,9,1", "1::8::2", "2\t7\t3", "1,6,4", "3,5,5", "3,4,5")
    main(
        [
            "holdout",
            ratings_path,
            str(tmp_path / "held"),
            "--first",
            "2",
            "--last",
            "2",
            "--max-test",
            "2",
        ]
    )
    main(["folds", ratings_path, str(tmp_path / "folds"), "--count", "2"])
    main(["factorise", ratings_path, "2", "1", str(tmp_path / "model")])

    def read_item_ids(partition_dir: str) -> list[int]:
        return [
            row.item_id
            for row in spark.read.parquet(str(tmp_path / partition_dir)).collect()
        ]

    assert read_item_ids("held/split=2-2/part=test") == [6, 7]
    assert read_item_ids("held/split=2-2/part=base") == [8, 9, 4, 5]
    assert (
        read_item_ids("folds/split=1/part=test")
        == read_item_ids("folds/split=2/part=base")
        == [8, 7, 9]
    )
    assert len(read_output_lines(tmp_path / "model" / "user_factors")) == 3


def test_gradient_descent(command, text_file):
    assert command("gradient-descent", text_file("1 2"), 0, "--initial", 0.5) == [
        (0, 0.5)
    ]
    assert command(
        "gradient-descent", text_file("1 2", "-1 -4"), 1, "--initial", 0
    ) == [(0, 3.0)]
    assert command("decaying-descent", text_file("1,2 0", "0,-4 2"), 2.0, 1) == [
        (0, 3.0),
        (1, -1.0),
    ]


def test_kmeans_finds_no_more_centres_than_distinct_points(command, text_file):
    assignments = command("kmeans", text_file("0 0 0", "0 0 0", "9 9 9"), 4, 5)
    assert [centre for _, _, centre, _ in assignments] == [
        [0, 0, 0],
        [0, 0, 0],
        [9, 9, 9],
    ]


def test_one_vs_rest_with_separate_test_file(spark, command, text_file, tmp_path):
    train_path = text_file(*["0 1:1", "1 2:1", "2 3:1"] * 3)
    test_path = text_file("0 1:2", "1 2:2", "2 2:2", "2 3:2")
    options = [
        "--test-path",
        test_path,
        "--features",
        3,
        "--penalty",
        0.01,
        "--confusion-to",
        tmp_path / "confusion",
    ]
    metrics = command("one-vs-rest", train_path, *options)
    assert [
        count for *_, count in collect_sorted_rows(spark.read.parquet(str(options[-1])))
    ] == [1, 0, 0, 0, 1, 0, 0, 1, 1]
    assert {name: recall for name, _, _, recall, _, _ in metrics} == {
        "0": 1,
        "1": 1,
        "2": 0.5,
        "weighted": 0.75,
    }


def test_each_consumer_group_reads_stream_once(spark, tmp_path):
    messages = [
        (topic, 0, 0, datetime(2024, 3, 1), '{"HPHM":"A","PUID":"7"}')
        for topic in ("north", "south", "other")
    ]
    write_parquet(tmp_path / "log" / "1.parquet", messages, SCHEMAS["topic_messages"])
    for group in ("a", "a", "b"):
        main(
            [
                "stream",
                "traffic",
                "files",
                str(tmp_path / "log"),
                str(tmp_path),
                "north",
                "south",
                "--group",
                group,
            ]
        )
    for group in "ab":
        (totals_dir,) = (tmp_path / group).glob("*/*/totals")
        assert collect_sorted_rows(spark.read.parquet(str(totals_dir))) == [("7", 0, 2)]
