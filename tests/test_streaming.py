"""Test streaming jobs across stops, failures and restarts. All messages are synthetic."""

import os
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from tallymill.catalog import JOBS, get_reference_sql
from tallymill.paths import Location
from tallymill.plans.bounded import create_local_dataframe
from tallymill.plans.lineage import checkpoint, temporary_checkpoints
from tallymill.recommend.interest import InterestModel
from tallymill.recommend.live import LiveInterest
from tallymill.settings import REWRITE_BYTES
from tallymill.sources.tables import SCHEMAS, BatchAppender, StoredTable
from tallymill.streaming import counts, line_source
from tallymill.streaming.faces import CaptureCounts, FaceAlerts
from tallymill.streaming.job import StreamJob
from tallymill.streaming.outputs import BatchFolders, KeyedTable, merge_by_sum
from tallymill.streaming.positions import MessageCopyJob, read_offsets
from tallymill.streaming.recommendations import (
    PointInTimeRecommendations,
    RecommendationLists,
    RecommendationTable,
)
from tallymill.streaming.replay import OFFSET_ORDER, replay_messages
from tallymill.streaming.sources import (
    Subscription,
    file_stream,
    from_kafka_records,
    open_messages,
)
from tallymill.streaming.traffic import DeviceTotals, PassArchive
from tests.support import (
    read_output_lines,
    collect_sorted_rows,
    write_parquet,
    write_tables,
)

EPOCH = datetime(1970, 1, 1)
START = datetime(2024, 3, 1)
MESSAGE_SCHEMA = SCHEMAS["topic_messages"]
TIMESTAMPED_LINE_SCHEMA = "sent_at timestamp_ntz, payload string"
VEHICLE_PASS_PAYLOAD = '{"HPHM":"A1","PUID":"7"}'


class MessageFileSource:
    """A streaming source backed by a directory of message files, read one file per micro-batch."""

    def __init__(self, spark, folder: Path):
        self._spark = spark
        self.folder = folder
        self._files = 0
        self._offset = 100
        folder.mkdir()

    def send(self, *payloads: str | None, second: float = 0, topic: str = "t") -> None:
        sent_at = START + timedelta(seconds=second)
        rows = [
            (topic, 0, self._offset + 2 * i, sent_at, payload)
            for i, payload in enumerate(payloads)
        ]
        self._files, self._offset = self._files + 1, self._offset + 2 * len(rows)
        staging_path = self.folder / ".arriving"
        write_parquet(staging_path, rows, MESSAGE_SCHEMA)
        os.utime(staging_path, (self._files, self._files))
        staging_path.rename(self.folder / f"{self._files}.parquet")

    def stream(self):
        return file_stream(self._spark, self.folder, MESSAGE_SCHEMA, files_per_batch=1)


@pytest.fixture
def inbox(spark, tmp_path) -> MessageFileSource:
    return MessageFileSource(spark, tmp_path / "topic_messages.parquet")


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "job"


@contextmanager
def crash_in_second_batch(after_publishing: bool) -> Iterator[None]:
    original_move_to = Location.move_to

    def failing_move(staging_dir: Location, target: Location) -> None:
        is_second_batch = target.name.endswith("2")
        if after_publishing or not is_second_batch:
            original_move_to(staging_dir, target)
        if is_second_batch:
            raise OSError("the application is lost")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="application is lost"
    ):
        patch.setattr(Location, "move_to", failing_move)
        yield


@pytest.mark.parametrize("after_publishing", [False, True])
def test_device_totals_recover_from_crash_and_load_archive_once(
    spark, inbox, folder, after_publishing
):
    archive_df = create_local_dataframe(
        spark, [(b"A1", "7"), (b"-", "7"), (b"B", None)], "hphm binary, puid string"
    )
    for size in (1, 2, 4):
        inbox.send(*[VEHICLE_PASS_PAYLOAD] * size, "junk")
    with crash_in_second_batch(after_publishing):
        DeviceTotals(spark, folder, archive_df).drain(inbox.stream())
    restarted_job = DeviceTotals(spark, folder, archive_df)
    restarted_job.drain(inbox.stream())
    assert collect_sorted_rows(restarted_job.result()) == [("", 1, 0), ("7", 1, 7)]


@pytest.mark.parametrize("after_publishing", [False, True])
def test_state_recovers_from_crash_and_initial_counts_apply_once(
    spark, inbox, folder, after_publishing
):
    def make_job(hello_count: int) -> counts.RunningWordTotals:
        initial_df = create_local_dataframe(
            spark, [("hello", hello_count), ("x", 3)], counts.TOTAL_SCHEMA
        )
        return counts.RunningWordTotals(spark, folder, initial_df)

    for line in ("hello a", "hello hello", "a hello"):
        inbox.send(line)
    with crash_in_second_batch(after_publishing):
        make_job(10).drain(inbox.stream())
    restarted_job = make_job(500)
    restarted_job.drain(inbox.stream())
    assert collect_sorted_rows(restarted_job.result()) == [
        ("a", 2),
        ("hello", 14),
        ("x", 3),
    ]
    emitted_df = restarted_job.batches.read("updates", counts.TOTAL_SCHEMA).filter(
        "word = 'hello'"
    )
    assert [total for _, total in collect_sorted_rows(emitted_df)] == [10, 11, 13, 14]


def test_consumer_resumes_from_stored_offsets_without_checkpoint(
    spark, inbox, folder, tmp_path
):
    inbox.send("é", None)
    inbox.send()
    inbox.send("abc")
    first_job = MessageCopyJob(spark, folder, "readers")
    first_job.drain(inbox.stream(), max_batches=2)
    assert collect_sorted_rows(first_job.positions.read()) == [
        ("readers", "t", 0, 100, 103, 2, 2)
    ]

    job_without_checkpoint = MessageCopyJob(
        spark, folder, "readers", recovery_folder=tmp_path / "elsewhere"
    )
    job_without_checkpoint.drain(inbox.stream())
    assert collect_sorted_rows(job_without_checkpoint.positions.read()) == [
        ("readers", "t", 0, 100, 105, 3, 5)
    ]
    delivered_df = job_without_checkpoint.batches.read(
        "messages", "log_offset bigint, payload string"
    )
    assert collect_sorted_rows(delivered_df) == [(100, "é"), (102, None), (104, "abc")]


def test_restart_keeps_output_log_and_new_checkpoint_starts_empty(
    spark, inbox, folder, tmp_path
):
    def make_job(checkpoint_name: str) -> counts.IntervalWordCounts:
        return counts.IntervalWordCounts(
            spark, folder, seconds=1, recovery_folder=tmp_path / checkpoint_name
        )

    inbox.send("a a", second=0.5)
    inbox.send("a", second=0.1)
    make_job("first").drain(inbox.stream(), max_batches=1)
    assert collect_sorted_rows(make_job("first").result()) == [(START, "a", 2)]
    assert make_job("second").result().isEmpty()
    make_job("first").drain(inbox.stream())
    assert collect_sorted_rows(make_job("first").result()) == [(START, "a", 3)]


def test_late_face_event_replaces_alert_only_if_event_time_is_earlier(
    spark, inbox, folder
):
    inbox.send('{"name":"Middle","age":30}', '{"name":"Ageless"}', second=5)
    inbox.send('{"name":"Early","age":40}', second=1)
    inbox.send('{"name":"Late","age":50}', second=9)
    forwarded_counts = []
    job = FaceAlerts(
        spark,
        folder,
        forward=lambda faces_df, batch_id: forwarded_counts.append(faces_df.count()),
    )
    job.drain(inbox.stream())
    assert collect_sorted_rows(job.result()) == [(START, "Early", 40)]
    assert collect_sorted_rows(job.faces().select("name", "age")) == [
        ("Ageless", 0),
        ("Early", 40),
        ("Late", 50),
        ("Middle", 30),
    ]
    assert forwarded_counts == [2, 1, 1]


def test_capture_counts_are_written_as_text_and_malformed_messages_quarantined(
    spark, inbox, folder
):
    inbox.send(
        '{"cameraId":"c","captureTime":86400,"captureFaces":[{"vids":["v","v"]}]}',
        '{"cameraId',
        None,
    )
    job = CaptureCounts(spark, folder)
    job.drain(inbox.stream())
    assert read_output_lines(next(folder.glob("group=default/*/*/lines"))) == [
        "didv\tc\t0102:2"
    ]
    assert collect_sorted_rows(job.batches.read("malformed", "log_offset bigint")) == [
        (102,),
        (104,),
    ]


def test_recommendations_are_timestamped_and_stored_per_batch(
    spark, awkward_dir, folder
):
    JOBS["browse_recommend_stream"](spark, awkward_dir, str(folder))
    batch_paths = [str(path) for path in folder.glob("*/batch-*/lists")]
    assert len(batch_paths) == 3
    for record in spark.read.parquet(*batch_paths).collect():
        assert re.fullmatch(r"\d{13}:\d+(\{/c\}\d+)*", record.stamped_list)


def test_ordered_replay_delivers_prefix_of_each_partition(spark, data_dir, folder):
    job = MessageCopyJob(spark, folder)
    job.drain(
        replay_messages(spark, data_dir, job.folder, Subscription(), OFFSET_ORDER),
        max_batches=1,
    )
    messages_df = spark.read.parquet(f"{data_dir}/topic_messages.parquet")
    consumed_df = messages_df.join(
        job.positions.read(), ["topic", "partition_no"]
    ).filter("log_offset < next_offset")
    assert (
        0
        < job.batches.read("messages", MESSAGE_SCHEMA).count()
        == consumed_df.count()
        < messages_df.count()
    )


def test_multi_file_table_is_replayed_without_copying(spark, inbox, folder, tmp_path):
    for _ in range(4):
        inbox.send("x")
    assert collect_sorted_rows(
        JOBS["message_count_per_interval"](spark, str(tmp_path), str(folder))
    ) == [(START, 4)]
    assert not list(folder.glob("queue*"))


def test_large_keyed_table_accumulates_deltas_and_deletes_only_its_own_stale_versions(
    spark, folder, configure
):
    def upsert_batches(first_batch_id: int, sizes: list[int]) -> KeyedTable:
        batches = BatchFolders(
            spark,
            Location(spark, folder),
            Location(spark, folder / "checkpoint"),
            False,
        )
        table = KeyedTable(
            batches, "sums", "id bigint, amount bigint", merge_by_sum("id")
        )
        for batch_id, size in enumerate(sizes, first_batch_id):
            with batches.publishing(batch_id) as staging_dir:
                table.upsert(
                    spark.range(size).selectExpr("id", "1L AS amount"), staging_dir
                )
        return table

    def list_stored_batch_ids() -> list[int]:
        return [
            int(path.parent.name.removeprefix("batch-"))
            for path in sorted(folder.glob("*/batch-*/sums"))
        ]

    configure(REWRITE_BYTES.key, 0)
    table = upsert_batches(0, [1000, 1, 2])
    assert list_stored_batch_ids() == [0, 1, 2]
    assert collect_sorted_rows(table.read())[:3] == [(0, 3), (1, 2), (2, 1)]
    table = upsert_batches(3, [2000, 1, 1])
    assert list_stored_batch_ids() == [0, 1, 2, 4, 5]
    assert collect_sorted_rows(table.read())[:3] == [(0, 6), (1, 3), (2, 2)]


def test_compaction_limits_directories_read_for_result(spark, inbox, folder, configure):
    configure(REWRITE_BYTES.key, 0)
    for batch_id in range(16):
        inbox.send(
            " ".join(str(hash((batch_id, i))) for i in range(300)), second=batch_id
        )
    job = counts.IntervalWordCounts(spark, folder, seconds=1)
    job.drain(inbox.stream())
    assert collect_sorted_rows(job.result()) == collect_sorted_rows(
        job.batches.read("counts", job.schema)
    )
    assert len({Path(file).parent for file in job.result().inputFiles()}) <= 6


@pytest.mark.parametrize("after_publishing", [False, True])
def test_last_emitted_window_count_equals_final_total(
    spark, inbox, folder, after_publishing
):
    for line, second in [("a A b", 3), ("a", 5), ("b c", 60), ("a b", 2)]:
        inbox.send(line, second=second)
    with crash_in_second_batch(after_publishing):
        counts.SlidingWordCounts(spark, folder, 2, 6).drain(inbox.stream())
    job = counts.SlidingWordCounts(spark, folder, 2, 6)
    job.drain(inbox.stream())
    batch_paths = sorted(folder.glob("*/batch-*/counts"))
    emitted_rows = [
        row
        for path in batch_paths
        for row in collect_sorted_rows(spark.read.parquet(str(path)))
    ]
    assert [
        count for start, word, count in emitted_rows if (start, word) == (START, "a")
    ] == [2, 3, 4]
    assert {row[:2]: row[2] for row in emitted_rows} == {
        row[:2]: row[2] for row in collect_sorted_rows(job.result())
    }


def process_batch(job: StreamJob, messages: list[tuple], schema: str) -> Location:
    """Process the messages as the job's next micro-batch and return its output directory."""
    with job.batches.publishing(len(job.batches.published)) as staging_dir:
        job.process(
            job.prepare(create_local_dataframe(job.spark, messages, schema)),
            staging_dir,
        )
    return job.batches.published[-1]


def window_counts(
    lines: list[tuple], slide_seconds: int, window_seconds: int
) -> Counter:
    word_counts = Counter()
    slide = timedelta(seconds=slide_seconds)
    for sent_at, line in lines:
        for slide_offset in range(
            window_seconds // slide_seconds if line is not None else 0
        ):
            window_start = (
                sent_at and EPOCH + ((sent_at - EPOCH) // slide - slide_offset) * slide
            )
            word_counts.update((window_start, word) for word in line.lower().split(" "))
    return word_counts


@pytest.mark.parametrize(
    ("seconds", "window_seconds", "is_large"),
    [(2, 6, False), (2, 6, True), (3, 3, False)],
)
def test_window_counts_handle_span_boundaries_and_edge_case_lines(
    spark, request, folder, seconds, window_seconds, is_large
):
    def assert_counts(df, expected: dict) -> None:
        assert Counter(collect_sorted_rows(df)) == Counter(
            (*key, count) for key, count in expected.items()
        )

    if is_large:
        request.getfixturevalue("as_if_large")
        request.getfixturevalue("configure")(REWRITE_BYTES.key, 0)
    span_seconds = counts.WINDOWS_PER_SPAN * window_seconds
    boundary_timestamps = [
        EPOCH + timedelta(seconds=boundary + step / 2)
        for boundary in (-span_seconds, 0, span_seconds)
        for step in range(-14, 15)
    ]
    batches = [
        [(timestamp, "a  A b") for timestamp in boundary_timestamps]
        + [(None, "a"), (EPOCH, None), (EPOCH, "")],
        [],
        [(timestamp, "a c") for timestamp in boundary_timestamps[::17]] * 2,
        [(EPOCH + timedelta(seconds=span_seconds), "b")],
    ]
    job = counts.SlidingWordCounts(spark, folder, seconds, window_seconds)
    running_totals = Counter()
    for lines in batches:
        emitted_df = job.batches.read_folders(
            [process_batch(job, lines, TIMESTAMPED_LINE_SCHEMA) / "counts"], job.schema
        )
        running_totals.update(
            batch_counts := window_counts(lines, seconds, window_seconds)
        )
        assert_counts(emitted_df, {key: running_totals[key] for key in batch_counts})
    assert_counts(job.result(), running_totals)


@pytest.mark.parametrize("is_large", [False, True])
def test_words_are_shuffled_per_slide_and_not_per_window(
    spark, request, folder, shuffles, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    job = counts.SlidingWordCounts(spark, folder, 2, 6)
    line = " ".join(map(str, range(100)))
    for second in (10, 30):
        process_batch(
            job, [(START + timedelta(seconds=second), line)], TIMESTAMPED_LINE_SCHEMA
        )
    assert checkpoint(job.result()).count() == 600
    assert max(shuffle.rows for shuffle in shuffles) == 200


def test_sliding_counts_resume_from_stored_per_window_totals(spark, folder):
    job = counts.SlidingWordCounts(spark, folder, 2, 6)
    lines = [(START, "a b"), (START + timedelta(seconds=2), "a")]
    stored_totals = [
        (*key, count) for key, count in window_counts(lines[:1], 2, 6).items()
    ]
    with job.batches.publishing(0) as staging_dir:
        create_local_dataframe(spark, stored_totals, job.schema).write.parquet(
            str(staging_dir / "totals")
        )
    process_batch(job, lines[1:], TIMESTAMPED_LINE_SCHEMA)
    assert [
        row[1:] for row in collect_sorted_rows(job.batches.read("counts", job.schema))
    ] == [("a", 2), ("a", 2), ("a", 1)]
    assert collect_sorted_rows(job.result()) == sorted(
        (*key, count) for key, count in window_counts(lines, 2, 6).items()
    )


def test_consumer_groups_sharing_offset_table_consume_independently(
    spark, inbox, folder, tmp_path
):
    inbox.send("a", "bc")
    inbox.send("def")
    MessageCopyJob(spark, folder, "la/te").seek({("t", 0): 101, ("gone", 3): 9})
    for group in ("all", "la/te", "all"):
        job = MessageCopyJob(
            spark, folder, group, recovery_folder=tmp_path / "recovery"
        )
        job.drain(job.subscription("t").select(inbox.stream()))
    assert collect_sorted_rows(read_offsets(spark, folder)) == [
        ("all", "t", 0, 100, 105, 3, 6),
        ("la/te", "gone", 3, None, 9, 0, 0),
        ("la/te", "t", 0, 102, 105, 2, 5),
    ]
    with pytest.raises(ValueError, match="has begun"):
        job.seek({})


@pytest.mark.parametrize("after_publishing", [False, True])
def test_face_events_are_forwarded_exactly_once_after_crash(
    spark, inbox, folder, tmp_path, after_publishing
):
    table = StoredTable(str(tmp_path), "forwarded")
    for name in "ABC":
        inbox.send(f'{{"name":"{name}"}}', "{}")
    with crash_in_second_batch(after_publishing):
        FaceAlerts(spark, folder, forward=BatchAppender(table)).drain(inbox.stream())
    FaceAlerts(spark, folder, forward=BatchAppender(table)).drain(inbox.stream())
    assert collect_sorted_rows(table.scan(spark, ["name"])) == [(None,)] * 3 + [
        ("A",),
        ("B",),
        ("C",),
    ]


def test_archive_keeps_earliest_record_after_crash_and_feeds_plate_jobs(
    spark, inbox, folder
):
    inbox.send('{"CLXXBH":"1","HPHM":"resent","PUID":"7"}', "junk", second=5)
    inbox.send('{"CLXXBH":1,"HPHM":"first"}', '{"CLXXBH":"","HPHM":"A"}', second=1)
    inbox.send('{"CLXXBH":"2","HPHM":"first","PUID":8}', None, second=9)
    with crash_in_second_batch(after_publishing=True):
        PassArchive(spark, folder).drain(inbox.stream())
    job = PassArchive(spark, folder)
    job.drain(inbox.stream())
    timestamps = [START + timedelta(seconds=second) for second in (1, 9)]
    assert collect_sorted_rows(job.result()) == [
        ("1", "first", None, timestamps[0], 2),
        ("2", "first", "8", timestamps[1], 1),
    ]
    assert collect_sorted_rows(job.batches.read("quarantine", "log_offset bigint")) == [
        (102,),
        (106,),
        (110,),
    ]
    assert collect_sorted_rows(JOBS["plate_top10"](spark, str(job.snapshot()))) == [
        (1, "first", 2)
    ]


@pytest.mark.parametrize(
    ("kind", "separator"),
    [(RecommendationLists, "{/c}"), (PointInTimeRecommendations, ",")],
)
def test_recommendations_reflect_table_updates_without_leaking_checkpoints(
    spark, inbox, tmp_path, kind, separator
):
    model = LiveInterest(
        *(
            StoredTable(str(tmp_path), name)
            for name in ("goods_similarity", "user_traces")
        )
    )
    updates = [
        (model.dictionary, [("1", "2:1,3:1,4:1"), ("2", "8:1"), ("3", "9:1")]),
        (model.histories, [(1, 5, "9:order", "2024-01-01 00:00:00")]),
        (model.dictionary, [("4", "7:1")]),
    ]
    model.histories.append(create_local_dataframe(spark, [], SCHEMAS["user_traces"]))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    job = kind(spark, tmp_path / "job", model)
    query = job.start(inbox.stream())
    for table, rows in updates:
        table.append(create_local_dataframe(spark, rows, SCHEMAS[table.name]))
        inbox.send('{"Data":"0=5:1"}')
        query.processAllAvailable()
    query.stop()
    assert [row[-1].split(separator) for row in collect_sorted_rows(job.result())] == [
        ["2", "3"],
        ["3", "2"],
        ["3", "2", "4"],
    ]
    assert set(checkpoint_dir.glob("*/rdd-*")) <= existing_checkpoints


def make_click_message(second: int, *clicks: str) -> tuple:
    payload = " ".join(f'{{"Data":"0={click}"}}' for click in clicks)
    return "t", 0, second, START + timedelta(seconds=second), payload or None


def test_serving_table_ranks_one_click_per_account(spark, folder, configure, shuffles):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    similarity_df = create_local_dataframe(
        spark,
        [(str(goods_id), "0:1,1:1") for goods_id in range(20)],
        SCHEMAS["goods_similarity"],
    )
    model = InterestModel.of_newest(
        similarity_df, create_local_dataframe(spark, [], SCHEMAS["user_traces"])
    )
    job = RecommendationTable(spark, folder, model)
    process_batch(
        job,
        [
            make_click_message(goods_id, f"5:{goods_id}", f"6:{19 - goods_id}")
            for goods_id in range(20)
        ],
        MESSAGE_SCHEMA,
    )
    assert collect_sorted_rows(job.result()) == [(5, "19", "0,1"), (6, "0", "0,1")]
    assert max(shuffle.rows for shuffle in shuffles if "ranked" in shuffle.columns) == 2


@pytest.mark.parametrize("route", ["small", "large", "live"])
def test_late_clicks_and_clicks_without_candidates_do_not_overwrite_recommendations(
    spark, request, folder, tmp_path, route
):
    if route == "large":
        request.getfixturevalue("as_if_large")
    # Items 3, 4 and 5 have no candidates with a positive score denominator, and item 2 has two rows.
    similarity_rows = [
        ("1", "2:1,3:1,4:1"),
        ("2", "1:1"),
        ("2", "9:1"),
        ("3", "4:1,5:1,9:1"),
        ("4", "9:1,9:-1"),
        ("5", "junk"),
    ]
    tables = {
        "goods_similarity": [*similarity_rows, ("6", "1:-1"), (None, "1:1")],
        "user_traces": [(1, 10, "4:order", None)],
    }
    live_model = LiveInterest(
        *(StoredTable(write_tables(tmp_path, tables), name) for name in tables)
    )
    input_dfs = (
        create_local_dataframe(spark, rows, SCHEMAS[name])
        for name, rows in tables.items()
    )
    job = RecommendationTable(
        spark,
        folder,
        live_model if route == "live" else InterestModel.of_newest(*input_dfs),
    )
    first_batch = [
        make_click_message(5, "10:2", "10:1", "11:1"),
        make_click_message(6, "10:3", "10:4", "10:5", "10:9", "12:3"),
    ]
    second_batch = [
        make_click_message(1, "10:2", "13:2"),
        make_click_message(7, "11:6", "11:3"),
        make_click_message(8),
    ] * 2
    for messages in (first_batch, second_batch):
        with temporary_checkpoints():
            process_batch(job, messages, MESSAGE_SCHEMA)
    assert collect_sorted_rows(job.result()) == [
        (10, "1", "3,2"),
        (11, "6", "1"),
        (13, "2", "1"),
    ]


@pytest.mark.parametrize("text_files", [1, 3])
def test_log_sorted_by_topic_is_replayed_in_multiple_non_empty_batches(
    spark, inbox, folder, tmp_path, text_files
):
    for topic in ["face"] * 7 + ["text"] * text_files:
        inbox.send(*"abcdefgh", topic=topic)
    assert collect_sorted_rows(
        JOBS["word_count_recoverable"](spark, str(tmp_path), str(folder))
    )[0] == (START, "a", text_files)
    assert [
        spark.read.parquet(str(path)).isEmpty()
        for path in folder.glob("log/*/*/counts")
    ] == [False] * 3
    assert bool(list(folder.glob("queue*"))) == (text_files == 1)


@pytest.mark.parametrize("in_order", [True, False])
def test_ordered_replay_copies_log_only_if_files_are_out_of_order(
    spark, inbox, folder, tmp_path, in_order
):
    for _ in range(4):
        inbox.send("x", "y")
    if not in_order:
        os.utime(inbox.folder / "1.parquet", (9, 9))
    assert collect_sorted_rows(
        JOBS["topic_offset_resume"](spark, str(tmp_path), str(folder))
    ) == [("t", 0, 100, 115, 8, 8)]
    assert bool(list(folder.glob("queue*"))) != in_order


def test_kafka_records_convert_to_messages_with_utc_timestamps(spark):
    kafka_df = spark.sql(
        "SELECT 't' topic, 3 partition, 9L offset, timestamp_seconds(60) timestamp, X'C3A9' value"
    )
    assert collect_sorted_rows(from_kafka_records(kafka_df)) == [
        ("t", 3, 9, datetime(1970, 1, 1, 0, 1), "é")
    ]


def test_rejects_unknown_source_type(spark):
    with pytest.raises(ValueError, match="unknown kind"):
        open_messages(spark, "pigeon", "loft", Subscription(["t"]))


TEXTS = [f"line {i}\r\nand\r{i}\n" if i % 7 else None for i in range(50)]
LINES = [line for text in TEXTS if text for line in re.split("\r\n|\r|\n", text)]


@pytest.fixture
def texts(spark, tmp_path) -> Path:
    folder = tmp_path / "some texts"
    for name, file_texts in (("a", TEXTS[:30]), ("b", []), ("c", TEXTS[30:])):
        write_parquet(
            folder / f"{name}.parquet", zip(file_texts), "text string", row_group_size=8
        )
    (folder / "_SUCCESS").write_text("not data")
    return folder


def test_line_source_reconnects_without_losing_or_duplicating_lines(
    texts, tmp_path, monkeypatch
):
    class FlakyLineReader(line_source.LineReader):
        def _read_texts(self, partition, num_delivered):
            for chunk in super()._read_texts(partition, num_delivered):
                yield chunk
                if len(chunk):
                    raise ConnectionResetError

    monkeypatch.setattr(line_source, "TEXTS_PER_READ", 3)
    monkeypatch.setattr(line_source, "FIRST_PAUSE_SECONDS", 0)
    limits = {"bytesPerTask": "500", "tasksPerBatch": "2"}
    reader = FlakyLineReader(
        {
            "path": str(texts),
            "column": "text",
            "progress": str(tmp_path / "offered"),
            **limits,
        }
    )
    start, lines = reader.initialOffset(), []
    while (end := reader.latestOffset()) != start:
        lines += [
            batch["line"]
            for partition in reader.partitions(start, end)
            for batch in reader.read(partition)
        ]
        start = end
    assert pa.concat_arrays(lines).to_pylist() == LINES


def test_line_source_raises_after_exhausting_retries(monkeypatch):
    def refuse_connection(num_delivered):
        raise ConnectionRefusedError

    monkeypatch.setattr(line_source, "FIRST_PAUSE_SECONDS", 0)
    with pytest.raises(ConnectionRefusedError):
        list(line_source.reconnecting(refuse_connection))


@pytest.mark.parametrize("bytes_per_task", [150, 450])
def test_line_source_resumes_after_restart_and_reads_all_input(
    spark, texts, folder, bytes_per_task
):
    job = counts.LineWordCounts(spark, folder)
    progress_path = job.recovery_folder / "offers"
    lines_df = line_source.stream_lines(
        spark, Location(spark, texts), "text", progress_path, bytes_per_task, 2
    )
    job.drain(lines_df, max_batches=1)
    job.drain(lines_df)
    assert len(job.batches.published) > 3
    assert dict(collect_sorted_rows(job.result())) == Counter(
        word for line in LINES for word in line.split(" ")
    )
