"""Tests for vehicle reports with nondeterministic or approximate results."""

from collections import Counter

import pytest

from tallymill.vehicles import jobs, plates
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import collect_sorted_rows


def test_preview_returns_ten_decoded_records(spark, awkward_dir):
    source_records = Counter(
        (record_id, None if plate is None else plate.decode(errors="replace"), device)
        for record_id, plate, device, _ in EDGE_CASE_TABLES["vehicle_passes"]
    )
    preview_records = Counter(
        collect_sorted_rows(jobs.vehicle_table_preview(spark, awkward_dir))
    )
    assert preview_records.total() == 10
    assert preview_records <= source_records


def test_approx_distinct_plate_count_is_exact_at_low_cardinality(spark, awkward_dir):
    rows = collect_sorted_rows(jobs.device_distinct_plates_approx(spark, awkward_dir))
    assert [
        (device, str(day), passes, vehicles) for device, day, passes, vehicles in rows
    ] == [
        ("7", "2024-02-29", 15, 14),
        ("7", "2024-03-01", 1, 1),
    ]


def test_approx_distinct_plate_count_is_within_three_percent_at_high_cardinality(spark):
    passes = spark.range(300_000).selectExpr(
        "concat('A', id % 100000) AS hphm",
        "'7' AS puid",
        "timestamp_ntz'2024-03-01' AS passed_at",
    )
    (row,) = plates.daily_traffic(passes).collect()
    assert row.passes == 300_000
    assert row.vehicles == pytest.approx(100_000, rel=0.03)
