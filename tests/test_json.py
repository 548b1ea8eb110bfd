"""Test strict JSON parsing against hand-written results. Payloads are synthetic, and many are deliberately malformed."""

import pytest
from pyspark.sql.functions import col

from tallymill.functions.json import parse_json_object
from tallymill.plans.bounded import create_local_dataframe
from tallymill.streaming.faces import count_sightings, parse_captures
from tallymill.streaming.traffic import parse_records
from tests.support import collect_sorted_rows

VALID_JSON = '{"a":"x","n":1}'
MALFORMED_SUFFIXES = [
    '],"x":[1',
    '],"envelope_closed":true} junk',
    "]}",
    "]} ",
    '],"body":[{"a":"y"}',
]
MALFORMED_SUFFIXES += [",", ",{}", ",5", ',{"a":"']


def make_payloads(spark, *payloads):
    return create_local_dataframe(spark, enumerate(payloads), "id int, payload string")


def test_payload_cannot_escape_json_envelope(spark):
    payloads = [
        VALID_JSON,
        '{"a":"]}","n":"wrong type"}',
        *(VALID_JSON + suffix for suffix in MALFORMED_SUFFIXES),
        '{"a":[',
        "5",
        "null",
        "",
    ]
    parsed_df = make_payloads(spark, *payloads).select(
        "id", parse_json_object(col("payload"), "a string, n int").alias("found")
    )
    assert collect_sorted_rows(parsed_df.dropna().select("id", "found.*")) == [
        (0, "x", 1),
        (1, "]}", None),
    ]


@pytest.mark.parametrize(
    "other",
    ["5", '"text"', "[1]", '{"vids":"b"}', '{"vids":{"b":1}}', r'"{\"vids\":[\"b\"]}"'],
)
def test_malformed_face_entry_does_not_drop_valid_entries(spark, other):
    message = f'{{"cameraId":"c","captureFaces":[{{"vids":["a"]}},{other},{{"vids":["a",null,7]}}]}}'
    sightings_df = count_sightings(parse_captures(make_payloads(spark, message)))
    assert collect_sorted_rows(sightings_df) == [
        ("7", "c", "0101", 1),
        ("a", "c", "0101", 2),
    ]


def test_record_fields_accept_only_strings_and_integers(spark):
    payloads = [
        '{"CLXXBH":12345678901234567890123,"HPHM":" ","PUID":7}',
        '{"CLXXBH":"","HPHM":1.5,"PUID":["7"]}',
    ]
    payloads += ['{"CLXXBH":"r","HPHM":true,"PUID":null}', '{"CLXXBH":"r"} x', None]
    assert collect_sorted_rows(
        parse_records(make_payloads(spark, *payloads)).drop("payload")
    ) == [
        (0, "12345678901234567890123", " ", "7"),
        (1, None, None, None),
        (2, "r", None, None),
        (3, None, None, None),
        (4, None, None, None),
    ]
