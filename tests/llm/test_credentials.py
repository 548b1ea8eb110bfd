"""Tests for secret scanning. All passwords, keys, tokens and card numbers are fake."""

import hashlib
import random
import re
import zlib

import pytest

from tallymill.llm import checksums, jobs
from tallymill.llm.credentials import SecretScanner, find_secrets
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, with_conflicting_columns
from tests.support import collect_sorted_rows, write_parquet

CREDENTIAL_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
FRAGMENTS = [
    "token",
    "TOKEN=",
    "Api_Key",
    "apikey:",
    "passwd",
    "secretoken",
    "ſecret",
    "toKen",
    "AKIA",
    "akia",
]
FRAGMENTS += [
    "=",
    " = ",
    '"',
    "':'",
    " ",
    "\n",
    "İ",
    "\U0001f511",
    "ABCDEF",
    "0123456789abcdef",
    "deadbeef",
    "x",
]


def by_full_scans(text: str) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            CREDENTIAL_PATTERNS
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def encode_base_n(value: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[value // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(width))
    )


def make_crc_token(prefix: str) -> str:
    return (
        prefix
        + "MadeUp" * 5
        + encode_base_n(zlib.crc32(b"MadeUp" * 5), checksums.BASE62, 6)
    )


def make_hex_crc_token() -> str:
    body = "glsa_" + "NotReal0" * 4
    return f"{body}_{zlib.crc32(body.encode()).to_bytes(4, 'little').hex()}"


def make_wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(74)
    payload += hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(payload), checksums.BASE58, 111)


def test_anchored_scan_matches_full_scan():
    rng, scanner = random.Random(1), SecretScanner()
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 40))) for _ in range(5000)]
    expected = list(map(by_full_scans, texts))
    assert list(map(scanner.scan, texts)) == expected
    assert {kind for spans in expected for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github", make_crc_token("ghp_")),
        ("npm", make_crc_token("npm_")),
        ("grafana", make_hex_crc_token()),
        ("wallet", make_wallet_key()),
        ("age", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"),
        ("card", "Card no. 4111 1111 1111 1111"),
    ],
)
def test_detects_secret_only_with_valid_checksum(kind, secret):
    assert SecretScanner().scan(f"é {secret}.") == [(kind, 2, 2 + len(secret))]
    assert SecretScanner().scan(f"é {secret[:-12]}7{secret[-11:]}.") == []


def test_job_lists_all_spans_and_hashes_only_pattern_based_spans(
    spark, supplied, tmp_path
):
    token = make_crc_token("ghp_")
    rows = [(-2, None), (-1, f"{token} secret='AKIA{'MADEUP' * 2}'"), *supplied]
    write_parquet(tmp_path / "documents.parquet", rows, "doc_id bigint, text string")
    expected = []
    for doc_id, text in rows:
        spans = by_full_scans(text or "")
        pattern_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in CREDENTIAL_PATTERNS
        ]
        all_spans = f"github:0:40,{pattern_spans}" if doc_id == -1 else pattern_spans
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(pattern_spans.encode()).hexdigest(),
                all_spans,
            )
        )
    assert collect_sorted_rows(jobs.secret_spans(spark, str(tmp_path))) == expected


def test_handles_edge_case_rows(spark):
    long_text = EDGE_CASE_ROWS[-1][1]
    actual = find_secrets(
        with_conflicting_columns(
            make_corpus(spark, [*EDGE_CASE_ROWS, (8, f"{long_text} {'f' * 10**6}")])
        )
    ).collect()
    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    start = len(long_text) + 1
    assert [(doc_id, *span) for doc_id, spans in actual for span in spans] == [
        (8, "hex", start, start + 10**6)
    ]
