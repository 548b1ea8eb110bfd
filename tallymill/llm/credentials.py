"""Secret detection in three stages: keyword search, an anchored regex at each hit, and validation of the match.

A single Aho-Corasick pass finds the keywords of all rules, so the cost is nearly independent of the number of rules.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallymill.llm import checksums
from tallymill.llm.batches import make_text_udf
from tallymill.llm.documents import document_id, document_text
from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_HEX_DIGITS = 32

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_HEX_DIGITS_AS_ZEROS = bytes.maketrans(b"123456789abcdef", b"0" * 15)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of ASCII secret.

    Every match of ``pattern`` must start with one of the ``keywords`` (case-insensitive) or, if there are none, with
    ``MIN_HEX_DIGITS`` lowercase hex digits. ``is_valid`` receives the last capture group, or the whole match if the
    pattern has no groups.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[str], bool]


def make_min_length_validator(min_length: int) -> Callable[[str], bool]:
    return lambda value: len(value) >= min_length


# Secrets detected by format alone.
PATTERN_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        make_min_length_validator(8),
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", make_min_length_validator(16)),
    SecretRule("hex", (), r"[0-9a-f]+", make_min_length_validator(MIN_HEX_DIGITS)),
)

# Secrets validated by an embedded checksum.
CHECKSUM_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_([A-Za-z0-9]{36})",
        checksums.ends_in_base62_crc,
    ),
    SecretRule(
        "npm", ("npm_",), r"npm_([A-Za-z0-9]{36})", checksums.ends_in_base62_crc
    ),
    SecretRule(
        "grafana",
        ("glsa_",),
        r"glsa_[A-Za-z0-9]{32}_[0-9a-f]{8}",
        checksums.ends_in_hex_crc,
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"[xyz]prv[{checksums.BASE58}]{{107}}",
        checksums.passes_base58check,
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{checksums.BECH32.upper()}]{{58}}",
        checksums.passes_bech32,
    ),
    SecretRule(
        "card",
        ("card", "visa", "amex"),
        r"(?i)(?:card|visa|amex)[^0-9\n]{0,20}([2-6](?:[ -]?[0-9]){14,15})(?![0-9])",
        checksums.passes_luhn,
    ),
)

RULES = PATTERN_RULES + CHECKSUM_RULES


class SecretScanner:
    """Scans text for secrets using a precompiled set of rules."""

    def __init__(self, rules: Sequence[SecretRule] = RULES):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._hex_rules = [
            rule_index for rule_index, rule in enumerate(rules) if not rule.keywords
        ]
        self._automaton = ahocorasick.Automaton()
        for rule_index, rule in enumerate(rules):
            for keyword in map(str.lower, rule.keywords):
                self._automaton.add_word(
                    keyword,
                    [*self._automaton.get(keyword, []), (len(keyword), rule_index)],
                )
        self._automaton.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for each secret, sorted by start offset and then by rule order.

        Each rule's matches are leftmost and non-overlapping. A match that fails validation is dropped, but still
        consumes its span for that rule.
        """
        # Encode as one byte per code point to preserve offsets and restrict case folding to ASCII.
        ascii_bytes = text.encode("ascii", "replace")
        spans = []
        last_match_ends = [0] * len(self._rules)
        for start, rule_index in sorted(
            chain(self._keyword_hits(ascii_bytes), self._hex_hits(ascii_bytes))
        ):
            if start >= last_match_ends[rule_index] and (
                match := self._patterns[rule_index].match(text, start)
            ):
                rule, last_match_ends[rule_index] = self._rules[rule_index], match.end()
                if rule.is_valid(match[match.re.groups]):
                    spans.append((rule.kind, start, match.end()))
        return spans

    def _keyword_hits(self, ascii_bytes: bytes) -> Iterator[tuple[int, int]]:
        if len(self._automaton):
            for end_index, hits in self._automaton.iter(ascii_bytes.lower().decode()):
                yield from (
                    (end_index + 1 - length, rule_index) for length, rule_index in hits
                )

    def _hex_hits(self, ascii_bytes: bytes) -> Iterator[tuple[int, int]]:
        """Yield ``(start, rule_index)`` for long hex runs, mapping hex digits to 0 to allow a literal prefix search."""
        for run in re.finditer(
            b"0" * MIN_HEX_DIGITS + b"0*", ascii_bytes.translate(_HEX_DIGITS_AS_ZEROS)
        ):
            yield from ((run.start(), rule_index) for rule_index in self._hex_rules)


def extract_secret_spans(text: Column, rules: Sequence[SecretRule] = RULES) -> Column:
    """Return the secrets in a non-null text column as an array of ``(kind, start, end)`` structs.

    Offsets are zero-based and measured in code points.
    """
    scanner = SecretScanner(rules)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.scan(value) for value in texts.to_pylist()], _SPANS_TYPE
        )

    return make_text_udf(
        scan_batch, "array<struct<kind string, start bigint, end bigint>>"
    )(text)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets for every row, without a shuffle.

    End offsets are exclusive. Null and empty texts have no spans, and long texts are not truncated. Spans of different
    kinds may overlap; those with the same start follow rule order. Duplicate rows and rows with null ids each produce
    an output row. Empty input returns no rows. Other columns are ignored, regardless of name.
    """
    return docs.select(
        document_id(), extract_secret_spans(document_text(), rules).alias("spans")
    )
