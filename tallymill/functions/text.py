"""Decoding, splitting and case-folding text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    collate,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    when,
)

# ASCII whitespace: tab, line feed, vertical tab, form feed, carriage return and space.
ASCII_WHITESPACE = "\t\n\x0b\x0c\r "


def decode_utf8(value: Column) -> Column:
    """Decode a string or binary column as UTF-8, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(value.cast("string"))


def unicode_lower(text: Column) -> Column:
    """Lowercase using Unicode rules. Plain ``lower`` uses the JVM locale, which may differ between executors."""
    return lower(collate(text, "UNICODE")).cast("string")


def has_content(text: Column) -> Column:
    """Check whether the text contains anything other than spaces and control characters."""
    # Fast path: the comparison short-circuits the regex for nearly every value.
    return (text >= "!") | text.rlike(r"[^\x00-\x20]")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def lines(text: Column) -> Column:
    """Split the text on CRLF, LF or CR, keeping empty lines."""
    line_feed = lit("\n")
    return split(
        replace(replace(text, lit("\r\n"), line_feed), lit("\r"), line_feed), "\n"
    )


def split_fields(text: Column, separators: str = " ") -> Column:
    """Split the text into fields on each separator character.

    Trailing empty fields are dropped and other empty fields are kept. An empty string yields one empty field.
    """
    if separators == " ":
        # Both rtrim and split have a fast path for a single space.
        trimmed, pattern = rtrim(text), " "
    else:
        trimmed = rtrim(text, lit(separators))
        pattern = f"[{re.escape(separators)}]"
    has_only_separators = (text != "") & (trimmed == "")
    return when(has_only_separators, array().cast("array<string>")).otherwise(
        split(trimmed, pattern)
    )


def split_on_whitespace(text: Column) -> Column:
    """Split the text into non-empty tokens on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def extract_words(text: Column) -> Column:
    """Extract tokens made of ASCII letters, digits and underscores."""
    return regexp_extract_all(text, lit(r"\w+"), 0)


def null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))
