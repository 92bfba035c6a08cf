"""Parsing and normalization of user-entered text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
)

WHITESPACE_CHARS = " \t\r\n"
WHITESPACE_PATTERN = r"[ \t\r\n]*"
SPACES = " \N{ZERO WIDTH NON-JOINER}"
ARABIC_YEH_AND_KAF = "\N{ARABIC LETTER YEH}\N{ARABIC LETTER KAF}"
PERSIAN_YEH_AND_KAF = "\N{ARABIC LETTER FARSI YEH}\N{ARABIC LETTER KEHEH}"


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def is_non_empty(text: Column | str) -> Column:
    """Return whether the string is neither null nor empty. The result is never null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def null_if_zero(number: Column | str) -> Column:
    """Replace 0 with null."""
    number = as_column(number)
    return when(number != 0, number)


def to_integer(text: Column | str) -> Column:
    """Parse ASCII digits as a bigint, allowing a sign and surrounding whitespace. Return null for other input."""
    return regexp_extract(
        text, rf"\A{WHITESPACE_PATTERN}([+-]?[0-9]+){WHITESPACE_PATTERN}\z", 1
    ).try_cast("bigint")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def comparable_name(text: Column | str) -> Column:
    """Normalize a name for matching: drop spaces and ZWNJs, map Arabic yeh and kaf to Persian, and lowercase ASCII."""
    # `translate` drops characters that have no counterpart in the replacement string.
    return translate(
        text,
        string.ascii_uppercase + ARABIC_YEH_AND_KAF + SPACES,
        string.ascii_lowercase + PERSIAN_YEH_AND_KAF,
    )


def format_message(template: str, *values: Column | str) -> Column:
    """Fill each `{}` placeholder with a column value. Nulls render as `None` instead of making the message null."""
    prefix, *suffixes = template.split("{}")
    parts = [lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [coalesce(as_column(value).cast("string"), lit("None")), lit(suffix)]
    return concat(*parts)
