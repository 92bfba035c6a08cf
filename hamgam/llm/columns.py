"""Column functions for text processing."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    sha2,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def whole_text(column: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def text_key(column: Column | str = "text") -> Column:
    """Return a 64-bit hash that distinguishes different texts with the same doc_id."""
    return xxhash64(coalesce(column, lit("")))


def word_count(column: Column | str = "text") -> Column:
    return coalesce(regexp_count(column, lit(WORD_PATTERN)), lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower`, which gives the same result much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def digest(text: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, enough to make collisions negligible across trillions of texts."""
    return unhex(substring(sha2(text, 256), 1, 32))
