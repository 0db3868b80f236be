"""Normalization of manually entered codes and names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    ifnull,
    length,
    lit,
    nullif,
    overlay,
    sequence,
    substring_index,
    transform,
    upper,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0            " "    　"


def strip_whitespace_sql(text: str) -> str:
    """Return the SQL for ``stripped``, for use in other expressions.

    Trimming by a character set costs more than scanning the column, so a fast path skips it for
    the common case of text that starts and ends with visible ASCII.
    """
    last_byte = f"substr(binary({text}), -1)"
    is_trimmed = f"{text} between '!' and '~' and {last_byte} between binary('!') and binary('~')"
    return f"if({is_trimmed}, {text}, btrim({text}, '{WHITE_SPACE}'))"


def stripped(text: str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return expr(strip_whitespace_sql(text))


def text_key(text: str) -> Column:
    """Normalize text to a trimmed, uppercase comparison key, preserving nulls."""
    return upper(stripped(text))


def key_or_empty(text: str) -> Column:
    """Apply ``text_key`` and replace null with an empty string."""
    return null_to_empty(text_key(text))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return ifnull(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def id_stem(identifier: Column | str) -> Column:
    """Strip the decimal suffix that spreadsheets add to IDs, e.g. '12.0' becomes '12'."""
    return substring_index(identifier, ".", 1)


def single_char_deletions(text: Column | str) -> Column:
    """Return all single-character deletions of a non-empty string, ordered by deleted position."""
    return transform(
        sequence(lit(1), length(text)), lambda pos: overlay(text, lit(""), pos, 1)
    )
