"""String helpers with exact, locale-independent behaviour."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    length,
    like,
    lit,
    lower,
    octet_length,
    replace,
    translate,
    when,
)


def is_ascii(text: Column) -> Column:
    return octet_length(text) == length(text)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii(text), lower(text)).otherwise(translated)


def all_non_empty(*col_names: str) -> Column:
    """Check that none of the given string columns is null or empty."""
    condition = lit(True)
    for col_name in col_names:
        condition &= col(col_name) != ""
    return condition


def matches_pattern(text: Column, pattern: Column) -> Column:
    """Match the entire string: `%` matches zero or more characters, `_` exactly one, and all else is literal.

    Unlike in SQL LIKE, backslashes are literal too, because they are common in file paths.
    """
    return like(text, replace(pattern, lit("\\"), lit("\\\\")))
