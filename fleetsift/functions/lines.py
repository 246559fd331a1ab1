"""Parsing for the comma-separated line format of scan and inventory files.

The format is not CSV: every comma is a delimiter, trailing empty tokens are ignored, and nothing is trimmed
or unquoted. A line is a *record* if it has five or more tokens and doesn't start with the header prefix.
Token 1 is its *key*; tokens 2 to 5, joined by commas, are its *payload*.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    substring,
    substring_index,
    when,
)

HEADER_PREFIX = "key"
RECORD_TOKENS = 5

# Tombstone payload that marks a key as deleted in an inventory patch.
DELETION_PAYLOAD = "-,-,-,-"

# One quoted or unquoted CSV field. Possessive quantifiers keep matching linear and avoid stack overflow on long lines.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'
_CSV_RECORD = rf"\A(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD})){{{RECORD_TOKENS - 1},}}+\z"


def has_header_prefix(line: Column) -> Column:
    """Check for the header prefix. Also matches data such as `keyboard,...`, which the format can't distinguish."""
    return line.startswith(HEADER_PREFIX)


def has_tokens(line: Column, min_tokens: int) -> Column:
    """Check that the line has at least `min_tokens` tokens without splitting it. Requires `min_tokens` >= 2."""
    trimmed = rtrim(line, lit(","))
    return octet_length(substring_index(line, ",", min_tokens - 1)) < octet_length(
        when(line.endswith(","), trimmed).otherwise(line)
    )


def is_record(line: Column) -> Column:
    return ~has_header_prefix(line) & has_tokens(line, RECORD_TOKENS)


def first_token(line: Column) -> Column:
    return substring_index(line, ",", 1)


def split_key_payload(line: Column) -> tuple[Column, Column]:
    """Return a record's key and payload, replacing invalid UTF-8 with U+FFFD. Key filters avoid the split."""
    tokens = split(line, ",", RECORD_TOKENS + 1)
    payload = concat_ws(",", *(get(tokens, index) for index in range(1, RECORD_TOKENS)))
    return make_valid_utf8(first_token(line)), payload


def record_text(line: Column) -> Column:
    """Truncate a record to its key and payload, dropping any extra tokens."""
    return substring_index(line, ",", RECORD_TOKENS)


def payload_field(payload: Column, position: int) -> Column:
    """Return the payload field at `position` (1 to 4)."""
    return get(split(payload, ","), position - 1)


def rejection_reason(line: Column) -> Column:
    """Return the reason a line is rejected, or null for a valid record."""
    return (
        when(first_token(line) == HEADER_PREFIX, "header")
        .when(has_header_prefix(line), "key_prefix")
        .when(line == "", "blank")
        .when(~has_tokens(line, RECORD_TOKENS), "short")
    )


def parse_size(text: Column) -> Column:
    """Parse 1 to 12 ASCII digits as a BIGINT; return null for any other input."""
    return when(text.rlike(r"\A[0-9]{1,12}\z"), text.try_cast("bigint"))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null for invalid quoting or fewer than five fields."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD}),"), 1)
    return when(line.rlike(_CSV_RECORD), fields)


def csv_unquote(field: Column) -> Column:
    inner = substring(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
