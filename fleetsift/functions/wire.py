"""The event wire format: a raw Avro record of five strings, with no header.

Each field is a *length prefix* followed by UTF-8 bytes. The prefix is a zigzag varint holding twice the byte
length: seven bits per byte, least significant first, with the continuation bit set on all but the last byte.
An odd prefix encodes a negative length, so it is invalid.

Encoding and decoding use built-in Spark expressions, so they need neither the Avro connector nor a Python
worker. The bit manipulation is written in SQL for readability.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fleetsift.schemas import EVENT_FIELDS

MAX_PREFIX_BYTES = 5

_FIELD_NUMBERS = range(1, len(EVENT_FIELDS) + 1)

# A prefix is handled as a *word*: its bytes, zero-padded to five, read as one big-endian integer. Each pair
# gives the bit offsets of one byte's seven data bits in the decoded varint and in the word.
_SEPTET_SHIFTS = ((0, 32), (7, 24), (14, 16), (21, 8), (28, 0))
_CONTINUATION_BITS_MASK = 0x80_80_80_80_80

# Corrupt prefixes can yield arbitrary positions. This cap is past the end of any value but avoids INT overflow.
_MAX_POSITION = 2**31 - 1 - 2 * MAX_PREFIX_BYTES


def _length_prefix(field: str) -> str:
    zigzag = f"shiftleft(bigint(coalesce(octet_length({field}), 0)), 1)"
    width = f"int((length(bin({zigzag})) + 6) div 7)"
    septets = " | ".join(
        f"shiftleft(shiftright({zigzag}, {bit}) & 127L, {shift})"
        for bit, shift in _SEPTET_SHIFTS
    )
    continuation_bits = f"(shiftleft({_CONTINUATION_BITS_MASK}L, 48 - 8 * {width}) & {_CONTINUATION_BITS_MASK}L)"
    multi_byte_prefix = (
        f"substring(unhex(hex({septets} | {continuation_bits})), 1, {width})"
    )
    return f"if({zigzag} < 128L, binary(char({zigzag})), {multi_byte_prefix})"


def encode_event() -> Column:
    """Encode the five event columns, resolved by name, as a message value. A null field fails the job."""
    parts = ", ".join(
        f"{_length_prefix(field)}, binary({field})" for field in EVENT_FIELDS
    )
    return expr(
        f"coalesce(concat({parts}), raise_error('An event with a null field has no encoding'))"
    )


def layout_steps(value: str) -> list[list[str]]:
    """Return groups of SQL expressions that parse the length prefixes in `value` when applied in order.

    For field n they produce `_width<n>` (the prefix size in bytes), `_prefix<n>` (its varint value) and `_end<n>`
    (the field's exclusive end position).
    """
    return [
        [f"coalesce({value}, X'') AS _bytes", "1 AS _end0"],
        *map(_read_prefix, _FIELD_NUMBERS),
    ]


def _read_prefix(n: int) -> list[str]:
    start = f"_end{n - 1}"
    lead_byte = f"_lead{n}"
    word = f"_word{n}"
    width = f"_width{n}"
    # Most prefixes are a single byte and skip this hex conversion.
    padded_word = (
        f"bigint(conv(rpad(hex(substring(_bytes, {start}, 5)), 10, '0'), 16, 10))"
    )
    width_cases = " ".join(
        f"WHEN {word} & {128 << shift}L = 0L THEN {bit // 7 + 1}"
        for bit, shift in _SEPTET_SHIFTS
    )
    septets = " | ".join(
        f"shiftleft(shiftright({word}, {shift}) & 127L, {bit})"
        for bit, shift in _SEPTET_SHIFTS
    )
    # Inlined twice below so that Spark's codegen emits it as a separate method.
    prefix = f"({septets}) & ~shiftleft(-1L, 7 * {width})"
    return [
        f"ascii(string(substring(_bytes, {start}, 1))) AS {lead_byte}",
        f"if({lead_byte} < 128, shiftleft(bigint({lead_byte}), 32), coalesce({padded_word}, 0L)) AS {word}",
        f"CASE {width_cases} ELSE {MAX_PREFIX_BYTES + 1} END AS {width}",
        f"{prefix} AS _prefix{n}",
        f"int(least({start} + {width} + shiftright({prefix}, 1), {_MAX_POSITION}L)) AS _end{n}",
    ]


def layout_columns() -> list[str]:
    """Return the column names produced by `layout_summary`."""
    return [
        "_fault",
        *(f"{bound}{n}" for n in _FIELD_NUMBERS for bound in ("_from", "_to")),
    ]


def layout_summary() -> str:
    """Return SQL that reduces the `layout_steps` columns to `_fault` and each field's `_from<n>` and `_to<n>`.

    `_fault` is null for a decodable value. Otherwise it is the number of the first unreadable field:
    negative if its prefix is too long or odd, positive if the value is truncated.

    A single-row generator stops the optimizer from inlining the column aliases. Each position depends on the
    previous one, so a filter or join key rewritten in terms of the raw bytes would grow exponentially.
    """
    error_cases = " ".join(
        f"WHEN _width{n} > {MAX_PREFIX_BYTES} THEN {-n} "
        f"WHEN _prefix{n} & 1L = 1L THEN if(_end{n - 1} + _width{n} > length(_bytes) + 1, {n}, {-n}) "
        f"WHEN _end{n} > length(_bytes) + 1 THEN {n}"
        for n in _FIELD_NUMBERS
    )
    bounds = ", ".join(f"_end{n - 1} + _width{n}, _end{n}" for n in _FIELD_NUMBERS)
    return (
        f"stack(1, CASE {error_cases} END, {bounds}) AS ({', '.join(layout_columns())})"
    )


def decode_fields(value: str) -> dict[str, Column]:
    """Decode a valid value's five fields using the `layout_summary` columns. Invalid UTF-8 becomes U+FFFD."""
    return {
        field: expr(
            f"make_valid_utf8(string(substring({value}, _from{n}, _to{n} - _from{n})))"
        )
        for n, field in zip(_FIELD_NUMBERS, EVENT_FIELDS)
    }
