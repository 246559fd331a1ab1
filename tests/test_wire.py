"""Tests for the event wire format. The corrupted values are synthetic test data."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetsift.functions.indicators import DEFAULT_STATEMENT, Indicator
from fleetsift.operators import events
from fleetsift.queries.dataset import Dataset
from fleetsift.schemas import EVENT_FIELDS, EVENT_SCHEMA, MESSAGE_SCHEMA
from tests.support import (
    encode,
    create_dataframe,
    make_message_rows,
    get_query_plan,
    collect_rows,
    collect_values,
)

VECTORS = {
    ("3", "bad.exe", "99999999", "BadKey", "fakeKeyValue"): (
        "02330E6261642E6578651039393939393939390C4261644B65791866616B654B657956616C7565"
    ),
    ("", "", "", "", ""): "0000000000",
    ("", "\u00e9.exe", "", "", ""): "000CC3A92E657865000000",
    ("a" * 63, "", "", "", ""): "7E" + "61" * 63 + "00000000",
    ("a" * 64, "", "", "", ""): "8001" + "61" * 64 + "00000000",
    ("", "a" * 8191, "", "", "a" * 8192): "00FE7F"
    + "61" * 8191
    + "0000808001"
    + "61" * 8192,
    ("", "", "a" * 2**20, "", ""): "000080808001" + "61" * 2**20 + "0000",
}


def create_messages_df(spark, values):
    return create_dataframe(spark, make_message_rows(values), MESSAGE_SCHEMA)


def reference_decode(value):
    """Return the five decoded fields, or the error reason and number of the first malformed field."""
    if not value:
        return "null" if value is None else "empty", None
    fields, position = [], 0
    for field_no in range(1, 6):
        zigzag_length = 0
        for shift in range(0, 35, 7):
            if position == len(value):
                return "truncated", field_no
            zigzag_length += (value[position] % 128) << shift
            position += 1
            if value[position - 1] < 128:
                break
        if value[position - 1] >= 128 or zigzag_length % 2:
            return "bad_length", field_no
        if position + zigzag_length // 2 > len(value):
            return "truncated", field_no
        fields.append(
            value[position : position + zigzag_length // 2].decode(errors="replace")
        )
        position += zigzag_length // 2
    return tuple(fields)


def test_known_events_encode_to_known_bytes(spark):
    encoded_df = events.encode_events(
        create_dataframe(spark, VECTORS, EVENT_SCHEMA).select(*reversed(EVENT_FIELDS))
    )
    assert collect_rows(encoded_df.select("msg_key", F.hex("msg_value"))) == Counter(
        (None, hex_value) for hex_value in VECTORS.values()
    )


def test_known_bytes_decode_to_known_events(spark):
    decoded_df = events.decode_events(
        create_messages_df(spark, map(bytes.fromhex, VECTORS.values())), strict=True
    )
    assert collect_rows(decoded_df.select(*EVENT_FIELDS)) == Counter(list(VECTORS))


def test_decoding_matches_reference_decoder_on_fuzzed_input(spark):
    rng = random.Random(3)
    edge_case_bytes = bytes.fromhex(
        "00 00 00 01 02 02 04 41 7e 7f 80 80 81 82 8f 90 9f a0 bf c0 c2 e0 ed ef f0 f4 f5 fe ff"
    )

    def random_bytes(size):
        return bytes(rng.choices(edge_case_bytes, k=size))

    values = [
        None,
        b"\xfe\xff\xff\xff\x7f" * 5,
        b"\x80\x80\x80\x80\x00" * 5,
        b"\x80\x80\x80\x80\x20" + bytes(4),
    ]
    for _ in range(3000):
        payload = encode(
            *(random_bytes(rng.choice([0, 1, 3, 6, 70])) for _ in EVENT_FIELDS)
        )
        split_index = rng.randrange(len(payload))
        values += [
            payload + random_bytes(1),
            payload[:split_index],
            payload[:split_index] + random_bytes(5) + payload[split_index:],
            random_bytes(rng.randrange(12)),
        ]
    messages_df = create_messages_df(spark, values)
    decoded_df = events.decode_events(messages_df).select("msg_offset", *EVENT_FIELDS)
    errors_df = events.undecodable_messages(messages_df).select(
        "msg_offset", "reason", "field_no"
    )
    expected = Counter(
        (offset, *reference_decode(value)) for offset, value in enumerate(values)
    )
    assert collect_rows(decoded_df) + collect_rows(errors_df) == expected


def test_encoding_raises_on_null_field(spark):
    with pytest.raises(Exception, match="null field"):
        events.encode_events(
            create_dataframe(spark, [("3", "a", None, "", "")], EVENT_SCHEMA)
        ).collect()


def test_strict_decoding_raises_even_if_downstream_filter_would_drop_message(spark):
    decoded_df = events.decode_events(
        create_messages_df(spark, [encode("3"), encode("1")[:-1]]), strict=True
    )
    with pytest.raises(Exception, match="partition 0, offset 1"):
        decoded_df.filter("event_type = '3'").collect()


def test_default_filter_requires_exact_string_match(spark):
    matching_rows = [
        ("3", "bad.exe", "99999999"),
        ("3", "bad.exe", "0"),
        ("3", "ok.exe", "99999999"),
        ("3", None, "99999999"),
    ]
    non_matching_rows = [
        ("2", "bad.exe", "99999999"),
        ("03", "bad.exe", "99999999"),
        (None, "bad.exe", "99999999"),
    ]
    non_matching_rows += [
        ("3", name, "999999990")
        for name in ("BAD.EXE", "notbad.exe", "badXexe", "bad.exe\n", None)
    ]
    events_df = create_dataframe(
        spark,
        [(*fields, "", "") for fields in matching_rows + non_matching_rows],
        EVENT_SCHEMA,
    )
    for alerts_df in (
        events.filter_alerts(events_df),
        events.run_statement(events_df, DEFAULT_STATEMENT),
    ):
        assert collect_rows(alerts_df.select(*EVENT_FIELDS[:3])) == Counter(
            matching_rows
        )


@pytest.mark.parametrize(
    "pattern, offsets",
    [("%.scr", [0, 1]), ("C:\\_.scr", [1]), ("a\ufffd.scr", [0]), ("", [2])],
)
def test_raw_byte_prefilter_has_no_false_negatives(spark, pattern, offsets):
    messages_df = create_messages_df(
        spark, [encode("1", b"a\xff.scr"), encode("1", "C:\\a.scr"), encode("1")]
    )
    assert collect_values(
        events.decode_alerts(messages_df, Indicator("1", pattern, "none")), "msg_offset"
    ) == Counter(offsets)


def test_codegen_method_size_stays_below_jit_limit(spark, odd_dir):
    reencoded_df = events.encode_events(
        events.decode_alerts(Dataset(spark, odd_dir).topic().read())
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(reencoded_df, "codegen")
    )
    assert method_sizes and max(map(int, method_sizes)) < 8000
