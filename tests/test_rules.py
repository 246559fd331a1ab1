"""Tests for indexed rule matching against a brute-force reference, and for hot-reloading rules in a stream."""

import random
import re
import time
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from fleetsift.operators.rules import RuleIndex
from fleetsift.schemas import MESSAGE_SCHEMA, RULE_SCHEMA
from fleetsift.sources.topics import CapturedTopic
from fleetsift.streaming.reloading import LiveMatches, Watchlist
from tests.support import (
    create_arrow_table,
    append_parquet_file,
    encode,
    create_dataframe,
    make_message_rows,
    collect_rows,
)

EVENT_SCHEMA = "event_id BIGINT, event_type STRING, action_file_name STRING, action_file_md5 STRING"


def fits(text, pattern):
    if text is None or pattern is None:
        return False
    regex = "".join(
        {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern
    )
    return bool(re.fullmatch(regex, text, re.DOTALL))


def test_rule_index_matches_brute_force_results(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("aaab.\\\n\U0001f4c1%", k=rng.randrange(13)))
        for _ in range(60)
    ]

    def generate_pattern():
        wildcard_rate = rng.choice([0, 0.1, 0.5])
        chars = [
            rng.choice("%_") if rng.random() < wildcard_rate else char
            for char in rng.choice(texts)
        ]
        return None if rng.random() < 0.2 else "".join(chars)

    rules = [
        (
            rule_id,
            rng.choice([None, "3"]),
            generate_pattern(),
            generate_pattern(),
            None,
            None,
        )
        for rule_id in range(300)
    ]
    events = [
        (event_id, rng.choice([None, "1", "3"]), *rng.choices([*texts, None], k=2))
        for event_id in range(400)
    ]
    match_labels = {(True, True): "both", (True, False): "name", (False, True): "md5"}
    expected = Counter(
        (event_id, rule_id, matched_on)
        for event_id, event_type, name, md5 in events
        for rule_id, rule_type, name_pattern, md5_pattern, _, _ in rules
        if rule_type in (None, event_type)
        and (
            matched_on := match_labels.get(
                (fits(name, name_pattern), fits(md5, md5_pattern))
            )
        )
    )
    matches = RuleIndex(create_dataframe(spark, rules, RULE_SCHEMA)).match(
        create_dataframe(spark, events, EVENT_SCHEMA)
    )
    assert collect_rows(matches.select("event_id", "rule_id", "matched_on")) == expected


def test_empty_rule_set_returns_no_matches(spark):
    events = create_dataframe(spark, [(1, "3", "a", "b")], EVENT_SCHEMA)
    assert (
        RuleIndex(create_dataframe(spark, [], RULE_SCHEMA)).match(events).count() == 0
    )


def test_running_stream_reloads_each_new_watchlist_version(spark, tmp_path):
    watchlist = Watchlist(spark, f"{tmp_path}/watchlist")
    job = LiveMatches(spark, f"{tmp_path}/job", watchlist)
    (tmp_path / "inbox").mkdir()
    query = job.start(
        CapturedTopic(spark, f"{tmp_path}/inbox").stream(), "100 milliseconds"
    )

    def send_and_wait(batch_no):
        rows = make_message_rows(
            [encode("3", "a.exe"), encode("1", "b.scr")], 2 * batch_no
        )
        append_parquet_file(
            tmp_path / "inbox", create_arrow_table(rows, MESSAGE_SCHEMA)
        )
        deadline = time.monotonic() + 120
        while len(job.table.commits()) <= batch_no:
            assert not query.awaitTermination(0.1) and time.monotonic() < deadline

    try:
        assert watchlist.publish_condition("event_type = '3'") == 1
        send_and_wait(0)
        assert (
            watchlist.publish_rules(
                create_dataframe(
                    spark, [(7, None, "%.scr", None, None, None)], RULE_SCHEMA
                )
            )
            == 2
        )
        with pytest.raises(AnalysisException):
            watchlist.publish_condition("no_such_column = 1")
        send_and_wait(1)
    finally:
        query.stop()
    assert collect_rows(job.read()) == Counter(
        [(0, 0, 1, None, "condition"), (0, 3, 2, 7, "name")]
    )
