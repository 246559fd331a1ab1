"""Test that sketches and samples stay within their error bounds on inputs too large to represent exactly."""

import bisect
import math
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from fleetsift.learning.hash_screen import HashScreen
from fleetsift.operators.events import encode_events
from fleetsift.operators.key_quality import sample_keys
from fleetsift.operators.sketches import delay_quantiles, key_overlap
from fleetsift.plans.scratch import measure
from fleetsift.queries import audits, monitoring, with_shared_sql
from fleetsift.schemas import EVENT_FIELDS
from fleetsift.sources.topics import CapturedTopic
from fleetsift.streaming.summaries import DailyDistinctCounts, HeavyHitterHashes
from tests.support import connect_duckdb, collect_rows, collect_values


def run_exact_query(data_dir, statement):
    return connect_duckdb(data_dir).sql(with_shared_sql(statement)).fetchall()


def create_keyed_df(spark, start, end):
    return spark.range(start, end).selectExpr(
        "string(id) AS line_key", "'a,b,c,d' AS payload"
    )


def append_daily_messages(spark, path, day, num_rows, md5_expr):
    """Append one day's messages, deriving each file hash from `md5_expr`, a SQL expression over the row `id`."""
    events_df = spark.range(num_rows).withColumns(
        dict.fromkeys(EVENT_FIELDS, lit("")) | {"action_file_md5": expr(md5_expr)}
    )
    messages_df = encode_events(events_df, expr("string(id % 30000)"))
    messages_df.withColumn("msg_time", lit(day).cast("timestamp_ntz")).write.parquet(
        path, mode="append"
    )


def test_key_overlap_is_within_tolerance_at_high_cardinality(spark):
    overlap = key_overlap(
        create_keyed_df(spark, 0, 300_000).union(create_keyed_df(spark, 0, 10)),
        create_keyed_df(spark, 250_000, 350_000),
    ).first()
    assert overlap[:2] == (300_010, 100_000)
    assert overlap[2:] == pytest.approx((300_000, 100_000, 50_000), rel=0.05)


def test_key_overlap_is_exact_at_low_cardinality(spark, odd_dir):
    statement = """
        SELECT sum(main_records), sum(lookup_records), count_if(main_records > 0), count_if(lookup_records > 0),
               count_if(main_records * lookup_records > 0)
        FROM key_counts"""
    assert collect_rows(audits.approx_key_overlap(spark, odd_dir)) == Counter(
        run_exact_query(odd_dir, statement)
    )


def assert_quantiles(daily_row, delays):
    assert daily_row.events == len(delays)
    for quantile, estimate in zip((0.5, 0.95, 0.99), daily_row[2:], strict=True):
        low_rank = bisect.bisect_left(delays, estimate)
        high_rank = bisect.bisect_right(delays, estimate)
        assert (
            low_rank < high_rank
            and low_rank <= (quantile + 0.005) * len(delays)
            and high_rank >= (quantile - 0.005) * len(delays)
        )


def test_delay_quantiles_handle_many_large_delays(spark):
    num_rows, step = 200_000, 100_000_000_003
    events_df = spark.range(num_rows).selectExpr(
        "id AS event_id",
        "TIMESTAMP_NTZ '2025-03-09 02:30:00' AS received_at",
        f"received_at - INTERVAL 1 MICROSECOND * ((id - 5) * {step}) AS event_time",
    )
    assert_quantiles(
        delay_quantiles(events_df).first(),
        range(-5 * step, (num_rows - 5) * step, step),
    )


def test_delay_quantiles_handle_edge_cases(spark, odd_dir):
    statement = """
        SELECT received_at::DATE, list_sort(list(epoch_us(received_at) - epoch_us(event_time)))
        FROM distinct_uploads WHERE event_time IS NOT NULL GROUP BY ALL"""
    delays_by_date = dict(run_exact_query(odd_dir, statement))
    for daily_row in audits.approx_delay_quantiles(spark, odd_dir).collect():
        assert_quantiles(daily_row, delays_by_date.pop(daily_row.received_date))
    assert not delays_by_date


def test_key_sample_size_is_within_tolerance(spark):
    sample_size = sample_keys(
        create_keyed_df(spark, 0, 100_000), create_keyed_df(spark, 0, 0)
    ).count()
    assert abs(sample_size - 10_000) <= 1.5 * math.sqrt(100_000)


def test_key_sample_keeps_all_records_for_sampled_keys_on_both_sides(spark, data_root):
    sample_df = audits.key_sample(spark, str(data_root / "sf0.01"))
    sampled_keys = collect_values(sample_df, "line_key")
    statement = "SELECT side, source_file, line_no, line_key, payload FROM records WHERE side <> 'patch'"
    assert sampled_keys and collect_rows(sample_df) == Counter(
        row
        for row in run_exact_query(data_root / "sf0.01", statement)
        if row[3] in sampled_keys
    )


def test_daily_sketches_merge_across_batches_and_days(spark, tmp_path):
    job = DailyDistinctCounts(spark, f"{tmp_path}/job")
    input_dir = f"{tmp_path}/inbox"
    append_daily_messages(spark, input_dir, "2025-03-04", 100_000, "md5(string(id))")
    job.catch_up(CapturedTopic(spark, input_dir).stream())
    append_daily_messages(
        spark, input_dir, "2025-03-04", 100_000, "md5(string(id + 50000))"
    )
    append_daily_messages(
        spark, input_dir, "2025-03-05", 100_000, "md5(string(id + 100000))"
    )
    rows_by_period = {
        row.period: row
        for row in job.catch_up(CapturedTopic(spark, input_dir).stream()).collect()
    }
    expected = {
        "2025-03-04": (200_000, 150_000),
        "2025-03-05": (100_000, 100_000),
        "all": (300_000, 200_000),
    }
    assert rows_by_period.keys() == expected.keys()
    for period, (event_count, hash_count) in expected.items():
        assert rows_by_period[period].events == event_count
        assert rows_by_period[period][2:] == pytest.approx(
            (hash_count, 30_000), rel=0.05
        )


def test_daily_sketches_are_exact_at_low_cardinality(spark, odd_dir):
    statement = """
        SELECT coalesce(day::VARCHAR, 'all'), count(*), count(DISTINCT nullif(action_file_md5, '')),
               count(DISTINCT msg_key)
        FROM (SELECT *, msg_time::DATE AS day FROM topic_events) WHERE day IS NOT NULL GROUP BY ROLLUP (day)"""
    assert collect_rows(monitoring.approx_distinct_files(spark, odd_dir)) == Counter(
        run_exact_query(odd_dir, statement)
    )


def test_heavy_hitters_are_detected_among_many_rare_hashes(spark, tmp_path):
    job = HeavyHitterHashes(spark, f"{tmp_path}/job")
    input_dir = f"{tmp_path}/inbox"
    append_daily_messages(
        spark,
        input_dir,
        None,
        100_000,
        "CASE WHEN id < 2000 THEN 'early' WHEN id < 2999 THEN 'few' ELSE hex(id) END",
    )
    job.catch_up(CapturedTopic(spark, input_dir).stream())
    append_daily_messages(
        spark, input_dir, None, 100_000, "if(id % 50 = 0, 'scattered', hex(-id))"
    )
    estimated_counts = dict(
        job.catch_up(CapturedTopic(spark, input_dir).stream()).collect()
    )
    assert estimated_counts == pytest.approx(
        {"early": 2000, "scattered": 2000}, abs=200
    )


def test_heavy_hitters_are_exact_at_low_cardinality(spark, odd_dir):
    statement = "SELECT action_file_md5, count(*) FROM topic_events WHERE action_file_md5 <> '' GROUP BY ALL"
    assert collect_rows(monitoring.approx_heavy_files(spark, odd_dir)) == Counter(
        run_exact_query(odd_dir, statement)
    )


def test_saved_hash_screen_has_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    hashes_df = spark.range(200_000).selectExpr(
        "id < 50000 AS listed", "md5(string(id)) AS action_file_md5"
    )
    HashScreen.build(hashes_df.filter("listed"), f"{tmp_path}/screen")
    match_counts = collect_values(
        HashScreen(spark, f"{tmp_path}/screen").keep_passing(hashes_df), "listed"
    )
    assert match_counts[True] == 50_000 and match_counts[False] < 0.003 * 150_000
    assert measure(spark.read.parquet(f"{tmp_path}/screen")).bytes < 3 * 50_000


def test_hash_screen_matches_exact_join_on_edge_cases(spark, odd_dir):
    statement = """
        SELECT partition_id, msg_offset, action_file_md5
        FROM topic_events JOIN current_verdicts USING (action_file_md5) WHERE verdict = 'malicious'"""
    assert collect_rows(monitoring.approx_hash_screen(spark, odd_dir)) == Counter(
        run_exact_query(odd_dir, statement)
    )
