"""Check jobs with no exact SQL equivalent against exact counts and their documented bounds."""

import time
from collections import Counter

import pytest

from kerbstream.plans import flow, ingest, layout, routes, speed, words
from kerbstream.plans.delivery_sql import WORD_COUNT_TABLE_UPSERT
from kerbstream.plans.formats_sql import (
    WINDOW_IS_OPEN,
    assign_windows,
    passes,
    with_watermark,
)
from kerbstream.streaming.job import Run
from tests import odd_feeds
from tests.support import assert_same_rows, run_sql, collect_rows


@pytest.fixture(params=["generated_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_topic_record_decoding_matches_python(spark, folder):
    def decode(data):
        return None if data is None else data.decode(errors="replace")

    sql = "SELECT DISTINCT partition_no, offset_no, msg_key, msg_value FROM topic_records WHERE topic = 'traffic'"
    expected = [
        (partition, offset, decode(key), decode(value))
        for partition, offset, key, value in run_sql(folder, sql)
    ]
    assert_same_rows(collect_rows(ingest.topic_key_value_read(spark, folder)), expected)


def test_time_domain_stamps_preserves_source_timestamps_and_adds_processing_time(
    spark, folder
):
    start_ms = int(time.time() * 1000)
    rows = collect_rows(flow.time_domain_stamps(spark, folder))
    assert all(start_ms <= row[3] <= time.time() * 1000 for row in rows)
    assert_same_rows(
        [row[:3] for row in rows],
        run_sql(folder, f"SELECT seq, event_ms, arrived_ms FROM {passes()}"),
    )


def test_processing_time_windows_count_every_pass_during_run(spark, folder):
    start_ms = time.time() * 1000
    totals = Counter()
    flows_df = flow.wall_clock_window_flow(spark, folder, Run(files_per_batch=1))
    for window_start, window_end, monitor, n in collect_rows(flows_df):
        assert (
            window_end == window_start + 10_000 > start_ms
            and window_start <= time.time() * 1000
        )
        totals[monitor] += n
    assert totals == dict(
        run_sql(
            folder,
            f"SELECT monitor_id, count(*) FROM {passes('monitor_id')} GROUP BY 1",
        )
    )


def test_live_event_time_flow_drops_only_late_passes(spark, tmp_path):
    for batch in odd_feeds.split_feed("traffic_passes", 4):
        odd_feeds.deliver(tmp_path, "traffic_passes", batch)
    result_df = flow.live_event_time_flow(spark, tmp_path, Run(files_per_batch=1))
    pass_counts = {
        (start, monitor): n for start, _, monitor, n in collect_rows(result_df)
    }
    assert len(pass_counts) == result_df.count()

    windowed_sql = assign_windows(
        with_watermark(passes("monitor_id", "event_time"), "event_ms", 3_000),
        "event_ms",
        10_000,
    )
    sql = f"SELECT window_start_ms, monitor_id, count(*) FILTER ({WINDOW_IS_OPEN}), count(*) FROM {windowed_sql} GROUP BY ALL"
    for start, monitor, on_time_count, total_count in run_sql(tmp_path, sql):
        assert on_time_count <= pass_counts.pop((start, monitor), 0) <= total_count
    assert not pass_counts


def check_distinct_cars(spark, folder):
    windowed_sql = assign_windows(
        passes("monitor_id", "car_id"), "arrived_ms", 3_600_000
    )
    sql = f"SELECT monitor_id, window_start_ms, count(*), count(DISTINCT car_id) FROM {windowed_sql} GROUP BY ALL"
    estimates = collect_rows(
        flow.approx_distinct_cars(spark, folder, Run(files_per_batch=1))
    )
    for estimated, exact in zip(
        sorted(estimates), sorted(run_sql(folder, sql)), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert abs(estimated[3] - exact[3]) <= 0.05 * exact[3]


def test_approx_distinct_cars_within_error_bounds(spark, folder):
    check_distinct_cars(spark, folder)


def test_approx_distinct_cars_within_error_bounds_at_high_cardinality(spark, tmp_path):
    for first_id in (0, 30_000):
        car_ids = range(first_id, first_id + 50_000)
        odd_feeds.deliver(
            tmp_path,
            "traffic_passes",
            [(first_id * 10 + n, 0, "001", f"C-{n}", 0, 50) for n in car_ids],
        )
    check_distinct_cars(spark, tmp_path)


def test_approx_percentiles_are_observed_speeds_within_rank_error(spark, folder):
    windowed_sql = assign_windows(
        passes("monitor_id", "speed"), "arrived_ms", 1_800_000
    )
    groups = run_sql(
        folder,
        f"SELECT window_start_ms, monitor_id, list(speed) FROM {windowed_sql} GROUP BY ALL",
    )
    estimates = collect_rows(speed.approx_speed_percentiles(spark, folder))
    for estimated, (start, monitor, speeds) in zip(
        sorted(estimates), sorted(groups), strict=True
    ):
        assert estimated[:3] == (start, monitor, len(speeds))
        for quantile, value in zip((0.5, 0.85, 0.95), estimated[3:]):
            assert value in speeds
            assert sum(observed < value for observed in speeds) <= (
                quantile + 0.01
            ) * len(speeds)
            assert sum(observed <= value for observed in speeds) >= (
                quantile - 0.01
            ) * len(speeds)


def check_frequent_words(spark, folder):
    exact_counts = dict(run_sql(folder, WORD_COUNT_TABLE_UPSERT))
    total = sum(exact_counts.values())
    estimates = collect_rows(words.approx_frequent_words(spark, folder))
    assert {word for word, n in exact_counts.items() if n >= 0.002 * total} <= {
        row[0] for row in estimates
    }
    for word, estimate, total_words in estimates:
        assert exact_counts[word] >= 0.001 * total >= abs(estimate - exact_counts[word])
        assert total_words == total


def test_approx_frequent_words_within_error_bounds(spark, folder):
    check_frequent_words(spark, folder)


def test_approx_frequent_words_within_error_bounds_when_vocabulary_exceeds_sketch_capacity(
    spark, tmp_path
):
    for first_seq in range(0, 60_000, 20_000):
        lines = [
            (n, 0, "a", f"x{n} y{n} often{n % 120} seldom{n % 260}")
            for n in range(first_seq, first_seq + 20_000)
        ]
        odd_feeds.deliver(tmp_path, "text_lines", lines)
    check_frequent_words(spark, tmp_path)


def test_key_partitioned_export_assigns_each_monitor_to_one_partition(spark, folder):
    exported_rows = collect_rows(layout.key_partitioned_export(spark, folder))
    assert_same_rows(
        [row[:2] for row in exported_rows],
        run_sql(folder, "SELECT seq, monitor_id FROM traffic_passes"),
    )
    assignments = {row[1:] for row in exported_rows}
    assert len(assignments) == len(dict(assignments))
    assert all(0 <= partition < 80 for _, partition in assignments)
    assert max(Counter(dict(assignments).values()).values(), default=0) <= max(
        3, len(assignments) / 10
    )


def test_rebalanced_export_has_even_partition_sizes(spark, folder):
    exported_rows = collect_rows(layout.rebalanced_export(spark, folder))
    assert_same_rows(
        [row[:2] for row in exported_rows],
        run_sql(folder, "SELECT seq, monitor_id FROM traffic_passes"),
    )
    partition_sizes = [
        sum(row[2] == partition for row in exported_rows) for partition in range(4)
    ]
    assert (
        sum(partition_sizes) == len(exported_rows)
        and max(partition_sizes) - min(partition_sizes) <= 2
    )


def test_next_monitor_model_does_not_leak_test_data_into_training(spark, tmp_path):
    hour_us = 3_600_000_000
    trips = [
        ("old", 0, "002"),
        ("new-1", hour_us, "003"),
        ("new-2", hour_us, "003"),
        ("new-3", hour_us, "002"),
    ]
    pass_rows = [
        (0, monitor, car, event_us, 50)
        for car, event_us, destination in trips
        for monitor in ("001", destination)
    ]
    odd_feeds.deliver(
        tmp_path, "traffic_passes", [(seq, *row) for seq, row in enumerate(pass_rows)]
    )
    predictions_df = routes.next_monitor_model(
        spark, tmp_path, train_before="1970-01-01 01:00:00"
    )
    assert [row.predicted_monitor for row in predictions_df.collect()] == ["002"] * 3
    assert routes.prediction_accuracy(predictions_df) == pytest.approx(1 / 3)
