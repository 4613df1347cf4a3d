"""The cost of a micro-batch scales with its own size, not with previously processed data."""

from dataclasses import replace
from datetime import UTC, datetime

import pytest

from kerbstream.plans import flow, ingest, routes, speed, words
from tests import odd_feeds
from tests.support import make_pass, make_topic_record, count_records_read


def passes(numbers, first_seq):
    return [
        make_pass(seq, seq, car=f"car-{number:06}")
        for seq, number in enumerate(numbers, first_seq)
    ]


def export_lines(numbers, first_seq):
    timestamps = (f"{datetime.fromtimestamp(number, UTC):%F %T}" for number in numbers)
    return [
        (seq, "f", f"'001','c','{seq}','k','{timestamp}',1,50")
        for seq, timestamp in enumerate(timestamps, first_seq)
    ]


def records(numbers, first_seq):
    return [
        make_topic_record(number, "001\tA-1\t1970-01-01 00:00:00\t50")
        for number in numbers
    ]


@pytest.mark.parametrize(
    ("job", "feed", "make_rows"),
    [
        (routes.car_trajectory, "traffic_passes", passes),
        (speed.car_speed_jumps, "traffic_passes", passes),
        (ingest.city_minute_traffic, "traffic_raw", export_lines),
        (ingest.traffic_topic_ingest, "topic_records", records),
    ],
)
def test_records_read_per_batch_do_not_scale_with_history(
    spark, tmp_path, run, job, feed, make_rows
):
    def measure_records_read(history_size: int) -> int:
        folder = tmp_path / str(history_size)
        isolated_run = replace(run, destination=str(folder / "out"))
        odd_feeds.deliver(folder, "city_snapshots", [(1, 0, "001", "Ash")])
        odd_feeds.deliver(folder, feed, make_rows(range(history_size), 0))
        job(spark, folder, isolated_run)
        odd_feeds.deliver(
            folder,
            feed,
            make_rows(range(0, history_size, history_size // 10), history_size),
        )
        return count_records_read(
            spark, folder / "log", lambda: job(spark, folder, isolated_run)
        )

    assert 0 < measure_records_read(100_000) < 1.5 * measure_records_read(10_000)


@pytest.mark.parametrize("job", [flow.monitor_running_flow, words.running_word_count])
def test_running_count_scans_input_once(spark, tmp_path, deliver, job):
    deliver("traffic_passes", passes(range(5_000), 0))
    deliver("text_lines", [(seq, 0, "a", f"hot {seq}") for seq in range(5_000)])
    assert (
        5_000
        <= count_records_read(spark, tmp_path / "log", lambda: job(spark, tmp_path))
        < 5_500
    )


def test_sliding_window_writes_open_panes_once(spark, tmp_path, deliver, run):
    for first_seq, count in ((0, 1_000), (1_000, 10)):
        deliver("traffic_passes", passes(range(count), first_seq))
        speed.car_sliding_avg_speed(spark, tmp_path, run)
    assert (
        spark.read.parquet(
            f"{run.destination}/checkpoint/carry/open-windows/batch_id=1"
        ).count()
        == 10
    )
