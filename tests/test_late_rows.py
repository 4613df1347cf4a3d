"""Jobs never succeed with missing rows, unless the caller opts to route late rows to a side output."""

import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from kerbstream.plans import flow, ingest, orders, speed, word_windows
from kerbstream.streaming.job import Until
from tests.support import (
    SECOND,
    make_pass,
    make_topic_record,
    assert_same_rows,
    output,
    collect_rows,
)


@pytest.fixture
def run(run):
    return replace(run, until=Until.END, files_per_batch=1)


@pytest.mark.parametrize(
    "job",
    [
        flow.monitor_window_flow,
        speed.car_sliding_avg_speed,
        speed.window_speed_order,
        speed.overspeed_delayed_warnings,
        word_windows.feed_sessions,
    ],
)
def test_out_of_order_row_is_included_in_open_windows(
    spark, tmp_path, deliver, run, job
):
    for seq, second in enumerate([5.001, 5.0]):
        deliver("traffic_passes", [make_pass(seq, second, speed=101 + seq)])
        deliver("text_lines", [(seq, round(second * SECOND), "a", "x")])
    assert_same_rows(
        collect_rows(job(spark, tmp_path, run)), collect_rows(job(spark, tmp_path))
    )


def test_row_for_emitted_window_fails_job_until_late_output_is_enabled(
    spark, tmp_path, deliver, run
):
    def count_passes(run):
        averages_df = speed.car_sliding_avg_speed(
            spark, tmp_path, run, size="20 seconds", slide="10 seconds"
        )
        return dict(collect_rows(averages_df.select("window_end_ms", "n_passes")))

    deliver("traffic_passes", [make_pass(1, 1), make_pass(2, 25)])
    deliver("traffic_passes", [make_pass(3, 15), make_pass(4, 9)])
    run = replace(run, arrival_slack="10 seconds")
    with pytest.raises(StreamingQueryException, match="already emitted"):
        count_passes(run)
    assert count_passes(replace(run, set_late_aside=True)) == {
        10_000: 1,
        20_000: 3,
        30_000: 2,
        40_000: 1,
    }
    assert collect_rows(
        output(spark, run, "late").selectExpr("unix_seconds(arrived_at)")
    ) == [(9,)]


def test_line_is_late_only_if_its_session_was_emitted(spark, tmp_path, deliver, run):
    deliver("text_lines", [(1, 0, "a", "x"), (2, 30 * SECOND, "a", "x")])
    deliver("text_lines", [(3, 10 * SECOND, "a", "x"), (4, 21 * SECOND, "a", "x")])
    sessions_df = word_windows.feed_sessions(
        spark, tmp_path, replace(run, set_late_aside=True)
    )
    assert sorted(collect_rows(sessions_df)) == [(0, 10_000, 1), (21_000, 40_000, 2)]
    assert output(spark, run, "late").count() == 1


@pytest.mark.parametrize(
    ("status", "withdrawn"), [("modify", None), ("pay", [(1, "a", "timeout", 5600, 0)])]
)
def test_far_future_timestamp_does_not_change_other_order_outcomes(
    spark, tmp_path, deliver, run, status, withdrawn
):
    deliver("order_lines", [(1, "a,create,,5600"), (2, f"z,{status},,9999999999")])
    deliver("order_lines", [(3, "a,pay,p,5660"), (4, "b,create,,5700")])
    outcomes_df = orders.order_payment_timeouts(spark, tmp_path, run)
    assert sorted(collect_rows(outcomes_df)) == [
        (1, "a", "paid", 5600, 5660),
        (4, "b", "timeout", 5700, 0),
    ]
    assert (
        collect_rows(output(spark, run, "withdrawn"))
        if (tmp_path / "out/withdrawn").exists()
        else None
    ) == withdrawn


def test_future_timestamp_does_not_time_out_pending_orders(
    spark, tmp_path, deliver, run
):
    deliver(
        "order_lines", [(1, f"a,create,,{int(time.time())}"), (2, "z,pay,p,9999999999")]
    )
    assert (
        collect_rows(
            orders.order_payment_timeouts(
                spark, tmp_path, replace(run, until=Until.CAUGHT_UP)
            )
        )
        == []
    )


def test_passes_from_lagging_partition_are_sequenced_on_arrival(
    spark, tmp_path, deliver, run
):
    message = "001\tA-1\t1970-01-01 00:00:00\t{}"
    deliver(
        "topic_records",
        [
            make_topic_record(second, message.format(second), second=second)
            for second in (10, 30)
        ],
    )
    deliver(
        "topic_records",
        [make_topic_record(1, message.format(5), partition=1, second=5)],
    )
    passes_df = ingest.topic_pass_feed(spark, tmp_path, run).selectExpr(
        "seq", "unix_seconds(arrived_at)", "speed"
    )
    assert sorted(collect_rows(passes_df)) == [(1, 10, 10), (2, 30, 5), (3, 30, 30)]
