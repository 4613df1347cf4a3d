"""Tests for streaming jobs: output timing, side outputs, shutdown, failure and restart."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from kerbstream.operators import measures
from kerbstream.operators.running import with_running_aggregates
from kerbstream.plans import (
    calls,
    delivery,
    disorder,
    enrichment,
    flow,
    ingest,
    orders,
    scores,
    speed,
    words,
)
from kerbstream.sources import feeds
from kerbstream.storage import SharedPath
from kerbstream.streaming.job import Run, StreamJob, Until
from tests import odd_feeds
from tests.support import (
    SECOND,
    make_pass,
    make_topic_record,
    assert_same_rows,
    output,
    collect_rows,
)


@pytest.mark.parametrize("job", [flow.monitor_window_flow, speed.window_speed_extremes])
def test_window_is_emitted_once_on_close_or_end_of_input(
    spark, tmp_path, deliver, run, job
):
    def collect_window_ends(run):
        return sorted(row.window_end_ms for row in job(spark, tmp_path, run).collect())

    deliver("traffic_passes", [make_pass(1, 1), make_pass(2, 9.999)])
    assert collect_window_ends(run) == []
    deliver("traffic_passes", [make_pass(3, 10)])
    assert collect_window_ends(run) == [10_000]
    assert collect_window_ends(replace(run, until=Until.END)) == [10_000, 20_000]
    with pytest.raises(ValueError, match="end of its input"):
        collect_window_ends(run)


def test_sliding_ranking_is_stored_as_flat_rows(spark, tmp_path, deliver, run):
    deliver(
        "traffic_passes",
        [make_pass(1, 1, speed=90), make_pass(2, 6, speed=30), make_pass(3, 10)],
    )
    speed.sliding_speed_ranking(spark, tmp_path, run, size="10 seconds")
    stored_df = spark.read.parquet(f"{run.destination}/main").select(
        "window_start_ms", "speed_rank", "speed"
    )
    assert sorted(collect_rows(stored_df)) == [(-5_000, 1, 90), (0, 1, 30), (0, 2, 90)]


def test_state_is_evicted_for_closed_windows(spark, tmp_path, deliver, run):
    deliver("traffic_passes", [make_pass(1, 1), make_pass(2, 11), make_pass(3, 25)])
    assert flow.live_event_time_flow(spark, tmp_path, run).count() == 2
    state_df = spark.read.format("statestore").load(
        f"{run.destination}/checkpoint/stream"
    )
    assert collect_rows(state_df.selectExpr("unix_millis(key.window.start)")) == [
        (20_000,)
    ]


def test_expired_sketches_are_evicted_but_estimates_are_retained(
    spark, tmp_path, deliver, run
):
    deliver("traffic_passes", [make_pass(1, 1), make_pass(2, 3_700)])
    assert (
        flow.approx_distinct_cars(spark, tmp_path, run, final_after="1 minute").count()
        == 2
    )
    assert (
        spark.read.format("statestore")
        .load(f"{run.destination}/checkpoint/stream")
        .count()
        == 1
    )


def test_passes_from_other_cars_trigger_delayed_warning(spark, tmp_path, deliver, run):
    deliver(
        "traffic_passes", [make_pass(1, 1, speed=101), make_pass(2, 2.999, car="B-2")]
    )
    assert collect_rows(speed.overspeed_delayed_warnings(spark, tmp_path, run)) == []
    deliver("traffic_passes", [make_pass(3, 3, car=None, speed=None)])
    assert collect_rows(speed.overspeed_delayed_warnings(spark, tmp_path, run)) == [
        ("A-1", 3_000)
    ]


def test_job_recovers_from_mid_batch_failure_without_loss_or_duplicates(
    spark, tmp_path, deliver, run
):
    def count_passes(fail=False):
        def process_batch(df, state):
            counts_df = with_running_aggregates(
                df, ["monitor_id"], ["seq"], {"n": measures.count()}, state
            ).drop("monitor_id")
            return {
                "main": counts_df,
                "copy": (
                    counts_df.where("raise_error('disk full') IS NULL")
                    if fail
                    else counts_df
                ),
            }

        job = StreamJob(spark, tmp_path, run)
        return job.process(
            job.read(feeds.TRAFFIC_PASSES).select("seq", "monitor_id"),
            process_batch,
            ordered_by="seq",
        )

    for seq in (10, 20):
        deliver("traffic_passes", [make_pass(seq, 1)])
        with pytest.raises(StreamingQueryException, match="disk full"):
            count_passes(fail=True)
        count_passes()
    deliver("traffic_passes", [make_pass(30, 1)])
    job = count_passes()
    for label in ("main", "copy"):
        assert sorted(collect_rows(job.output(label))) == [(10, 1), (20, 2), (30, 3)]


@pytest.mark.parametrize(
    "job",
    [
        words.restartable_word_count,
        words.running_word_count,
        delivery.word_count_to_topic,
        delivery.word_count_key_value_store,
        delivery.hourly_line_archive,
        flow.monitor_flow_cells,
        ingest.distinct_pass_stream,
    ],
)
def test_batch_replay_is_idempotent(spark, tmp_path, deliver, run, job):
    for feed in ("text_lines", "topic_records", "traffic_passes"):
        for batch in odd_feeds.split_feed(feed, 2):
            deliver(feed, batch)
    run = replace(run, files_per_batch=1)
    expected = collect_rows(job(spark, tmp_path, run))
    commit_path = SharedPath(spark, f"{run.destination}/checkpoint/stream/commits/1")
    commit_path.delete()
    assert_same_rows(collect_rows(job(spark, tmp_path, run)), expected)
    assert commit_path.exists()


def test_interrupted_backfill_is_not_marked_complete(spark, tmp_path, deliver, run):
    def copy_passes(process_batch):
        job = StreamJob(spark, tmp_path, replace(run, until=Until.END))
        return job.process(job.read(feeds.TRAFFIC_PASSES), process_batch).output()

    def process_with_delay(df, state):
        started.set()
        return df.where("java_method('java.lang.Thread', 'sleep', 60000L) IS NOT NULL")

    deliver("traffic_passes", [make_pass(1, 1)])
    started = threading.Event()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(copy_passes, process_with_delay)
        assert started.wait(60)
        time.sleep(2)
        for query in spark.streams.active:
            query.stop()
    with pytest.raises((InterruptedError, StreamingQueryException)):
        future.result()
    assert copy_passes(lambda df, state: df).count() == 1


def test_restart_does_not_reread_processed_files(spark, tmp_path, deliver, run):
    deliver("text_lines", [(1, 0, "a", "x asd y")])
    words.restartable_word_count(spark, tmp_path, run)
    (tmp_path / "text_lines.parquet/part-0.parquet").write_bytes(
        b"unreadable from now on"
    )
    odd_feeds.backdate_file(tmp_path / "text_lines.parquet/part-0.parquet", 0)
    deliver("text_lines", [(2, 0, "a", "x")])
    assert dict(collect_rows(words.restartable_word_count(spark, tmp_path, run))) == {
        "x": 2,
        "y": 1,
    }


def test_live_job_ingests_new_files_and_preserves_state_across_restart(
    spark, tmp_path, deliver, run
):
    def wait_for_commit(batch_id):
        deadline = time.monotonic() + 120
        while not (tmp_path / f"out/checkpoint/stream/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    deliver("city_snapshots", [(1, 0, "001", "Ash")])
    deliver("traffic_passes", [make_pass(1, 1)])
    with ThreadPoolExecutor() as pool:
        live_run = replace(run, until=Until.STOPPED, interval="1 second")
        future = pool.submit(
            enrichment.city_lookup_refreshing, spark, tmp_path, live_run
        )
        try:
            wait_for_commit(0)
            deliver(
                "city_snapshots",
                [(2, 5 * SECOND, "001", "Elm"), (3, 7 * SECOND, "002", "Oak")],
            )
            wait_for_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_rows(future.result()) == [(1, "001", "Ash")]

    deliver("traffic_passes", [make_pass(2, 4), make_pass(3, 5), make_pass(4, 9)])
    enriched_df = enrichment.city_lookup_refreshing(spark, tmp_path, run).orderBy("seq")
    assert [row.city for row in enriched_df.collect()] == ["Ash", "Ash", "Elm", "Elm"]


@pytest.mark.parametrize(
    "job",
    [flow.monitor_running_flow, flow.monitor_minute_flow, flow.time_domain_stamps],
)
def test_job_can_start_with_empty_input_directory(spark, tmp_path, deliver, run, job):
    (tmp_path / "traffic_passes.parquet").mkdir()
    assert job(spark, tmp_path, run).count() == 0
    deliver("traffic_passes", [make_pass(1, 1)])
    assert job(spark, tmp_path, run).count() == 1


def test_out_of_order_seq_across_batches_fails_job(spark, tmp_path, deliver):
    deliver("traffic_passes", [make_pass(5, 1)])
    deliver("traffic_passes", [make_pass(4, 2)])
    with pytest.raises(StreamingQueryException, match="out of order"):
        flow.monitor_running_flow(spark, tmp_path, Run(files_per_batch=1))


def test_live_warning_fires_and_is_printed_while_feed_is_idle(
    spark, tmp_path, deliver, run, capsys
):
    now = round(time.time(), 3)
    deliver("traffic_passes", [make_pass(1, now, speed=101)])
    run = replace(
        run,
        until=Until.STOPPED,
        interval="1 second",
        close_idle_after="0 seconds",
        echo_rows=5,
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(speed.overspeed_delayed_warnings, spark, tmp_path, run)
        stdout, deadline = "", time.monotonic() + 120
        while "A-1" not in stdout and time.monotonic() < deadline and not future.done():
            time.sleep(0.1)
            stdout += capsys.readouterr().out
        for query in spark.streams.active:
            query.stop()
    assert "main, batch 0:" in stdout and "A-1" in stdout
    warnings_df = speed.overspeed_delayed_warnings(
        spark, tmp_path, replace(run, until=Until.END)
    )
    assert collect_rows(warnings_df) == [("A-1", round(now * 1000) + 2_000)]


def test_job_logs_output_path_when_echo_is_unsupported(
    spark, tmp_path, deliver, run, caplog
):
    deliver("text_lines", [(1, 0, "a", "kept")])
    assert (
        delivery.line_filter_and_suffix(
            spark, tmp_path, replace(run, echo_rows=5)
        ).count()
        == 1
    )
    assert "can't echo" in caplog.text and f"{run.destination}/main" in caplog.text


def test_destination_cannot_be_reused_with_new_checkpoint(
    spark, tmp_path, deliver, run
):
    deliver("text_lines", [(1, 0, "a", "x")])
    delivery.line_filter_and_suffix(spark, tmp_path, run)
    with pytest.raises(ValueError, match="another checkpoint"):
        delivery.line_filter_and_suffix(
            spark, tmp_path, replace(run, checkpoint=str(tmp_path / "new"))
        )


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (calls.call_record_load, feeds.CALL_LINES),
        (ingest.traffic_feed_publish, feeds.TRAFFIC_RAW),
        (ingest.traffic_topic_ingest, feeds.TOPIC_RECORDS),
    ],
)
def test_every_row_is_accepted_or_rejected_with_reason(spark, odd_dir, run, job, feed):
    input_df = feeds.read_table(spark, odd_dir, feed)
    ids_df = (
        (
            input_df.where("topic = 'traffic'")
            if "topic" in input_df.columns
            else input_df
        )
        .select(input_df.columns[0])
        .distinct()
    )
    accepted_df = job(spark, odd_dir, run)
    rejected_df = output(spark, run, "rejected")
    assert_same_rows(
        collect_rows(
            accepted_df.select(ids_df.columns).union(rejected_df.select(ids_df.columns))
        ),
        collect_rows(ids_df),
    )
    assert "too few fields" in {row.reject_reason for row in rejected_df.collect()}


def test_orders_are_routed_by_outcome(spark, odd_dir, run):
    orders.order_payment_timeouts(spark, odd_dir, run)
    assert collect_rows(output(spark, run, "main").select("outcome").distinct()) == [
        ("paid",)
    ]
    assert collect_rows(
        output(spark, run, "timeouts").select("outcome").distinct()
    ) == [("timeout",)]
    assert "bad time" in {
        row.reject_reason for row in output(spark, run, "rejected").collect()
    }


def test_main_output_contains_lines_for_every_firing(spark, odd_dir, run):
    firings = disorder.allowed_lateness_firings(spark, odd_dir, run).collect()
    lines = output(spark, run, "main").collect()
    assert any(firing.is_update for firing in firings)
    for firing in firings:
        window_lines = (
            line for line in lines if line.window_start_ms == firing.window_start_ms
        )
        accumulated_seqs = [
            line.seq for line in window_lines if line.firing_no <= firing.firing_no
        ]
        assert (len(accumulated_seqs), max(accumulated_seqs)) == (
            firing.n_lines,
            firing.last_seq,
        )


def test_duplicate_export_file_does_not_change_minute_aggregates(
    spark, tmp_path, deliver, run
):
    deliver("city_snapshots", odd_feeds.tables()["city_snapshots"])
    first_export, second_export = odd_feeds.split_feed("traffic_raw", 2)
    deliver("traffic_raw", first_export)
    deliver("traffic_raw", second_export)
    expected = collect_rows(ingest.city_minute_traffic(spark, tmp_path, run))
    deliver("traffic_raw", first_export)
    assert_same_rows(
        collect_rows(ingest.city_minute_traffic(spark, tmp_path, run)), expected
    )


def test_subscription_from_latest_skips_only_preexisting_records(
    spark, tmp_path, deliver, run
):
    read_topic = partial(
        ingest.topic_key_value_read,
        spark,
        tmp_path,
        run,
        start="latest",
        values_only=True,
    )
    deliver("topic_records", [make_topic_record(7, "old")])
    assert collect_rows(read_topic()) == []
    deliver(
        "topic_records",
        [
            make_topic_record(7, "old"),
            make_topic_record(8, "new"),
            make_topic_record(1, "new partition", partition=1),
        ],
    )
    assert sorted(collect_rows(read_topic())) == [("new",), ("new partition",)]


def test_out_of_order_records_are_deduplicated_by_offset(spark, tmp_path, deliver):
    for offsets in ([5, 6], [1, 5], [1, 2, 6, 7]):
        deliver(
            "topic_records", [make_topic_record(offset, "same") for offset in offsets]
        )
    records_df = ingest.topic_key_value_read(spark, tmp_path, Run(files_per_batch=1))
    assert sorted(row.offset_no for row in records_df.collect()) == [1, 2, 5, 6, 7]


def test_literal_rows_are_emitted_once_across_restarts(spark, tmp_path, deliver, run):
    deliver("topic_records", [make_topic_record(1, "002\tB-2")])
    for seq in (1, 2):
        deliver("traffic_passes", [make_pass(seq, seq)])
        sightings_df = ingest.sighting_union(
            spark, tmp_path, run, extra_sightings=[("003", "C-3")]
        )
    assert sorted(row.origin for row in sightings_df.collect()) == [
        "literal",
        "passes",
        "passes",
        "topic",
    ]


def test_live_row_count_is_emitted_after_every_batch(spark, tmp_path, deliver, run):
    deliver("score_lines", [(1, "1 a 5"), (2, "bad")])
    deliver("score_lines", [(3, "2 b 6"), (4, "2 b 6")])
    scores.live_row_count(spark, tmp_path, replace(run, files_per_batch=1))
    assert sorted(collect_rows(output(spark, run, "main"))) == [(1,), (3,)]


def test_calls_view_supports_event_time_windows_in_sql(spark, tmp_path, deliver, run):
    deliver(
        "call_lines",
        [
            (1, "s,1,2,success,1000,7"),
            (2, "s,1,2,success,4999,1"),
            (3, "s,1,2,busy,7000,0"),
        ],
    )
    calls.call_record_load(spark, tmp_path)
    totals_df = spark.sql(
        "SELECT sid, sum(duration) AS total FROM calls GROUP BY window(row_time, '5 seconds'), sid"
    )
    assert collect_rows(StreamJob(spark, tmp_path, run).append(totals_df)) == [("s", 8)]


def test_feed_can_be_any_streaming_dataframe(spark, tmp_path):
    (tmp_path / "passes.json").write_text(
        '{"seq": 2, "monitor_id": "001"}\n{"seq": 1, "monitor_id": "001"}\n'
    )
    passes_df = spark.readStream.schema(feeds.TRAFFIC_PASSES.schema).json(str(tmp_path))
    flows_df = flow.monitor_running_flow(spark, {"traffic_passes": passes_df})
    assert sorted(collect_rows(flows_df)) == [(1, "001", 1), (2, "001", 2)]


def test_job_output_can_feed_downstream_job(spark, tmp_path, deliver, run):
    message_template = "001\tA-1\t1970-01-01 00:00:00\t{}"
    deliver(
        "topic_records",
        [make_topic_record(1, message_template.format(80), partition=1, second=2)],
    )
    deliver(
        "topic_records", [make_topic_record(9, message_template.format(40), second=1)]
    )
    ingest.topic_pass_feed(spark, tmp_path, replace(run, until=Until.END))
    jumps_df = speed.car_speed_jumps(
        spark, {"traffic_passes": f"{run.destination}/main"}
    )
    assert sorted(collect_rows(jumps_df)) == [
        (1, "A-1", 40, None, False),
        (2, "A-1", 80, 40, True),
    ]


def test_rewritten_lookup_file_upserts_entries_without_deleting(
    spark, tmp_path, deliver, run
):
    for base_seq, contents in (
        (0, "001 Oak\r\n002 Elm\r\nbad\r\n001 Ash"),
        (10, "002 Birch\n"),
    ):
        (tmp_path / "cities").write_bytes(contents.encode())
        deliver(
            "traffic_passes", [make_pass(base_seq + i, 0, f"00{i}") for i in (1, 2, 3)]
        )
        enriched_df = enrichment.city_lookup_refreshing(
            spark, tmp_path, run, cities_file=str(tmp_path / "cities")
        )
    cities = [row.city for row in enriched_df.orderBy("seq").collect()]
    assert cities == ["Ash", "Elm", "not found city", "Ash", "Birch", "not found city"]
