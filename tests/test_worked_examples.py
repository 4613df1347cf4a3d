"""Test jobs on small inputs against manually calculated expected results."""

import pytest

from kerbstream.plans import (
    calls,
    custom_rules,
    disorder,
    enrichment,
    health,
    ingest,
    logins,
    orders,
    routes,
    speed,
    word_windows,
    words,
)
from tests.support import (
    SECOND,
    make_pass,
    make_topic_record,
    assert_same_rows,
    collect_rows,
)


def number_lines(*lines):
    return list(enumerate(lines, 1))


def text_lines(*lines, second=0):
    return [(seq, second * SECOND, "a", line) for seq, line in number_lines(*lines)]


def make_passes_with_speeds(*speeds):
    return [
        make_pass(seq, 0, speed=speed_value)
        for seq, speed_value in number_lines(*speeds)
    ]


def make_export_lines(*speeds):
    return [
        (seq, "f", f"'001','c','A-1','k','2025-04-01 00:00:00',1,{raw_speed}")
        for seq, raw_speed in number_lines(*speeds)
    ]


def example(job, columns, expected, **feeds):
    return pytest.param(job, feeds, columns.split(", "), expected, id=job.__name__)


SINGLE_CAR_PASSES = make_passes_with_speeds(50, 80, 111, 0, 90, 130)
TIMESTAMPED_LINES = number_lines(
    "1000 a", "7000 b", "2000 c", "3000 d", "10000 e", "4000 f"
)
OUT_OF_ORDER_PASSES = [
    make_pass(1, 1, "001"),
    make_pass(2, 20, "002"),
    make_pass(3, 2, "001"),
    make_pass(4, 3, "002"),
]
CALLS = number_lines(
    "s,1,2,success,0,5",
    "s,1,2,busy,1000,9",
    "s,1,2,success,4000,3",
    "s,1,2,success,5000,1",
)

# All names, license plates and login attempts are synthetic test data.
EXAMPLES = [
    example(
        words.running_word_count,
        "word, n",
        [("a", 1), ("b", 1), ("a", 2)],
        text_lines=text_lines("a b a"),
    ),
    example(
        words.word_count_changelog,
        "is_add, word, n",
        [(True, "a", 1), (True, "b", 1), (False, "a", 1), (True, "a", 2)],
        text_lines=text_lines("a b a"),
    ),
    example(
        word_windows.word_last_ten_sums,
        "window_sum",
        [(2,), (4,), (6,), (8,), (10,), (10,)],
        text_lines=text_lines(*"w" * 13),
    ),
    example(
        word_windows.five_word_groups,
        "words, n_words",
        [("z,a,b,c,d", 5)],
        text_lines=text_lines(*"zabcdefg"),
    ),
    example(
        word_windows.sliding_greatest_word,
        "greatest_word",
        list(zip("zzeg")),
        text_lines=text_lines(*"zabcdefg"),
    ),
    example(
        word_windows.word_uneven_sliding_count,
        "word, window_start_ms",
        [
            ("x", 0),
            *((word, start) for word in "xy" for start in (3_000, 6_000, 9_000)),
        ],
        text_lines=[(1, 9 * SECOND, "a", "x"), (2, 10 * SECOND, "a", "y")],
    ),
    example(
        word_windows.window_line_concat,
        "window_end_ms, n_lines, text",
        [(10_000, 3, "b  ca")],
        text_lines=text_lines("b  c", None, "", "a"),
    ),
    example(
        speed.car_running_speed_sum,
        "speed_sum",
        list(zip([50, 130, 241, 241, 331, 461])),
        traffic_passes=SINGLE_CAR_PASSES,
    ),
    example(
        speed.car_speed_jumps,
        "speed, is_jump",
        [(50, False), (80, False), (111, True), (0, False), (90, False), (130, True)],
        traffic_passes=SINGLE_CAR_PASSES,
    ),
    example(
        speed.car_five_pass_avg_speed,
        "avg_speed",
        [(66.2,)],
        traffic_passes=SINGLE_CAR_PASSES,
    ),
    example(
        speed.window_speed_extremes,
        "slowest_car, fastest_car",
        [("a", "d")],
        traffic_passes=[
            make_pass(seq, 0, car=car, speed=50 if car < "c" else 90)
            for seq, car in enumerate("abcd")
        ],
    ),
    example(
        custom_rules.countdown_iteration,
        "final_value",
        [(0,), (0,), (-2,)],
        traffic_passes=make_passes_with_speeds(3, 0, -2),
    ),
    example(
        ingest.speed_side_output,
        "seq, route",
        number_lines("main", "side", "side", "side"),
        traffic_raw=make_export_lines("101", "100", "x", " 101 "),
    ),
    example(
        routes.car_trajectory,
        "route",
        [("m1\tm2\tm3\t",)],
        traffic_passes=[
            make_pass(1, 20, "m2"),
            make_pass(2, 10, "m1"),
            make_pass(3, 20, "m3"),
        ],
    ),
    example(
        routes.city_trip_matrix,
        "*",
        [("Ash", "Elm", 2, 1, 90.0), ("not found city", "not found city", 1, 1, 0.0)],
        city_snapshots=[(1, 0, "m1", "Ash"), (2, 0, "m2", "Elm")],
        traffic_passes=[
            make_pass(ts, ts, f"m{n}")
            for ts, n in [(0, 1), (60, 2), (5000, 1), (5120, 2), (9000, 3)]
        ],
    ),
    example(
        routes.implausible_moves,
        "car_id, seconds, median_seconds",
        [("19", 19, 60)],
        traffic_passes=[
            make_pass(
                2 * seconds + monitor_idx,
                seconds * monitor_idx,
                f"m{monitor_idx}",
                str(seconds),
            )
            for seconds in (19, 20, 60, 61, 62)
            for monitor_idx in (0, 1)
        ],
    ),
    example(
        enrichment.city_lookup_config_stream,
        "seq, city",
        [(1, "not found city"), (3, "x"), (5, "y")],
        traffic_passes=[make_pass(ts, ts, "k") for ts in (1, 3, 5)],
        topic_records=[
            make_topic_record(2, "k x", "city_config", second=2),
            make_topic_record(4, "k y", "city_config", second=4),
        ],
    ),
    example(
        disorder.allowed_lateness_firings,
        "window_start_ms, n_lines, last_seq",
        [(0, 1, 1), (0, 2, 3), (0, 3, 4), (5_000, 1, 2), (10_000, 1, 5)],
        timed_lines=TIMESTAMPED_LINES,
    ),
    example(
        disorder.late_line_side_output, "seq", [(6,)], timed_lines=TIMESTAMPED_LINES
    ),
    example(
        orders.order_payment_timeouts,
        "oid, outcome, create_time, pay_time",
        [
            *[("a", "paid", 0, 899), ("b", "timeout", 0, 0), ("c", "timeout", 10, 0)],
            *[("d", "timeout", 0, 0), ("e", "paid", 0, 10), ("e", "timeout", 20, 0)],
        ],
        order_lines=number_lines(
            *[
                "a,create,,0",
                "a,pay,p,899",
                "b,create,,0",
                "b,pay,p,900",
                "c,pay,p,0",
                "c,create,,10",
            ],
            *[
                "d,create,,0",
                "d,create,,500",
                "d,pay,p,1000",
                "e,create,,0",
                "e,pay,p,10",
                "e,create,,20",
            ],
        ),
    ),
    example(
        logins.login_failure_matches,
        "login_ids",
        [([1, 2, 3],), ([1, 2, 3, 6],), ([2, 3, 6],), ([7, 8, 9],)],
        login_events=[
            *(
                (login_id, "ann", "fail", ts_ms)
                for login_id, ts_ms in [(1, 0), (2, 1_000), (3, 3_000), (6, 8_000)]
            ),
            *[(4, "bo", "fail", 4_000), (5, "bo", "success", 5_000)],
            *((login_id, "at once", "fail", 0) for login_id in (7, 8, 9)),
            *(
                (login_id, "too slow", "fail", ts_ms)
                for login_id, ts_ms in [(10, 0), (11, 1), (12, 10_000)]
            ),
        ],
    ),
    # The marker monitor's second pass advances the watermark to 17 s using the maximum event time
    # across all monitors, but to -1 s using only its own event time.
    example(
        disorder.marker_watermark_flow,
        "window_start_ms, monitor_id, flow",
        [(0, "001", 2), (20_000, "002", 1)],
        traffic_passes=OUT_OF_ORDER_PASSES,
    ),
    example(
        disorder.marker_own_watermark_ticks,
        "window_start_ms, joined_ids, time_sum",
        [(0, "001,001", 3_000), (0, "002", 3_000), (20_000, "002", 20_000)],
        traffic_passes=OUT_OF_ORDER_PASSES,
    ),
    example(
        calls.station_call_changelog,
        "seq, is_add, n_successful",
        [(1, True, 1), (3, False, 1), (3, True, 2), (4, False, 2), (4, True, 3)],
        call_lines=CALLS,
    ),
    example(
        calls.call_window_query,
        "window_end_ms, total_duration",
        [(5_000, 8), (10_000, 9), (15_000, 1)],
        call_lines=CALLS,
    ),
    example(calls.station_peak_calls, "*", [("s", 2, 4_000)], call_lines=CALLS),
    example(
        health.monitor_silences,
        "*",
        [("001", 900_000, 1_801_000, 2)],
        traffic_passes=[make_pass(ts, ts) for ts in (0, 900, 1_801)],
    ),
    example(
        health.topic_offset_gaps,
        "*",
        [("traffic", 0, 3, 5), ("traffic", 0, 7, 7)],
        topic_records=[
            *(make_topic_record(offset, "x") for offset in (8, 1, 2, 2, 6)),
            make_topic_record(4, "x", partition=1),
        ],
    ),
    example(
        health.rejected_line_summary,
        "*",
        [
            *[
                ("traffic_raw", "valid", 1, 1),
                ("traffic_raw", "bad speed", 2, 2),
                ("call_lines", "valid", 4, 1),
            ],
            *[
                ("order_lines", "bad time", 1, 1),
                ("score_lines", "too few fields", 1, 1),
            ],
        ],
        traffic_raw=make_export_lines("88", "n/a", "88.5"),
        call_lines=CALLS,
        order_lines=number_lines("a,create,,noon"),
        score_lines=number_lines("1 ann"),
    ),
]


@pytest.mark.parametrize(("job", "feeds", "columns", "expected"), EXAMPLES)
def test_job_returns_expected_rows(
    spark, tmp_path, deliver, job, feeds, columns, expected
):
    for feed, rows in feeds.items():
        deliver(feed, rows)
    assert_same_rows(collect_rows(job(spark, tmp_path).select(columns)), expected)
