"""Test time windows, rankings, sessions and watermarks against brute-force and hand-computed results."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis, when

from kerbstream.operators import measures
from kerbstream.operators.closings import assign_open_windows
from kerbstream.operators.lateness import (
    classify_lateness,
    number_firings,
    get_firing_rows,
    with_watermark,
)
from kerbstream.operators.sessions import sessionise
from kerbstream.operators.table_functions import TableFunction, apply_to_windows
from kerbstream.operators.time_windows import (
    TimeWindows,
    cumulative_counts,
    rolling_counts,
)
from kerbstream.sources.generated import create_literal_df
from tests.support import assert_same_rows, flat, collect_rows, run_in_batches

SCHEMA = "seq bigint, ms bigint, key string, value int"
_pick = random.Random(5).choice
ROWS = [
    (seq, ms, _pick("aab"), _pick([-2, 0, 1, 1, 7]))
    for seq, ms in enumerate(
        sorted(_pick([*range(-25, 30), *range(60, 80)]) for _ in range(120))
    )
]
BATCHES = [ROWS[:3], ROWS[3:70], [], ROWS[70:]]
WINDOW_SPECS = [(10, 10), (10, 3), (24, 2)]


def make_time_windows(size_ms, slide_ms):
    return TimeWindows(f"{size_ms} milliseconds", f"{slide_ms} milliseconds")


def get_window_starts(event_ms, size_ms, slide_ms):
    return [
        start
        for start in range(event_ms - size_ms + 1, event_ms + 1)
        if start % slide_ms == 0
    ]


@pytest.mark.parametrize(("size", "slide"), WINDOW_SPECS)
@pytest.mark.parametrize("method", ["sums", "aggregate"])
def test_window_totals_match_brute_force(spark, tmp_path, size, slide, method):
    windows = make_time_windows(size, slide)

    def process_batch(df, state):
        windowed_df = windows.assign(df, col("ms"))
        if method == "sums":
            return windows.sums(windowed_df, ["key"], ["value"], state)
        return windows.aggregate(
            windowed_df,
            ["key"],
            {"n": measures.count(), "total": measures.total("value")},
            state,
        )

    groups = defaultdict(list)
    for _, ms, key, value in ROWS:
        for start in get_window_starts(ms, size, slide):
            groups[start, start + size, key].append(value)
    output_batches = run_in_batches(
        spark, tmp_path, BATCHES, SCHEMA, process_batch, clock=col("ms")
    )
    assert_same_rows(
        flat(output_batches),
        [(*group, len(values), sum(values)) for group, values in groups.items()],
    )
    max_event_ms = BATCHES[1][-1][1]
    assert {row[:3] for row in flat(output_batches[:2])} == {
        group for group in groups if group[1] <= max_event_ms
    }


def test_slide_longer_than_window_is_rejected():
    with pytest.raises(ValueError, match="slide"):
        TimeWindows("1 second", "2 seconds")


def test_rolling_counts_include_window_start_and_exclude_end(spark):
    df = create_literal_df(spark, [(ms,) for ms in (0, 9, 20, 30, 100)], "ms bigint")
    counts_df = rolling_counts(df, col("ms"), "10 milliseconds", "30 milliseconds")
    assert sorted(collect_rows(counts_df)) == [
        (10, 2, 2),
        (30, 1, 3),
        (40, 1, 2),
        (110, 1, 1),
    ]


def test_late_row_updates_all_subsequent_cumulative_counts(spark, tmp_path):
    def process_batch(df, state):
        return cumulative_counts(
            df.withColumn("key", lit("k")), "key", col("ms"), "10 milliseconds", state
        )

    batches = [[(0,), (11,), (100,), (120,)], [(95,)], [(130,)]]
    output_batches = run_in_batches(
        spark,
        tmp_path,
        batches,
        "ms bigint",
        process_batch,
        col("ms"),
        slack="30 milliseconds",
    )
    totals = [{start: n for _, start, n in batch} for batch in output_batches]
    assert totals == [{0: 1, 10: 2, 100: 3, 120: 4}, {90: 3, 100: 4, 120: 5}, {130: 6}]


def test_sessions_close_only_when_gap_is_exceeded(spark, tmp_path):
    def process_batch(df, state):
        events_df = df.withColumn("at", timestamp_millis("ms"))
        sessions_df = sessionise(
            events_df, [], "at", "10 milliseconds", {"n": measures.count()}, state
        )
        return sessions_df.select(
            unix_millis("first_time"), unix_millis("last_time"), "n"
        )

    batches = [[(0,), (10,), (20,), (30,), (50,)], [(5,), (40,), (61,)], [(111,)], []]
    output_batches = run_in_batches(
        spark,
        tmp_path,
        batches,
        "ms bigint",
        process_batch,
        col("ms"),
        slack="50 milliseconds",
    )
    assert list(map(sorted, output_batches)) == [
        [],
        [],
        [(0, 50, 7)],
        [(61, 61, 1), (111, 111, 1)],
    ]


@pytest.mark.parametrize(
    "moved_by", ["every row", "markers alone", "all rows at markers"]
)
def test_rows_are_assigned_only_to_windows_not_closed_by_watermark(
    spark, tmp_path, moved_by
):
    size, slide, delay = 10, 3, 2
    windows = make_time_windows(size, slide)
    choose_lag = random.Random(9).choice
    batches = [
        [
            (2 * seq, ms - choose_lag([0, 0, 3, 8, 15]), *rest)
            for seq, ms, *rest in batch
        ]
        for batch in BATCHES
    ]
    # Add a row with a much later event time, in a batch that has no watermark marker.
    batches.insert(2, [(batches[1][-1][0] + 1, 65, "a", 0)])

    expected, max_event_ms, watermark = [], -math.inf, -math.inf
    for seq, ms, _, value in flat(batches):
        expected += [
            (start, seq)
            for start in get_window_starts(ms, size, slide)
            if watermark < start + size - 1
        ]
        if value == 7 or moved_by != "markers alone":
            max_event_ms = max(max_event_ms, ms)
        if value == 7 or moved_by == "every row":
            watermark = max_event_ms - delay

    is_marker = col("value") == 7
    watermark_options = {
        "every row": {},
        "markers alone": {"tick_ms": when(is_marker, col("ms"))},
        "all rows at markers": {"is_marker": is_marker},
    }[moved_by]

    def process_batch(df, state):
        windowed_df = assign_open_windows(
            df,
            windows,
            "seq",
            "ms",
            f"{delay} milliseconds",
            state,
            **watermark_options,
        )
        return windows.expand(windowed_df).select("window_start_ms", "seq")

    assert_same_rows(
        flat(run_in_batches(spark, tmp_path, batches, SCHEMA, process_batch)), expected
    )


def test_window_refires_with_accumulated_rows_for_each_allowed_late_row(spark):
    lines = [
        (1, 1_000, "a"),
        (2, 7_000, "b"),
        (3, 2_000, "c"),
        (4, 3_000, "d"),
        (5, 10_000, "e"),
        (6, 4_000, "f"),
    ]
    df = create_literal_df(spark, lines, "seq int, ms bigint, text string")
    watermarked_df = with_watermark(df, "seq", col("ms"), "2 seconds")
    classified_df = classify_lateness(watermarked_df, "ms", "5 seconds", "3 seconds")
    numbered_df = number_firings(classified_df, "seq", "3 seconds")
    firings = [
        sorted(row.text for row in get_firing_rows(numbered_df, 0, firing_no).collect())
        for firing_no in (1, 2, 3)
    ]
    assert firings == [["a"], ["a", "c"], ["a", "c", "d"]]
    assert collect_rows(classified_df.where("is_too_late").select("text")) == [("f",)]


def test_python_window_function_receives_key_bounds_and_value_counts(spark):
    def describe_window(key, start_ms, end_ms, value_counts):
        for value, n in value_counts:
            yield (f"{key} {start_ms}-{end_ms}: {n} x {value}",)

    windows = make_time_windows(10, 10)
    df = create_literal_df(
        spark, [(1, 3, "a", 7), (2, 4, "a", 5), (3, 9, "a", 7)], SCHEMA
    )
    table_function = TableFunction.from_python("text string", describe_window)
    result_df = apply_to_windows(
        windows.assign(df, col("ms")), windows, "key", ["value"], table_function
    )
    assert [row.text for row in result_df.collect()] == [
        "a 0-10: 1 x 5",
        "a 0-10: 2 x 7",
    ]
