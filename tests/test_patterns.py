"""Check event pattern matching on out-of-order input against sequential Python implementations."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from kerbstream.operators.patterns import (
    ID,
    KEY,
    TIME,
    find_bursts,
    match_responses,
    find_streaks,
)
from kerbstream.operators.revisions import match_with_retractions
from kerbstream.sources.generated import create_literal_df
from kerbstream.streaming.carry import FULL_TABLE_STATE
from tests.support import assert_same_rows, flat, collect_rows, run_in_batches

SCHEMA = f"{KEY} string, {TIME} bigint, {ID} bigint, flag boolean"
LIMIT_MS = 10
LIMIT = f"{LIMIT_MS} milliseconds"

_random = random.Random(6)
EVENTS = [
    (
        _random.choice("aaaabbcde"),
        position - _random.choice([0, 0, 1, 2, 6]),
        event_id,
        _random.random() < 0.2,
    )
    for position, event_id in enumerate(_random.sample(range(-200, 200), 400))
]
BATCHES = [EVENTS[:100], EVENTS[100:104], EVENTS[104:250], EVENTS[250:]]
BATCHES_WITH_DUPLICATES = [
    EVENTS[:100] * 2,
    EVENTS[95:104],
    EVENTS[100:250],
    EVENTS[245:],
]


def group_events_by_key():
    return [
        (key, [event[1:] for event in events])
        for key, events in groupby(sorted(EVENTS), lambda event: event[0])
    ]


def run_event_time_stream(spark, tmp_path, process_batch, batches=BATCHES):
    return run_in_batches(
        spark,
        tmp_path,
        batches,
        SCHEMA,
        process_batch,
        col(TIME),
        slack="6 milliseconds",
    )


@pytest.mark.parametrize(
    ("min_events", "has_breaks", "nested"),
    [(1, False, True), (4, False, False), (3, True, True)],
)
def test_bursts(spark, tmp_path, min_events, has_breaks, nested):
    expected = []
    for key, events in group_events_by_key():
        for end in range(1, len(events) + 1):
            candidates = (events[start:end] for start in range(end - min_events + 1))
            within_limit = (
                burst for burst in candidates if burst[-1][0] - burst[0][0] < LIMIT_MS
            )
            matches = [
                burst
                for burst in within_limit
                if not (has_breaks and any(event[2] for event in burst))
            ]
            expected += [
                (key, [event[:2] for event in burst])
                for burst in (matches if nested else matches[:1])
            ]

    def process_batch(rows, carry):
        return find_bursts(
            rows,
            min_events,
            LIMIT,
            carry,
            is_break=col("flag") if has_breaks else None,
            nested=nested,
        )

    assert_same_rows(
        flat(
            run_event_time_stream(
                spark, tmp_path, process_batch, BATCHES_WITH_DUPLICATES
            )
        ),
        expected,
    )


@pytest.mark.parametrize("min_events", [1, 4])
def test_streaks(spark, tmp_path, min_events):
    expected = []
    for key, events in group_events_by_key():
        for streak in (
            list(group)
            for is_break, group in groupby(events, lambda event: event[2])
            if not is_break
        ):
            if any(
                last[0] - first[0] < LIMIT_MS
                for first, last in zip(streak, streak[min_events - 1 :])
            ):
                expected.append(
                    (
                        key,
                        streak[0][1],
                        len(streak),
                        streak[0][0],
                        streak[-1][0],
                        streak[-1] != events[-1],
                    )
                )

    def process_batch(rows, carry):
        return find_streaks(
            rows.withColumnRenamed("flag", "is_break"), min_events, LIMIT, carry
        )

    assert_same_rows(
        flat(
            run_event_time_stream(
                spark, tmp_path, process_batch, BATCHES_WITH_DUPLICATES
            )
        ),
        expected,
    )


def find_deadlines(rows, carry):
    return match_responses(rows.withColumnRenamed("flag", "is_answer"), LIMIT, carry)


def test_match_responses(spark, tmp_path):
    expected = []
    for key, events in group_events_by_key():
        request = None
        for event_ms, event_id, is_response in events:
            is_pending = (
                request is not None
                and request[3] is None
                and event_ms < request[2] + LIMIT_MS
            )
            if is_response and is_pending:
                request[3] = event_ms
            elif not is_response and not is_pending:
                expected.append(request := [key, event_id, event_ms, None])
    assert_same_rows(
        flat(run_event_time_stream(spark, tmp_path, find_deadlines)), expected
    )


def test_idle_key_times_out_when_other_keys_advance_watermark(spark, tmp_path):
    batches = [
        [("quiet", 0, 1, False)],
        [("other", 15, 2, True)],
        [("other", 16, 3, True)],
        [],
    ]
    assert run_event_time_stream(spark, tmp_path, find_deadlines, batches) == [
        [],
        [],
        [("quiet", 1, 0, None)],
        [],
    ]


def test_response_deadline_is_exclusive(spark):
    events = [
        ("in time", 0, 1, False),
        ("in time", 9, 2, True),
        ("late", 0, 3, False),
        ("late", 10, 4, True),
    ]
    result_df = match_responses(
        create_literal_df(spark, events, SCHEMA).withColumnRenamed("flag", "is_answer"),
        LIMIT,
    )
    assert sorted(collect_rows(result_df)) == [
        ("in time", 1, 0, 9),
        ("late", 3, 0, None),
    ]


def test_retractions_correct_bursts_when_break_events_arrive_late(spark, tmp_path):
    def find_matches(rows, carry):
        return find_bursts(rows, 3, LIMIT, carry, is_break=col("flag"))

    def process_batch(rows, carry):
        matches_df, retractions_df = match_with_retractions(
            rows, lambda events_df: find_matches(events_df, carry), carry
        )
        retracted.extend([] if retractions_df is None else collect_rows(retractions_df))
        return matches_df

    retracted = []
    shuffled = random.Random(1).sample(EVENTS, len(EVENTS))
    emitted = flat(
        run_event_time_stream(
            spark,
            tmp_path,
            process_batch,
            [shuffled[:250], shuffled[200:390], shuffled[390:], []],
        )
    )
    expected = collect_rows(
        find_matches(create_literal_df(spark, EVENTS, SCHEMA), FULL_TABLE_STATE)
    )
    assert retracted and Counter(map(repr, emitted)) == Counter(
        map(repr, expected + retracted)
    )
