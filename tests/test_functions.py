from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, unix_seconds

from kerbstream.functions import text, times
from kerbstream.operators.records import rejected
from kerbstream.plans.formats import CALL_RECORD
from kerbstream.sources.generated import create_literal_df
from tests.support import collect_rows


def evaluate(spark, function, values, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.split_pieces,
            {
                " a  b  ": ["", "a", "", "b"],
                "": [""],
                "  ": [],
                "a\t": ["a\t"],
                None: None,
            },
        ),
        (
            text.lines_of,
            {
                "a\r\nb\rc\n": ["a", "b\rc"],
                "": [],
                "\n": [""],
                "a\n\n": ["a", ""],
                None: None,
            },
        ),
        (
            text.trim_controls,
            {"\x00\t a b\r\n": "a b", "\xa0a\x7f": "\xa0a\x7f", " ": ""},
        ),
        (
            text.to_int,
            {
                "+007": 7,
                "-1": -1,
                "1234567890": None,
                " 1": None,
                "1\n": None,
                "1.0": None,
                "٣": None,
            },
        ),
        (
            text.to_long,
            {str(2**63 - 1): 2**63 - 1, str(2**63): None, "0" * 30 + "5": 5, "": None},
        ),
        (
            text.to_double,
            {"-1.50": -1.5, "7": 7.0, "7.": None, ".5": None, "1e3": None, "NaN": None},
        ),
        (text.to_epoch_ms, {"9" * 13: 10**13 - 1, "9" * 14: None, "+1": None}),
        (
            lambda value: unix_seconds(times.parse_utc(value)),
            {
                "1970-01-01 00:00:01": 1,
                "2024-02-29 00:00:00": 1_709_164_800,
                "2025-02-29 00:00:00": None,
                "2025-01-01 23:59:60": None,
                "0000-01-01 00:00:00": None,
                "2025-01-01 00:00:00 ": None,
            },
        ),
    ],
)
def test_edge_cases(spark, function, cases):
    assert evaluate(spark, function, cases) == list(cases.values())


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("a |\\😀"), min_size=20), st.sampled_from(" |\\"))
def test_split_round_trips_except_for_trailing_separators(spark, texts, separator):
    token_lists = evaluate(
        spark, lambda value: text.split_pieces(value, separator), texts
    )
    assert [separator.join(tokens) for tokens in token_lists] == [
        original.rstrip(separator) for original in texts
    ]
    assert not any(separator in token for tokens in token_lists for token in tokens)


def test_time_keys_use_utc_across_session_dst_transitions(spark):
    days = [
        datetime(2025, 3, 9, tzinfo=UTC),
        datetime(2025, 11, 2, tzinfo=UTC),
        datetime(1969, 12, 31, tzinfo=UTC),
    ]
    timestamps = [
        day.replace(hour=hour, minute=40, second=59, microsecond=1)
        for day in days
        for hour in range(8)
    ]
    assert evaluate(spark, times.minute_key, timestamps, "timestamp") == [
        f"{ts:%Y%m%d%H%M}" for ts in timestamps
    ]
    assert evaluate(spark, times.hour_bucket, timestamps, "timestamp") == [
        f"{ts:%Y-%m-%d--%H}" for ts in timestamps
    ]


def test_duration_parsing():
    assert [
        times.duration_to_ms(duration)
        for duration in ("1 millisecond", "0 seconds", "30 minutes")
    ] == [1, 0, 1_800_000]
    for invalid_duration in ("10", "-1 second", "1.5 hours", "1 month"):
        with pytest.raises(ValueError, match="expected a duration"):
            times.duration_to_ms(invalid_duration)


def test_rejected_line_reports_first_parse_error(spark):
    # Synthetic call records, deliberately malformed.
    lines = [
        (None,),
        ("s,1,2",),
        ("s,1,2,busy,soon,x",),
        ("s,1,2,busy,5,1.5",),
        ("s,1,2,busy, 5 ,1,extra",),
    ]
    reasons = collect_rows(
        rejected(CALL_RECORD.parse(create_literal_df(spark, lines, "line string")))
    )
    assert reasons == [
        ("no text",),
        ("too few fields",),
        ("bad call_time",),
        ("bad duration",),
    ]
