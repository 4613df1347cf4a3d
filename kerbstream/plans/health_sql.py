"""DuckDB reference queries for the feed health jobs."""

from kerbstream.plans.formats_sql import (
    parse_double,
    number,
    passes,
    parse_int,
    trim_control_chars,
    strip_quotes,
    parse_utc_timestamp,
)

MONITOR_SILENCES = f"""
WITH gaps AS (
    SELECT *, epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER in_time AS gap_us,
        lag(arrived_ms) OVER in_time AS from_ms, row_number() OVER in_time AS pass_no
    FROM {passes("monitor_id")}
    WINDOW in_time AS (PARTITION BY monitor_id ORDER BY arrived_at, seq))
SELECT monitor_id, from_ms, arrived_ms AS until_ms,
    pass_no - lag(pass_no, 1, 1) OVER (PARTITION BY monitor_id ORDER BY pass_no) AS n_passes_before
FROM gaps
WHERE gap_us > 900000000
"""

TOPIC_OFFSET_GAPS = """
SELECT topic, partition_no,
    lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) + 1 AS first_missing,
    offset_no - 1 AS last_missing
FROM topic_records
QUALIFY first_missing <= last_missing
"""


def _verdicts(feed: str, separator: str, n_fields: int, **field_exprs: str) -> str:
    null_checks = " ".join(
        f"WHEN {expr} IS NULL THEN 'bad {name}'" for name, expr in field_exprs.items()
    )
    return f"""
    SELECT '{feed}' AS feed,
        CASE WHEN f IS NULL THEN 'no text' WHEN len(f) < {n_fields} THEN 'too few fields' {null_checks} ELSE 'valid' END
            AS verdict,
        count(*) AS n_lines, min(seq) AS first_seq
    FROM (SELECT seq, string_split(line, '{separator}') AS f FROM {feed})
    GROUP BY ALL
    """


REJECTED_LINE_SUMMARY = " UNION ALL ".join(
    [
        _verdicts(
            "traffic_raw",
            ",",
            7,
            event_time=parse_utc_timestamp(strip_quotes("f[5]")),
            speed=parse_int("f[7]"),
        ),
        _verdicts(
            "call_lines",
            ",",
            6,
            call_time=number(trim_control_chars("f[5]"), "[0-9]{1,13}"),
            duration=parse_int(trim_control_chars("f[6]")),
        ),
        _verdicts("order_lines", ",", 4, time=number("f[4]", "[0-9]{1,10}")),
        _verdicts(
            "score_lines",
            " ",
            3,
            person_id=parse_int("f[1]"),
            score=parse_double("f[3]"),
        ),
    ]
)
