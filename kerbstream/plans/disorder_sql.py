"""DuckDB reference queries for the jobs on out-of-order feeds."""

from kerbstream.plans.formats_sql import (
    WINDOW_IS_OPEN,
    assign_windows,
    number,
    passes,
    pieces,
    with_watermark,
)

_TICKS = passes("monitor_id", "event_time")

_TIMESTAMPED_LINES = f"""(
    SELECT seq, {number("f[1]", "[0-9]{1,13}")} AS event_ms, f[2:] AS words
    FROM (SELECT seq, {pieces("line")} AS f FROM timed_lines)
    WHERE event_ms IS NOT NULL)"""

_PAYLOAD_LINES = assign_windows(
    with_watermark(
        f"(SELECT * FROM {_TIMESTAMPED_LINES} WHERE len(words) > 0)", "event_ms", 2_000
    ),
    "event_ms",
    5_000,
)

_TICKS_WITH_PUNCTUATED_WATERMARK = with_watermark(
    f"(SELECT *, max(event_ms) OVER (ORDER BY seq) AS newest_ms FROM {_TICKS})",
    "CASE WHEN monitor_id = '001' THEN greatest(newest_ms, 0) END",
    3_000,
)

_TICKS_WITH_MARKER_TIME_WATERMARK = with_watermark(
    _TICKS, "CASE WHEN monitor_id = '001' THEN greatest(event_ms, 0) END", 3_000
)


def _build_word_count_sql(size: int, delay: int) -> str:
    lines = assign_windows(
        with_watermark(_TIMESTAMPED_LINES, "event_ms", delay), "event_ms", size
    )
    return f"""
    SELECT window_start_ms, window_end_ms, word, count(*) AS n
    FROM (SELECT *, unnest(words) AS word FROM {lines} WHERE {WINDOW_IS_OPEN})
    GROUP BY ALL
    """


EVENT_TIME_WORD_COUNT = _build_word_count_sql(size=3_000, delay=1)

OUT_OF_ORDER_WORD_COUNT = _build_word_count_sql(size=10_000, delay=3_000)

ALLOWED_LATENESS_FIRINGS = f"""
WITH kept AS (
    SELECT *, NOT {WINDOW_IS_OPEN} AS is_update,
        row_number() OVER (PARTITION BY window_start_ms ORDER BY seq) AS n_lines
    FROM {_PAYLOAD_LINES}
    WHERE coalesce(watermark_ms < window_end_ms - 1 + 3000, true)
    QUALIFY is_update OR seq = max(seq) OVER (PARTITION BY window_start_ms, is_update))
SELECT window_start_ms, window_end_ms, row_number() OVER (PARTITION BY window_start_ms ORDER BY seq) AS firing_no,
    is_update, n_lines, seq AS last_seq
FROM kept
"""

LATE_LINE_SIDE_OUTPUT = f"""
SELECT seq, event_ms, words[1] AS payload, window_start_ms, watermark_ms
FROM {_PAYLOAD_LINES}
WHERE watermark_ms >= window_end_ms - 1 + 3000
"""

MARKER_WATERMARK_FLOW = f"""
SELECT window_start_ms, window_end_ms, monitor_id, count(*) AS flow
FROM {assign_windows(_TICKS_WITH_PUNCTUATED_WATERMARK, "event_ms", 10_000)}
WHERE {WINDOW_IS_OPEN}
GROUP BY ALL
"""

MARKER_OWN_WATERMARK_TICKS = f"""
SELECT window_start_ms, window_end_ms, monitor_id, string_agg(monitor_id, ',') AS joined_ids,
    sum(event_ms)::BIGINT AS time_sum
FROM {assign_windows(_TICKS_WITH_MARKER_TIME_WATERMARK, "event_ms", 5_000)}
WHERE {WINDOW_IS_OPEN}
GROUP BY ALL
"""

WATERMARK_DELAY_PROFILE = f"""
SELECT monitor_id, delay_ms, count(*) AS n_passes,
    count(*) FILTER (watermark_ms - delay_ms >= window_end_ms - 1) AS n_lost
FROM (
    SELECT *, unnest([1, 2000, 3000, 5000, 10000, 60000])::BIGINT AS delay_ms
    FROM {assign_windows(with_watermark(_TICKS, "event_ms", 0), "event_ms", 10_000)})
GROUP BY ALL
"""
