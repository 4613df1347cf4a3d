"""DuckDB reference queries for the call record jobs."""

from kerbstream.plans.formats_sql import (
    WINDOW_IS_OPEN,
    assign_windows,
    number,
    parse_int,
    trim_control_chars,
    with_watermark,
)

CALL_RECORD_LOAD = f"""
SELECT seq, f[1] AS sid, f[2] AS call_out, f[3] AS call_in, f[4] AS call_type,
    {number("f[5]", "[0-9]{1,13}")} AS call_time, ({parse_int("f[6]")})::BIGINT AS duration
FROM (SELECT seq, [{trim_control_chars("field")} FOR field IN string_split(line, ',')] AS f FROM call_lines)
WHERE call_time IS NOT NULL AND duration IS NOT NULL
"""

_WATERMARKED_CALLS = with_watermark(f"({CALL_RECORD_LOAD})", "call_time", 2_000)

SUCCESSFUL_CALLS = f"""
SELECT seq, sid, call_out, call_in, call_type FROM ({CALL_RECORD_LOAD}) WHERE call_type = 'success'
"""

STATION_CALL_COUNTS = f"""
SELECT sid, count(*) AS n_calls, count(*) FILTER (call_type = 'success') AS n_successful
FROM ({CALL_RECORD_LOAD})
GROUP BY sid
"""

STATION_CALL_CHANGELOG = f"""
WITH counts AS (SELECT seq, sid, row_number() OVER (PARTITION BY sid ORDER BY seq) AS n FROM ({SUCCESSFUL_CALLS}))
SELECT seq, true AS is_add, sid, n AS n_successful FROM counts
UNION ALL
SELECT seq, false, sid, n - 1 FROM counts WHERE n > 1
"""

STATION_TUMBLING_CALLS = f"""
SELECT window_start_ms, window_end_ms, sid, count(*) AS n_calls, sum(duration)::BIGINT AS total_duration
FROM {assign_windows(_WATERMARKED_CALLS, "call_time", 5_000)}
WHERE call_type = 'success' AND {WINDOW_IS_OPEN}
GROUP BY ALL
"""

STATION_HOPPING_DURATION = f"""
SELECT window_start_ms, window_end_ms, sid, sum(duration)::BIGINT AS total_duration
FROM {assign_windows(_WATERMARKED_CALLS, "call_time", 10_000, 5_000)}
WHERE call_type = 'success' AND {WINDOW_IS_OPEN}
GROUP BY ALL
"""

STATION_PEAK_CALLS = f"""
WITH calls AS MATERIALIZED (SELECT * FROM ({CALL_RECORD_LOAD}) WHERE call_type = 'success' AND duration > 0)
SELECT starts.sid, count(*) AS peak_calls, starts.call_time AS peak_ms
FROM (SELECT DISTINCT sid, call_time FROM calls) starts
JOIN calls ON starts.sid = calls.sid
    AND starts.call_time BETWEEN calls.call_time AND calls.call_time + duration * 1000 - 1
GROUP BY starts.sid, starts.call_time
QUALIFY row_number() OVER (PARTITION BY starts.sid ORDER BY peak_calls DESC, peak_ms) = 1
"""

CALLER_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT unnest([call_out, call_in]) AS a, unnest([call_in, call_out]) AS b
    FROM ({SUCCESSFUL_CALLS})
    WHERE call_out <> '' AND call_in <> ''),
labels (phone_number, group_id) USING KEY (phone_number) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.group_id)
    FROM labels changed
    JOIN links ON changed.phone_number = a
    JOIN recurring.labels known ON known.phone_number = b
    WHERE changed.group_id < known.group_id
    GROUP BY b)
SELECT phone_number, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
"""
