"""DuckDB reference queries for the flow jobs."""

from kerbstream.plans.formats_sql import assign_windows, passes, decode_topic_records

MONITOR_RUNNING_FLOW = f"""
SELECT seq, monitor_id, row_number() OVER (PARTITION BY monitor_id ORDER BY seq) AS flow
FROM {passes("monitor_id")}
"""

MONITOR_MINUTE_FLOW = f"""
SELECT monitor_id, strftime(event_time, '%Y%m%d%H%M') AS minute_key, count(*) AS flow
FROM {passes("monitor_id", "event_time")}
GROUP BY ALL
"""

MONITOR_FLOW_CELLS = f"""
SELECT row_key, 'count' AS col_family, qualifier,
    (sum(count(*)) OVER (PARTITION BY row_key ORDER BY qualifier))::BIGINT AS running_total
FROM (
    SELECT DISTINCT partition_no, offset_no, string_split(text, chr(9))[1] AS row_key,
        strftime(appended_at, '%Y%m%d%H%M') AS qualifier
    FROM {decode_topic_records("traffic")})
WHERE row_key <> ''
GROUP BY row_key, qualifier
"""

MONITOR_WINDOW_FLOW = f"""
SELECT window_start_ms, window_end_ms, monitor_id, count(*) AS flow
FROM {assign_windows(passes("monitor_id"), "arrived_ms", 10_000)}
GROUP BY ALL
"""

BUSIEST_MONITORS = f"""
SELECT window_start_ms, window_end_ms,
    (row_number() OVER (PARTITION BY window_start_ms ORDER BY count(*) DESC, monitor_id))::INTEGER AS flow_rank,
    monitor_id, count(*) AS flow
FROM {assign_windows(passes("monitor_id"), "arrived_ms", 1_800_000, 10_000)}
GROUP BY window_start_ms, window_end_ms, monitor_id
QUALIFY flow_rank <= 10
"""

ROLLING_YEAR_FLOW = f"""
SELECT window_end_ms AS tick_end_ms, count(*) AS tick_flow,
    (sum(count(*)) OVER (ORDER BY window_end_ms RANGE {365 * 86_400_000 - 1} PRECEDING))::BIGINT AS year_flow
FROM {assign_windows(passes("event_time"), "event_ms", 10_000)}
GROUP BY window_end_ms
"""
