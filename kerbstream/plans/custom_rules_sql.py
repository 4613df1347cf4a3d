"""DuckDB reference queries for the custom rule jobs, using their default rules."""

from kerbstream.plans.formats_sql import assign_windows, passes

MONITOR_CUSTOM_AGGREGATE = f"""
SELECT monitor_id, count(*) AS n_passes, sum(speed)::BIGINT AS speed_sum, sum(speed) / count(*) AS avg_speed
FROM {passes("monitor_id", "speed")}
GROUP BY monitor_id
"""

CAR_RUNNING_ACCUMULATOR = f"""
SELECT seq, car_id, avg(speed) OVER (PARTITION BY car_id ORDER BY seq) AS running_avg
FROM {passes("car_id", "speed")}
"""

CAR_ORDERED_FOLD = f"""
SELECT car_id, string_agg(monitor_id, ',' ORDER BY seq) AS monitors, sum(speed)::BIGINT AS speed_sum
FROM {passes("car_id", "monitor_id", "speed")}
GROUP BY car_id
"""

WINDOW_APPLY_MEDIAN = f"""
SELECT window_start_ms, window_end_ms, monitor_id, count(*) AS n_passes, median(speed::DOUBLE) AS median_speed
FROM {assign_windows(passes("monitor_id", "speed"), "arrived_ms", 10_000)}
GROUP BY ALL
"""

COUNTDOWN_ITERATION = f"""
SELECT seq, speed AS start_value, least(speed, 0) AS final_value, greatest(speed, 1) AS n_steps
FROM {passes("speed")}
"""
