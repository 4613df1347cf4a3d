"""DuckDB reference queries for the speed jobs."""

from kerbstream.plans.formats_sql import assign_windows, passes

_SIGHTINGS = passes("car_id", "speed")
_SPEED_RANK = (
    "row_number() OVER (PARTITION BY window_start_ms ORDER BY speed, seq) AS speed_rank"
)
_EXTREMES = """window_start_ms, window_end_ms,
    arg_min(car_id, (speed, seq)) AS slowest_car, min(speed) AS min_speed,
    arg_max(car_id, (speed, seq)) AS fastest_car, max(speed) AS max_speed"""

CAR_SLIDING_AVG_SPEED = f"""
SELECT window_start_ms, window_end_ms, car_id, count(*) AS n_passes, sum(speed) / count(*) AS avg_speed
FROM {assign_windows(_SIGHTINGS, "arrived_ms", 1_800_000, 10_000)}
GROUP BY ALL
"""

CAR_WINDOW_AVG_SPEED = f"""
SELECT window_start_ms, window_end_ms, car_id, count(*) AS n_passes, sum(speed) / count(*) AS avg_speed
FROM {assign_windows(_SIGHTINGS, "arrived_ms", 10_000)}
GROUP BY ALL
"""

WINDOW_SPEED_ORDER = f"""
SELECT seq, window_start_ms, window_end_ms, car_id, speed, {_SPEED_RANK}
FROM {assign_windows(_SIGHTINGS, "arrived_ms", 10_000)}
"""

SLIDING_SPEED_RANKING = f"""
SELECT window_start_ms, {_SPEED_RANK}, car_id, speed
FROM {assign_windows(_SIGHTINGS, "arrived_ms", 1_800_000, 5_000)}
"""

WINDOW_SPEED_EXTREMES = f"SELECT {_EXTREMES} FROM {assign_windows(_SIGHTINGS, 'arrived_ms', 10_000)} GROUP BY ALL"

SLIDING_SPEED_EXTREMES = f"""
SELECT {_EXTREMES} FROM {assign_windows(_SIGHTINGS, "arrived_ms", 1_800_000, 5_000)} GROUP BY ALL
"""

CAR_SPEED_JUMPS = f"""
SELECT seq, car_id, speed, lag(speed) OVER (PARTITION BY car_id ORDER BY seq) AS previous_speed,
    coalesce(previous_speed <> 0 AND speed::BIGINT - previous_speed > 30, false) AS is_jump
FROM {_SIGHTINGS}
"""

CAR_RUNNING_SPEED_SUM = f"""
SELECT seq, car_id, (sum(speed) OVER (PARTITION BY car_id ORDER BY seq))::BIGINT AS speed_sum
FROM {_SIGHTINGS}
"""

OVERSPEED_DELAYED_WARNINGS = f"""
SELECT DISTINCT car_id, arrived_ms + 2000 AS warn_ms FROM {_SIGHTINGS} WHERE speed > 100
"""

CAR_FIVE_PASS_AVG_SPEED = f"""
SELECT car_id, group_no, max(seq) AS last_seq, sum(speed) / 5 AS avg_speed
FROM (SELECT *, (row_number() OVER (PARTITION BY car_id ORDER BY seq) + 4) // 5 AS group_no FROM {_SIGHTINGS})
GROUP BY ALL
HAVING count(*) = 5
"""

FIVE_PASS_GROUPS = f"""
SELECT group_no, string_agg(car_id, '|' ORDER BY seq) AS car_ids, sum(speed)::BIGINT AS speed_sum
FROM (SELECT *, (row_number() OVER (ORDER BY seq) + 4) // 5 AS group_no FROM {_SIGHTINGS})
GROUP BY group_no
HAVING count(*) = 5
"""

SPEED_FLOW_MODEL = f"""
WITH points AS (
    SELECT monitor_id, count(*) AS x, avg(speed) AS y
    FROM {passes("monitor_id", "event_time", "speed")}
    GROUP BY monitor_id, date_trunc('minute', event_time)),
lines AS (
    SELECT monitor_id, count(*) AS n_minutes, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM points
    GROUP BY monitor_id
    HAVING count(*) >= 10 AND count(DISTINCT x) > 1)
SELECT monitor_id, n_minutes, intercept, slope, sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
FROM points JOIN lines USING (monitor_id)
GROUP BY ALL
"""
