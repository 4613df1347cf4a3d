"""DuckDB reference queries for the route jobs."""

from kerbstream.plans.formats_sql import CITIES, passes

_STOPS = passes("car_id", "monitor_id", "event_time")

_MOVES = f"""(
    SELECT seq, car_id, event_time, monitor_id AS from_monitor, lead(monitor_id) OVER route AS to_monitor,
        (lead(epoch_us(event_time)) OVER route - epoch_us(event_time)) / 1e6 AS seconds
    FROM {_STOPS}
    WHERE car_id <> 'UNREAD'
    WINDOW route AS (PARTITION BY car_id ORDER BY event_time, seq)
    QUALIFY from_monitor <> to_monitor AND seconds <= 1800)"""

CAR_TRAJECTORY = f"""
SELECT car_id, count(*) AS n_passes, string_agg(monitor_id || chr(9), '' ORDER BY event_time, seq) AS route
FROM {_STOPS}
GROUP BY car_id
"""

CAR_TRIPS = f"""
WITH gaps AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time))
        OVER (PARTITION BY car_id ORDER BY event_time, seq) AS gap_us
    FROM {_STOPS}
    WHERE car_id <> 'UNREAD'),
trips AS (
    SELECT *, count(*) FILTER (gap_us > 1800000000) OVER (PARTITION BY car_id ORDER BY event_time, seq) AS trip
    FROM gaps)
SELECT car_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms,
    first(monitor_id ORDER BY event_time, seq) AS first_monitor,
    last(monitor_id ORDER BY event_time, seq) AS last_monitor,
    count(*) AS n_passes, avg(speed) AS avg_speed
FROM trips
GROUP BY car_id, trip
"""

CITY_TRIP_MATRIX = f"""
SELECT coalesce(origin.city, 'not found city') AS from_city, coalesce(goal.city, 'not found city') AS to_city,
    count(*) AS n_trips, count(DISTINCT car_id) AS n_cars, avg(end_ms - start_ms) / 1000 AS avg_seconds
FROM ({CAR_TRIPS})
LEFT JOIN {CITIES} origin ON first_monitor = origin.monitor_id
LEFT JOIN {CITIES} goal ON last_monitor = goal.monitor_id
GROUP BY ALL
"""

ROAD_LINK_TIMES = f"""
SELECT from_monitor, to_monitor, count(*) AS n_moves, count(DISTINCT car_id) AS n_cars,
    avg(seconds) AS avg_seconds, median(seconds) AS median_seconds
FROM {_MOVES}
GROUP BY ALL
"""

IMPLAUSIBLE_MOVES = f"""
WITH links AS ({ROAD_LINK_TIMES})
SELECT seq, car_id, from_monitor, to_monitor, seconds, median_seconds
FROM {_MOVES} JOIN links USING (from_monitor, to_monitor)
WHERE n_moves >= 5 AND seconds * 3 < median_seconds
"""

MONITOR_HOPS = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT from_monitor, to_monitor FROM {_MOVES}),
reached (monitor_id, hops) USING KEY (monitor_id) AS (
    SELECT '001', 0
    UNION ALL
    SELECT DISTINCT to_monitor, hops + 1
    FROM reached JOIN links ON monitor_id = from_monitor
    WHERE to_monitor NOT IN (SELECT monitor_id FROM recurring.reached))
SELECT monitor_id, hops FROM reached
"""

NEXT_MONITOR_MODEL = f"""
WITH model AS (
    SELECT from_monitor, to_monitor AS predicted_monitor
    FROM {_MOVES}
    WHERE event_time < TIMESTAMPTZ '2025-04-01 01:00:00+00'
    GROUP BY from_monitor, to_monitor
    QUALIFY row_number() OVER (PARTITION BY from_monitor ORDER BY count(*) DESC, to_monitor) = 1)
SELECT seq, from_monitor, to_monitor AS actual_monitor, predicted_monitor
FROM {_MOVES} LEFT JOIN model USING (from_monitor)
WHERE event_time >= TIMESTAMPTZ '2025-04-01 01:00:00+00'
"""
