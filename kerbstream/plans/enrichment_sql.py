"""DuckDB reference queries for the enrichment jobs."""

from kerbstream.plans.formats_sql import (
    LATEST_CITY_ENTRIES,
    pieces,
    parse_int,
    decode_topic_records,
)
from kerbstream.plans.speed_sql import CAR_SPEED_JUMPS

_OWNER_ENTRIES = (
    "(SELECT * FROM car_owners WHERE car_id IS NOT NULL AND owner_name IS NOT NULL)"
)

_PASSES_WITH_OWNER = f"""(
    SELECT p.seq, p.car_id, coalesce(o.owner_name, 'not found name') AS owner_name
    FROM traffic_passes p
    ASOF LEFT JOIN (
        SELECT car_id, loaded_at, arg_max(owner_name, seq) AS owner_name FROM {_OWNER_ENTRIES} GROUP BY ALL
    ) o ON p.car_id = o.car_id AND p.arrived_at >= o.loaded_at)"""

OWNER_LOOKUP_STATIC = f"""
SELECT seq, car_id, coalesce(owner_name, 'not found name') AS owner_name
FROM traffic_passes
LEFT JOIN (SELECT car_id, arg_max(owner_name, seq) AS owner_name FROM {_OWNER_ENTRIES} GROUP BY ALL)
    USING (car_id)
"""

CITY_LOOKUP_INT_KEY = f"""
SELECT seq, monitor_no, coalesce(city, 'not found city') AS city
FROM (SELECT seq, {parse_int("monitor_id")} AS monitor_no FROM traffic_passes)
LEFT JOIN (
    SELECT {parse_int("monitor_id")} AS monitor_no, arg_max(city, seq) AS city
    FROM {LATEST_CITY_ENTRIES}
    GROUP BY ALL
) USING (monitor_no)
"""

CITY_LOOKUP_REFRESHING = """
SELECT p.seq, p.monitor_id, coalesce(c.city, 'not found city') AS city
FROM traffic_passes p
ASOF LEFT JOIN (
    SELECT monitor_id, loaded_at, arg_max(city, seq) AS city
    FROM city_snapshots
    WHERE city IS NOT NULL
    GROUP BY ALL
) c ON p.monitor_id = c.monitor_id AND p.arrived_at >= c.loaded_at
"""

CITY_LOOKUP_CONFIG_STREAM = f"""
SELECT p.seq, p.monitor_id, coalesce(c.city, 'not found city') AS city
FROM traffic_passes p
ASOF LEFT JOIN (
    SELECT f[1] AS monitor_id, appended_at, arg_max(f[2], (partition_no, offset_no)) AS city
    FROM (SELECT *, {pieces("text")} AS f FROM {decode_topic_records("city_config")})
    WHERE len(f) >= 2
    GROUP BY ALL
) c ON p.monitor_id = c.monitor_id AND p.arrived_at >= c.appended_at
"""

OWNER_LOOKUP_WATCHED_FILE = f"""
SELECT 'loaded' AS kind, seq, car_id, owner_name FROM {_OWNER_ENTRIES}
UNION ALL
SELECT 'lookup', * FROM {_PASSES_WITH_OWNER}
"""

OWNER_SPEEDING_REPORT = f"""
SELECT owner_name, count(DISTINCT car_id) AS n_cars, count(*) AS n_passes,
    count(*) FILTER (speed > 100) AS n_overspeed, count(*) FILTER (is_jump) AS n_jumps, max(speed) AS max_speed
FROM ({CAR_SPEED_JUMPS}) JOIN {_PASSES_WITH_OWNER} USING (seq, car_id)
GROUP BY owner_name
"""
