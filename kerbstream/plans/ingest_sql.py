"""DuckDB reference queries for the ingest jobs."""

from kerbstream.plans.formats_sql import (
    CITIES,
    number,
    passes,
    pieces,
    parse_int,
    decode_topic_records,
    strip_quotes,
    parse_utc_timestamp,
)

TRAFFIC_FEED_PUBLISH = f"""
SELECT seq, '1' AS msg_key,
    concat_ws(chr(9), {strip_quotes("f[1]")}, {strip_quotes("f[3]")}, {strip_quotes("f[5]")}, f[7]) AS msg_value
FROM (SELECT seq, {pieces("line", ",")} AS f FROM traffic_raw)
WHERE len(f) >= 7
"""

TRAFFIC_TOPIC_INGEST = f"""
SELECT DISTINCT partition_no, offset_no, f[1] AS monitor_id, f[2] AS car_id,
    epoch_ms({parse_utc_timestamp("f[3]")}) AS event_ms, {parse_int("f[4]")} AS speed
FROM (SELECT *, string_split(text, chr(9)) AS f FROM {decode_topic_records("traffic")})
WHERE event_ms IS NOT NULL AND speed IS NOT NULL
"""

TOPIC_PASS_FEED = f"""
SELECT row_number() OVER (ORDER BY appended_at, partition_no, offset_no) AS seq, appended_at AS arrived_at,
    monitor_id, car_id, epoch_ms(event_ms)::TIMESTAMPTZ AS event_time, speed
FROM ({TRAFFIC_TOPIC_INGEST})
JOIN (SELECT DISTINCT partition_no, offset_no, appended_at FROM {decode_topic_records("traffic")})
    USING (partition_no, offset_no)
"""

DISTINCT_PASS_STREAM = f"""
SELECT min(seq) AS seq, monitor_id, car_id, event_ms, speed
FROM {passes()}
GROUP BY monitor_id, car_id, event_time, event_ms, speed
"""

SIGHTING_UNION = f"""
SELECT 'passes' AS origin, monitor_id, car_id FROM traffic_passes
UNION ALL
SELECT 'topic', split_part(text, chr(9), 1), split_part(text, chr(9), 2)
FROM {decode_topic_records("traffic")} WHERE contains(text, chr(9))
"""

SPEED_SIDE_OUTPUT = f"""
SELECT seq, CASE WHEN {number("speed_text", "[+-]?[0-9]+")} > 100 THEN 'main' ELSE 'side' END AS route,
    speed_text
FROM (SELECT seq, string_split(line, ',')[7] AS speed_text FROM traffic_raw)
"""

CITY_MINUTE_TRAFFIC = f"""
WITH passes AS (
    SELECT DISTINCT {strip_quotes("f[1]")} AS monitor_id, {strip_quotes("f[3]")} AS car_id,
        {parse_utc_timestamp(strip_quotes("f[5]"))} AS event_time, {parse_int("f[7]")} AS speed
    FROM (SELECT string_split(line, ',') AS f FROM traffic_raw)
    WHERE event_time IS NOT NULL AND speed IS NOT NULL)
SELECT coalesce(city, 'not found city') AS city, strftime(event_time, '%Y%m%d%H%M') AS minute_key,
    count(*) AS n_passes, count(DISTINCT car_id) AS n_cars, avg(speed) AS avg_speed,
    count(*) FILTER (speed > 100) AS n_overspeed
FROM passes LEFT JOIN {CITIES} USING (monitor_id)
GROUP BY ALL
"""
