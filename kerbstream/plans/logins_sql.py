"""DuckDB reference queries for the login jobs."""

_ATTEMPTS = """(
    SELECT DISTINCT * FROM login_events
    WHERE username IS NOT NULL AND login_time IS NOT NULL AND login_type IN ('fail', 'success'))"""

LOGIN_FAILURE_MATCHES = f"""
WITH failures AS (SELECT * FROM {_ATTEMPTS} WHERE login_type = 'fail'),
longest AS (
    SELECT a.username, a.login_id AS first_id,
        list(b.login_id ORDER BY b.login_time, b.login_id) AS ids, list(b.login_time ORDER BY b.login_time) AS times
    FROM failures a JOIN failures b
        ON a.username = b.username AND b.login_time BETWEEN a.login_time AND a.login_time + 9999
    WHERE b.login_time > a.login_time OR b.login_id >= a.login_id
    GROUP BY a.username, a.login_id)
SELECT username, first_id, ids[n] AS last_id, n::INTEGER AS n_failures, ids[:n] AS login_ids, times[:n] AS login_times
FROM (SELECT *, unnest(range(3, len(ids) + 1)) AS n FROM longest)
"""

LOGIN_FAILURE_STREAKS = f"""
WITH counted AS (
    SELECT *,
        count(*) FILTER (login_type = 'success') OVER (PARTITION BY username ORDER BY login_time, login_id) AS streak,
        count(*) FILTER (login_type = 'success') OVER (PARTITION BY username) AS n_successes
    FROM {_ATTEMPTS}),
failures AS (
    SELECT *, login_time - lag(login_time, 2)
        OVER (PARTITION BY username, streak ORDER BY login_time, login_id) AS span_of_three
    FROM counted
    WHERE login_type = 'fail')
SELECT username, first(login_id ORDER BY login_time, login_id) AS first_id, count(*) AS n_failures,
    min(login_time) AS first_time, max(login_time) AS last_time, streak < n_successes AS then_succeeded
FROM failures
GROUP BY username, streak, n_successes
HAVING min(span_of_three) < 600000
"""
