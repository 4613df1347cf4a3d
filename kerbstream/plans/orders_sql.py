"""DuckDB reference queries for the order jobs."""

from kerbstream.plans.formats_sql import number

_EVENTS = f"""(
    SELECT seq, f[1] AS oid, f[2] AS status, f[3] AS pay_id, {number("f[4]", "[0-9]{1,10}")} AS event_time
    FROM (SELECT seq, string_split(line, ',') AS f FROM order_lines)
    WHERE event_time IS NOT NULL AND status IN ('create', 'pay'))"""

# The recursive CTE processes each order's events in sequence, tracking whether the order is open after each.
ORDER_PAYMENT_TIMEOUTS = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY oid ORDER BY event_time, seq) AS step FROM {_EVENTS}),
walk (oid, step, is_open, create_seq, create_time, pay_time) AS (
    SELECT DISTINCT oid, 0::BIGINT, false, NULL::BIGINT, 0::BIGINT, 0::BIGINT FROM numbered
    UNION ALL
    SELECT oid, step, status = 'create',
        CASE WHEN status = 'create' AND NOT still_open THEN seq ELSE create_seq END,
        CASE WHEN status = 'create' AND NOT still_open THEN event_time ELSE create_time END,
        CASE WHEN status = 'pay' AND still_open THEN event_time END
    FROM (
        SELECT e.*, w.create_seq, w.create_time, w.is_open AND e.event_time < w.create_time + 900 AS still_open
        FROM walk w JOIN numbered e ON e.oid = w.oid AND e.step = w.step + 1))
SELECT create_seq, oid, CASE WHEN max(pay_time) IS NULL THEN 'timeout' ELSE 'paid' END AS outcome,
    create_time, coalesce(max(pay_time), 0) AS pay_time
FROM walk
WHERE create_seq IS NOT NULL
GROUP BY create_seq, oid, create_time
"""

PAYMENT_RECONCILIATION = f"""
SELECT oid, min(event_time) FILTER (status = 'create') AS first_create,
    min(event_time) FILTER (status = 'pay') AS first_pay,
    count(DISTINCT pay_id) FILTER (status = 'pay') AS n_payments,
    CASE
        WHEN first_create IS NULL THEN 'no_order'
        WHEN first_pay IS NULL THEN 'unpaid'
        WHEN first_pay < first_create THEN 'early'
        WHEN first_pay < first_create + 900 THEN 'on_time'
        ELSE 'late'
    END AS verdict
FROM {_EVENTS}
GROUP BY oid
"""
