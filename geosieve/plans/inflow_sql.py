"""Reference SQL (DuckDB dialect) for the inflow-monitoring queries with the default run date.

Run date 2024-04-01 with a 30-day lookback: the calendar is 2024-03-02 .. 2024-03-31. The
views are named after the input tables (``listing``, ``feed_registry``, ``ledger_lines``).
"""

from __future__ import annotations

FIRST_DAY = "DATE '2024-03-02'"
LAST_DAY = "DATE '2024-03-31'"

OBJECTS = """
objects AS (
    SELECT bucket, key, max(size_bytes) AS size_bytes, max(last_modified) AS last_modified
    FROM listing GROUP BY bucket, key
)"""

ATTRIBUTED = f"""
WITH {OBJECTS},
keyed AS (
    SELECT o.bucket, o.key, o.size_bytes, o.last_modified, r.vendor_id, r.prefix,
           substr(o.key, length(r.prefix) + 1, 10) AS day_text
    FROM objects o JOIN feed_registry r ON o.bucket = r.bucket
    WHERE starts_with(o.key, r.prefix)
),
attributed AS (
    SELECT bucket, key, size_bytes, vendor_id, last_modified,
           CAST(try_strptime(day_text, '%Y/%m/%d') AS DATE) AS delivery_date
    FROM keyed
    WHERE regexp_full_match(day_text, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}')
      AND CAST(try_strptime(day_text, '%Y/%m/%d') AS DATE) BETWEEN {FIRST_DAY} AND {LAST_DAY}
),
calendar AS (
    SELECT v.vendor_id, CAST(d.day AS DATE) AS delivery_date
    FROM (SELECT DISTINCT vendor_id FROM feed_registry) v,
         generate_series({FIRST_DAY}, {LAST_DAY}, INTERVAL 1 DAY) AS d(day)
),
ledger AS (
    SELECT c.delivery_date, c.vendor_id, CAST(count(a.key) AS BIGINT) AS total_files,
           CAST(coalesce(sum(a.size_bytes), 0) AS BIGINT) AS total_size
    FROM calendar c LEFT JOIN attributed a ON a.vendor_id = c.vendor_id AND a.delivery_date = c.delivery_date
    GROUP BY c.delivery_date, c.vendor_id
),
baseline AS (
    SELECT vendor_id,
           max(CASE WHEN delivery_date = {LAST_DAY} THEN total_size END) AS recent_size,
           avg(CASE WHEN delivery_date < {LAST_DAY} THEN total_size END) AS baseline_mean,
           stddev_samp(CASE WHEN delivery_date < {LAST_DAY} THEN total_size END) AS baseline_std
    FROM ledger GROUP BY vendor_id
),
anomalies AS (
    SELECT *, CASE WHEN recent_size < baseline_mean - 3 * baseline_std THEN 'alert'
                   WHEN recent_size = 0 THEN 'warning' END AS severity
    FROM baseline
)"""


def _readable(x: str) -> str:
    """Byte count as ``512.0 B`` .. ``1.0 YB`` with half-to-even rounding at one decimal."""
    power = (
        f"(CASE WHEN {x} >= 1152921504606846976 THEN 6 WHEN {x} >= 1125899906842624 THEN 5 "
        f"WHEN {x} >= 1099511627776 THEN 4 WHEN {x} >= 1073741824 THEN 3 WHEN {x} >= 1048576 THEN 2 "
        f"WHEN {x} >= 1024 THEN 1 ELSE 0 END)"
    )
    units = "['B', 'KB', 'MB', 'GB', 'TB', 'PB', 'EB', 'ZB', 'YB']"
    value = f"round_even({x} / pow(1024, {power}), 1)"
    return f"(CASE WHEN {x} = 0 THEN '' ELSE printf('%.1f %s', {value}, {units}[{power} + 1]) END)"


def _message(vendor: str, severity: str, recent: str) -> str:
    return (
        f"(CASE WHEN {severity} = 'alert' AND {recent} = 0 "
        f"THEN 'Vendor ' || {vendor} || ' delivered no data today which is unusually low' "
        f"WHEN {severity} = 'alert' THEN 'Vendor ' || {vendor} || ' delivered ' || {_readable(recent)} "
        f"|| ' of data today which is unusually low' "
        f"WHEN {severity} = 'warning' "
        f"THEN 'Vendor ' || {vendor} || ' delivered no data today but has high inflow variability' END)"
    )


LIST_DELIVERIES_SQL = f"""
WITH {OBJECTS}
SELECT o.bucket, o.key, o.size_bytes FROM objects o JOIN feed_registry r ON o.bucket = r.bucket
WHERE starts_with(o.key, r.prefix)
"""

ATTRIBUTE_DELIVERIES_SQL = ATTRIBUTED + "SELECT bucket, key, size_bytes, vendor_id, delivery_date FROM attributed"

UNATTRIBUTED_OBJECTS_SQL = f"""
WITH {OBJECTS},
j AS (
    SELECT o.bucket, o.key, o.size_bytes, r.vendor_id, r.prefix,
           substr(o.key, length(r.prefix) + 1, 10) AS day_text
    FROM objects o LEFT JOIN feed_registry r ON o.bucket = r.bucket
),
d AS (
    SELECT *, CASE WHEN regexp_full_match(day_text, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}')
                   THEN CAST(try_strptime(day_text, '%Y/%m/%d') AS DATE) END AS day
    FROM j
),
r AS (
    SELECT bucket, key, size_bytes,
           CASE WHEN vendor_id IS NULL THEN 'unknown_bucket'
                WHEN NOT starts_with(key, prefix) THEN 'prefix_mismatch'
                WHEN day IS NULL THEN 'bad_date'
                WHEN day NOT BETWEEN {FIRST_DAY} AND {LAST_DAY} THEN 'outside_window' END AS reason
    FROM d
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

DELIVERY_CALENDAR_SQL = ATTRIBUTED + "SELECT vendor_id, delivery_date FROM calendar"

INFLOW_LEDGER_SQL = ATTRIBUTED + "SELECT delivery_date, vendor_id, total_files, total_size FROM ledger"

WRITE_LEDGER_SQL = INFLOW_LEDGER_SQL
STREAM_INFLOW_LEDGER_SQL = INFLOW_LEDGER_SQL

INFLOW_MISSING_DAYS_SQL = ATTRIBUTED + "SELECT vendor_id, delivery_date FROM ledger WHERE total_files = 0"

INFLOW_BASELINE_SQL = ATTRIBUTED + "SELECT vendor_id, recent_size, baseline_mean, baseline_std FROM baseline"

INFLOW_ANOMALIES_SQL = ATTRIBUTED + (
    "SELECT vendor_id, recent_size, baseline_mean, baseline_std, severity FROM anomalies"
)

INFLOW_MESSAGES_SQL = ATTRIBUTED + f"""
SELECT vendor_id, severity, {_message('vendor_id', 'severity', 'recent_size')} AS message
FROM anomalies WHERE severity IS NOT NULL
"""

INFLOW_REPORT_SQL = ATTRIBUTED + f"""
SELECT vendor_id, recent_size, baseline_mean, baseline_std, severity,
       {_message('vendor_id', 'severity', 'recent_size')} AS message
FROM anomalies
"""

READABLE_SIZE_SQL = ATTRIBUTED + f"""
SELECT vendor_id, delivery_date, total_size, {_readable('total_size')} AS readable FROM ledger
"""

INFLOW_STACK_SQL = ATTRIBUTED + """
SELECT delivery_date, vendor_id, total_size,
       CAST(coalesce(sum(total_size) OVER (PARTITION BY delivery_date ORDER BY vendor_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS band_low,
       CAST(sum(total_size) OVER (PARTITION BY delivery_date ORDER BY vendor_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS band_high
FROM ledger
"""

VENDOR_INFLOW_SUMMARY_SQL = ATTRIBUTED + """
SELECT vendor_id, CAST(count_if(total_files > 0) AS BIGINT) AS days_with_files,
       CAST(sum(total_files) AS BIGINT) AS total_files, CAST(sum(total_size) AS BIGINT) AS total_size,
       CASE WHEN sum(total_files) > 0 THEN sum(total_size) / sum(total_files) END AS mean_file_size
FROM ledger GROUP BY vendor_id
"""

LATE_DELIVERIES_SQL = ATTRIBUTED + """
SELECT v.vendor_id, CAST(count(a.key) AS BIGINT) AS objects,
       CAST(coalesce(count_if(date_diff('day', a.delivery_date, CAST(a.last_modified AS DATE)) >= 1), 0) AS BIGINT) AS late_objects,
       CAST(max(date_diff('day', a.delivery_date, CAST(a.last_modified AS DATE))) AS INTEGER) AS max_lag_days
FROM (SELECT DISTINCT vendor_id FROM feed_registry) v LEFT JOIN attributed a ON a.vendor_id = v.vendor_id
GROUP BY v.vendor_id
"""

READ_LEDGER_SQL = """
SELECT file_name, CAST(try_strptime(date, '%Y/%m/%d') AS DATE) AS delivery_date,
       TRY_CAST(vendor_id AS BIGINT) AS vendor_id, TRY_CAST(total_files AS BIGINT) AS total_files,
       TRY_CAST(total_size AS BIGINT) AS total_size
FROM ledger_lines
WHERE regexp_full_match(date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND try_strptime(date, '%Y/%m/%d') IS NOT NULL
  AND regexp_full_match(vendor_id, '[0-9]+') AND TRY_CAST(vendor_id AS BIGINT) IS NOT NULL
  AND regexp_full_match(total_files, '[0-9]+') AND TRY_CAST(total_files AS BIGINT) IS NOT NULL
  AND regexp_full_match(total_size, '[0-9]+') AND TRY_CAST(total_size AS BIGINT) IS NOT NULL
"""

INFLOW_MATRIX_SQL = f"""
WITH lines AS ({READ_LEDGER_SQL})
SELECT file_name, delivery_date, vendor_id, CAST(sum(total_size) AS BIGINT) AS total_size
FROM lines GROUP BY file_name, delivery_date, vendor_id
"""

LEDGER_FINDINGS_SQL = f"""
WITH cells AS ({INFLOW_MATRIX_SQL}),
latest AS (SELECT file_name, max(delivery_date) AS latest_date FROM cells GROUP BY file_name),
files AS (SELECT DISTINCT l.file_name, t.latest_date FROM ledger_lines l LEFT JOIN latest t USING (file_name)),
pairs AS (SELECT f.file_name, f.latest_date, v.vendor_id FROM files f, (SELECT DISTINCT vendor_id FROM feed_registry) v),
stats AS (
    SELECT p.file_name, p.vendor_id, p.latest_date,
           max(CASE WHEN c.delivery_date = p.latest_date THEN c.total_size END) AS recent_size,
           avg(CASE WHEN c.delivery_date < p.latest_date THEN c.total_size END) AS baseline_mean,
           stddev_samp(CASE WHEN c.delivery_date < p.latest_date THEN c.total_size END) AS baseline_std
    FROM pairs p LEFT JOIN cells c ON c.file_name = p.file_name AND c.vendor_id = p.vendor_id
    GROUP BY p.file_name, p.vendor_id, p.latest_date
),
judged AS (
    SELECT *, CASE WHEN recent_size < baseline_mean - 3 * baseline_std THEN 'alert'
                   WHEN recent_size = 0 THEN 'warning' END AS severity
    FROM stats
)
SELECT file_name, vendor_id, latest_date, recent_size, baseline_mean, baseline_std, severity,
       {_message('vendor_id', 'severity', 'recent_size')} AS message
FROM judged
"""

_BACKFILL = f"""
WITH {OBJECTS},
keyed AS (
    SELECT o.key, o.size_bytes, r.vendor_id, substr(o.key, length(r.prefix) + 1, 10) AS day_text
    FROM objects o JOIN feed_registry r ON o.bucket = r.bucket WHERE starts_with(o.key, r.prefix)
),
attributed AS (
    SELECT key, size_bytes, vendor_id, CAST(try_strptime(day_text, '%Y/%m/%d') AS DATE) AS delivery_date
    FROM keyed WHERE regexp_full_match(day_text, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}')
),
runs AS (SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2024-03-05', DATE '2024-04-01', INTERVAL 1 DAY) t(d)),
grid AS (
    SELECT r.as_of, v.vendor_id, CAST(g.day AS DATE) AS delivery_date
    FROM runs r, (SELECT DISTINCT vendor_id FROM feed_registry) v,
         LATERAL generate_series(r.as_of - INTERVAL 30 DAY, r.as_of - INTERVAL 1 DAY, INTERVAL 1 DAY) g(day)
),
ledgers AS (
    SELECT g.as_of, g.delivery_date, g.vendor_id, CAST(count(a.key) AS BIGINT) AS total_files,
           CAST(coalesce(sum(a.size_bytes), 0) AS BIGINT) AS total_size
    FROM grid g LEFT JOIN attributed a ON a.vendor_id = g.vendor_id AND a.delivery_date = g.delivery_date
    GROUP BY g.as_of, g.delivery_date, g.vendor_id
)"""

INFLOW_ALERT_BACKFILL_SQL = _BACKFILL + """,
stats AS (
    SELECT as_of, vendor_id,
           max(CASE WHEN delivery_date = as_of - INTERVAL 1 DAY THEN total_size END) AS recent_size,
           avg(CASE WHEN delivery_date < as_of - INTERVAL 1 DAY THEN total_size END) AS baseline_mean,
           stddev_samp(CASE WHEN delivery_date < as_of - INTERVAL 1 DAY THEN total_size END) AS baseline_std
    FROM ledgers GROUP BY as_of, vendor_id
)
SELECT as_of, vendor_id, recent_size, baseline_mean, baseline_std,
       CASE WHEN recent_size < baseline_mean - 3 * baseline_std THEN 'alert'
            WHEN recent_size = 0 THEN 'warning' END AS severity
FROM stats
"""

LEDGER_HISTORY_UPSERT_SQL = _BACKFILL + """
SELECT delivery_date, vendor_id, arg_max(total_files, as_of) AS total_files, arg_max(total_size, as_of) AS total_size
FROM ledgers GROUP BY delivery_date, vendor_id
"""
