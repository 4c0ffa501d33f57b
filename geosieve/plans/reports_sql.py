"""Reference SQL (DuckDB dialect) for the gate, the reports, the requests and the device ids.

The statements run over views named after the input tables. The reports on flags also read the
views ``flagged`` (every gated report with its flags and their intermediate values) and ``clean``
(the clean track), which the caller provides.
"""

from __future__ import annotations


def _decimals(x: str) -> str:
    """Digits after the point of the shortest text of a double, rounded half up at 15 places."""
    text = f"rtrim(rtrim(CAST(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,15)) AS VARCHAR), '0'), '.')"
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL "
        f"WHEN TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,15)) IS NULL THEN 0 "
        f"WHEN strpos({text}, '.') > 0 THEN length({text}) - strpos({text}, '.') ELSE 0 END)::INTEGER"
    )


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)))"


GATE_TESTS = f"""
    horizontal_accuracy < 2000
    AND latitude <> longitude
    AND idfa <> '00000000-0000-0000-0000-000000000000'
    AND {_decimals('latitude')} > 2
    AND {_decimals('longitude')} > 2
"""

COORDINATE_PRECISION_SQL = f"""
SELECT ping_id, latitude, longitude,
       {_decimals('latitude')} AS latitude_truncation,
       {_decimals('longitude')} AS longitude_truncation
FROM pings
"""

QUALITY_GATE_SQL = f"""
SELECT ping_id, supply_id, idfa, "timestamp", geohash, derived_country, latitude, longitude,
       created_at, horizontal_accuracy
FROM pings
WHERE {GATE_TESTS}
"""

NORMALIZE_PINGS_SQL = f"""
SELECT ping_id, supply_id, lower(idfa) AS id, date_trunc('minute', "timestamp") AS datetime,
       left(geohash, 8) AS geo, derived_country AS country, latitude, longitude, created_at
FROM pings
WHERE {GATE_TESTS}
"""

HASH_DEVICE_IDS_SQL = "SELECT ping_id, idfa, md5(lower(idfa)) AS id FROM pings"

READ_CLUSTER_CELLS_SQL = "SELECT DISTINCT specific_geo FROM cluster_cells WHERE specific_geo IS NOT NULL"

UUID_V4_BODY = "[a-f0-9]{8}-?[a-f0-9]{4}-?4[a-f0-9]{3}-?[89ab][a-f0-9]{3}-?[a-f0-9]{12}"

_FLAG_SUMS = """
    CAST(sum(is_conflicted) AS BIGINT) AS conflicted_rows,
    CAST(sum(is_late) AS BIGINT) AS late_rows,
    CAST(sum(is_stacked) AS BIGINT) AS stacked_rows,
    CAST(sum(is_dupe) AS BIGINT) AS dupe_rows,
    CAST(sum(is_replay) AS BIGINT) AS replay_rows,
    CAST(sum(is_infected) AS BIGINT) AS infected_rows,
    CAST(sum(is_teleporting) AS BIGINT) AS teleporting_rows,
    CAST(count_if(is_conflicted + is_late + is_stacked + is_dupe + is_replay + is_infected + is_teleporting = 0)
         AS BIGINT) AS clean_rows"""

DEVICE_FLAG_SUMMARY_SQL = f"""
SELECT id, CAST(count(*) AS BIGINT) AS rows, {_FLAG_SUMS},
       min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM flagged GROUP BY id
"""

DAILY_FLAG_COUNTS_SQL = f"""
SELECT CAST(datetime AS DATE) AS day, supply_id, CAST(count(*) AS BIGINT) AS rows, {_FLAG_SUMS}
FROM flagged GROUP BY CAST(datetime AS DATE), supply_id
"""

SUPPLIER_FLAG_SCORECARD_SQL = f"""
WITH inputs AS (SELECT supply_id, count(*) AS input_rows FROM pings GROUP BY supply_id),
flags AS (SELECT supply_id, count(*) AS gated_rows, {_FLAG_SUMS} FROM flagged GROUP BY supply_id)
SELECT i.supply_id, CAST(i.input_rows AS BIGINT) AS input_rows,
       CAST(coalesce(f.gated_rows, 0) AS BIGINT) AS gated_rows,
       coalesce(f.conflicted_rows, 0) AS conflicted_rows, coalesce(f.late_rows, 0) AS late_rows,
       coalesce(f.stacked_rows, 0) AS stacked_rows, coalesce(f.dupe_rows, 0) AS dupe_rows,
       coalesce(f.replay_rows, 0) AS replay_rows, coalesce(f.infected_rows, 0) AS infected_rows,
       coalesce(f.teleporting_rows, 0) AS teleporting_rows, coalesce(f.clean_rows, 0) AS clean_rows,
       CASE WHEN coalesce(f.gated_rows, 0) > 0 THEN f.clean_rows / f.gated_rows END AS clean_share
FROM inputs i LEFT JOIN flags f ON i.supply_id IS NOT DISTINCT FROM f.supply_id
"""

TOP_REPLAYING_DEVICES_SQL = """
WITH per_device AS (
    SELECT id, CAST(sum(is_replay) AS BIGINT) AS replays, CAST(count(*) AS BIGINT) AS rows,
           CAST(count(DISTINCT CASE WHEN is_replay = 1 THEN supply_id END) AS BIGINT) AS suppliers
    FROM flagged GROUP BY id
)
SELECT id, CAST(row_number() OVER (ORDER BY replays DESC, id) AS INTEGER) AS rank, replays, rows, suppliers
FROM per_device WHERE replays > 0
ORDER BY replays DESC, id LIMIT 100
"""

INFECTION_GROUPS_SQL = """
SELECT id, supply_id, week_start, region, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(is_replay) AS BIGINT) AS replays, min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM flagged GROUP BY id, supply_id, week_start, region HAVING sum(is_replay) > 0
"""

CONFLICTED_MINUTES_SQL = """
SELECT id, datetime, CAST(count(*) AS BIGINT) AS reports, CAST(count(DISTINCT supply_id) AS BIGINT) AS suppliers,
       max(box_km) AS box_km
FROM flagged WHERE is_conflicted = 1 GROUP BY id, datetime
"""

DEVICE_MINUTE_CANONICAL_SQL = """
SELECT id, datetime, min(main_latitude) AS main_latitude, min(main_longitude) AS main_longitude,
       CAST(count(*) AS BIGINT) AS reports, min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM flagged GROUP BY id, datetime
"""

SEGMENT_TABLE_SQL = """
SELECT id, travel_segment, max(total_seg_locs) AS total_seg_locs, max(seg_min) AS seg_min, max(seg_max) AS seg_max,
       max(min_range) AS min_range, max(max_speed) AS max_speed, max(max_dist) AS max_dist,
       max(is_teleporting) AS is_teleporting
FROM flagged GROUP BY id, travel_segment
"""

STACKED_CELL_HITS_SQL = """
SELECT geo, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS devices,
       CAST(count(DISTINCT supply_id) AS BIGINT) AS suppliers, min(datetime) AS first_datetime,
       max(datetime) AS last_datetime
FROM flagged WHERE is_stacked = 1 GROUP BY geo
"""

DEVICE_CLEAN_TRACK_SUMMARY_SQL = f"""
SELECT id, CAST(count(*) AS BIGINT) AS points, min(datetime) AS first_datetime, max(datetime) AS last_datetime,
       coalesce(sum({_haversine('prev_latitude', 'prev_longitude', 'main_latitude', 'main_longitude')}), 0.0) AS track_km
FROM clean GROUP BY id
"""

COUNTRY_DAILY_CLEAN_SQL = f"""
SELECT country, CAST(datetime AS DATE) AS day, CAST(count(*) AS BIGINT) AS points,
       CAST(count(DISTINCT id) AS BIGINT) AS devices
FROM clean GROUP BY country, CAST(datetime AS DATE)
"""

CROSS_SUPPLIER_DUPES_SQL = f"""
WITH m AS (
    SELECT DISTINCT lower(idfa) AS id, date_trunc('minute', "timestamp") AS datetime, supply_id
    FROM pings WHERE {GATE_TESTS} AND "timestamp" IS NOT NULL AND supply_id IS NOT NULL
)
SELECT a.supply_id AS supply_a, b.supply_id AS supply_b, CAST(count(*) AS BIGINT) AS shared_minutes,
       CAST(count(DISTINCT a.id) AS BIGINT) AS shared_devices
FROM m a JOIN m b ON a.id = b.id AND a.datetime = b.datetime AND a.supply_id < b.supply_id
GROUP BY a.supply_id, b.supply_id
"""

ID_CASE_VARIANTS_SQL = """
SELECT lower(idfa) AS id, CAST(count(DISTINCT idfa) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS rows
FROM pings WHERE idfa IS NOT NULL GROUP BY lower(idfa) HAVING count(DISTINCT idfa) > 1
"""

AUDIT_DEVICE_IDS_SQL = f"""
SELECT supply_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(regexp_full_match(lower(idfa), '{UUID_V4_BODY}')) AS BIGINT) AS valid_rows,
       CAST(count_if(idfa IS NOT NULL AND NOT regexp_full_match(lower(idfa), '{UUID_V4_BODY}')) AS BIGINT) AS invalid_rows,
       CAST(count_if(idfa IS NULL) AS BIGINT) AS null_ids
FROM pings GROUP BY supply_id
"""

GATE_REJECTIONS_SQL = f"""
SELECT supply_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(coalesce({GATE_TESTS}, false)) AS BIGINT) AS passed,
       CAST(count_if(NOT coalesce(horizontal_accuracy < 2000, false)) AS BIGINT) AS accuracy_fail,
       CAST(count_if(NOT coalesce(latitude <> longitude, false)) AS BIGINT) AS equal_coords_fail,
       CAST(count_if(idfa IS NULL OR idfa = '00000000-0000-0000-0000-000000000000') AS BIGINT) AS zero_id_fail,
       CAST(count_if(NOT coalesce({_decimals('latitude')} > 2 AND {_decimals('longitude')} > 2, false)) AS BIGINT)
           AS precision_fail
FROM pings GROUP BY supply_id
"""

SUPPLIER_PRECISION_PROFILE_SQL = f"""
SELECT supply_id,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN NULL
            ELSE least({_decimals('latitude')}, {_decimals('longitude')}) END AS decimals,
       CAST(count(*) AS BIGINT) AS rows
FROM pings GROUP BY ALL
"""

INGEST_DELAY_BY_SUPPLIER_SQL = """
WITH lags AS (
    SELECT supply_id,
           CAST(CASE WHEN epoch_us(created_at) >= epoch_us("timestamp")
                     THEN (epoch_us(created_at) - epoch_us("timestamp")) // 1000000
                     ELSE -((epoch_us("timestamp") - epoch_us(created_at)) // 1000000) END AS BIGINT) AS lag
    FROM pings WHERE "timestamp" IS NOT NULL AND created_at IS NOT NULL
), ranked AS (
    SELECT supply_id, lag,
           row_number() OVER (PARTITION BY supply_id ORDER BY lag) AS pos,
           count(*) OVER (PARTITION BY supply_id) AS n
    FROM lags
)
SELECT supply_id, CAST(max(n) AS BIGINT) AS rows,
       min(CASE WHEN pos >= 0.5 * n THEN lag END) AS median_lag,
       min(CASE WHEN pos >= 0.95 * n THEN lag END) AS p95_lag,
       max(lag) AS max_lag,
       CAST(count_if(lag > 3600) AS BIGINT) AS late_rows,
       CAST(count_if(lag < 0) AS BIGINT) AS negative_rows
FROM ranked GROUP BY supply_id
"""

SELECT_DEVICES_SQL = """
SELECT p.* FROM pings p
WHERE lower(p.idfa) IN (SELECT lower(id_input) FROM device_requests WHERE id_input IS NOT NULL)
"""

VALIDATE_REQUESTED_IDS_SQL = f"""
WITH req AS (SELECT DISTINCT request_id, id_input FROM device_requests),
     counts AS (SELECT lower(idfa) AS id, count(*) AS n FROM pings GROUP BY lower(idfa))
SELECT r.request_id, r.id_input, coalesce(regexp_full_match(lower(r.id_input), '{UUID_V4_BODY}'), false) AS is_valid,
       CAST(coalesce(c.n, 0) AS BIGINT) AS matched_rows
FROM req r LEFT JOIN counts c ON c.id = lower(r.id_input)
"""

CLEAN_REQUESTED_DEVICES_SQL = f"""
WITH req AS (SELECT DISTINCT request_id, id_input, is_hashed FROM device_requests)
SELECT r.request_id, coalesce(regexp_full_match(lower(r.id_input), '{UUID_V4_BODY}'), false) AS id_valid,
       c.supply_id, CASE WHEN r.is_hashed THEN md5(c.id) ELSE c.id END AS id, c.datetime, c.main_latitude,
       c.main_longitude, c.country, c.created_at, c.is_conflicted, c.is_late, c.is_stacked, c.is_dupe, c.is_replay,
       c.is_infected, c.is_teleporting, c.prev_latitude, c.prev_longitude
FROM req r JOIN clean c ON c.id = lower(r.id_input)
"""
