"""DuckDB SQL equivalents of `plans.quality`."""

from airshed.plans.shared_sql import (
    ALL_POLLS,
    ANSWERED_POLLS,
    HOUR_START,
    STATION_TIME_WINDOW,
    LANDED_CTES,
    MEASUREMENTS,
    POLLUTANTS,
    WEATHER,
    each,
    parsed,
    present,
    timestamp,
)

_RESPONSES_CTE = """
    responses AS (
        SELECT 'weather' AS endpoint, * FROM weather_responses UNION SELECT 'air', * FROM air_responses
    )"""

QUARANTINE_BAD_FILES = f"""
WITH {parsed("landed_files")}
SELECT file_id, station_id, file_name,
       CASE WHEN NOT ends_with(file_name, '.json') THEN 'wrong_name'
            WHEN coalesce(text, '') = '' THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN polled IS NULL THEN 'no_timestamp'
            WHEN NOT {present(WEATHER)} THEN 'bad_weather'
            WHEN coalesce(air_elements, 0) = 0 THEN 'no_air'
            ELSE 'bad_air' END AS reason
FROM envelopes WHERE file_id NOT IN (SELECT file_id FROM complete WHERE ends_with(file_name, '.json'))
"""

VALIDATE_OBSERVATION_RANGES = f"""
WITH ranges(column_name, low, high) AS (
    VALUES ('temp', -90, 60), ('humidity', 0, 100), ('pressure', 850, 1100), ('wind_speed', 0, 120),
           ('cloudiness', 0, 100), ('aqi', 1, 5), {each(POLLUTANTS, "('{0}', 0, NULL)")}
),
cells AS (UNPIVOT (SELECT DISTINCT * FROM observations) ON {MEASUREMENTS} INTO NAME column_name VALUE value)
SELECT file_id, air_pos, column_name, station_id, value,
       CASE WHEN isinf(value) THEN 'infinite' WHEN value < low THEN 'too_low' ELSE 'too_high' END AS problem
FROM cells JOIN ranges USING (column_name) WHERE isinf(value) OR value < low OR value > high
"""

ENDPOINT_HEALTH = f"""
WITH {_RESPONSES_CTE},
requests AS (SELECT *, count(*) OVER (PARTITION BY poll_id) AS sides FROM responses)
SELECT endpoint, date_trunc('hour', {timestamp("poll_epoch")}) AS hour_start, count(*) AS requests,
       count(*) FILTER (status = 200 AND json_valid(body)) AS succeeded,
       count(*) FILTER (status IS NULL) AS no_answer,
       count(*) FILTER (status <> 200) AS http_errors,
       count(*) FILTER (status = 200 AND json_valid(body) IS NOT TRUE) AS bad_bodies,
       count(*) FILTER (sides = 1) AS unpaired,
       list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(95 * count(elapsed_ms) + 99) // 100] AS p95_ms
FROM requests GROUP BY ALL
"""

PAYLOAD_FIELD_CENSUS = f"""
WITH RECURSIVE {_RESPONSES_CTE},
members AS (
    SELECT endpoint, poll_id, poll_epoch, NULL::VARCHAR AS path, if(json_valid(body), body, NULL)::JSON AS value
    FROM responses WHERE json_type(value) = 'OBJECT'
    UNION ALL
    SELECT endpoint, poll_id, poll_epoch,
           if(json_type(parent.value) = 'ARRAY', parent.path || '[]', concat_ws('.', parent.path, child.key)),
           coalesce(child.value, 'null')
    FROM members parent, json_each(parent.value) child WHERE json_type(parent.value) IN ('OBJECT', 'ARRAY')
)
SELECT endpoint, path,
       CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            ELSE 'number' END AS json_type,
       count(DISTINCT poll_id) AS responses, min(poll_epoch) AS first_epoch, max(poll_epoch) AS last_epoch
FROM members WHERE json_type(value) NOT IN ('OBJECT', 'ARRAY') GROUP BY ALL
"""

PROVIDER_CLOCK_AUDIT = f"""
WITH {LANDED_CTES},
clocks AS (
    SELECT *, lag(weather_dt) OVER {STATION_TIME_WINDOW} AS dt_before
    FROM envelopes WHERE polled IS NOT NULL AND weather_dt IS NOT NULL
)
SELECT station_id, count(*) AS envelopes, count(DISTINCT weather_dt) AS provider_times,
       count(*) FILTER (weather_dt < dt_before) AS backward_steps,
       avg(polled - weather_dt) AS mean_age, max(polled - weather_dt) AS max_age,
       count(*) FILTER (epoch_us(modified_at) > (polled::HUGEINT + 60) * 1000000) AS late_files
FROM clocks GROUP BY station_id
"""

POLLING_OUTAGES = f"""
WITH gaps AS (
    SELECT station_id, time_epoch, lag(time_epoch) OVER (PARTITION BY station_id ORDER BY time_epoch) AS earlier,
           if(poll_interval > 0, poll_interval, 15)::BIGINT AS seconds
    FROM observations LEFT JOIN stations USING (station_id)
)
SELECT station_id, {timestamp("earlier")} AS last_seen, {timestamp("time_epoch")} AS next_seen,
       time_epoch - earlier AS gap_seconds, gap_seconds // seconds - 1 AS missed_polls
FROM gaps WHERE gap_seconds > 4 * seconds
"""

STATION_FRESHNESS = f"""
SELECT station_id, count(stations.station_id) > 0 AS listed, count(DISTINCT file_id) AS files,
       count(DISTINCT {HOUR_START}) AS hours_covered, {timestamp("max(time_epoch)")} AS last_seen,
       max(max(time_epoch)) OVER () - max(time_epoch) AS age_seconds,
       CASE WHEN files = 0 THEN 'never' WHEN age_seconds > 7200 THEN 'silent' ELSE 'live' END AS state
FROM stations FULL JOIN observations USING (station_id) GROUP BY 1
"""

TRACE_POLLS = f"""
WITH {parsed(ANSWERED_POLLS, file_id="poll_id")},
news AS (
    SELECT * FROM landed WHERE aqi BETWEEN 1 AND 5
    QUALIFY poll_id = min(poll_id) OVER (PARTITION BY station_id, time_epoch)
),
events AS (
    SELECT poll_id, if(aqi >= 4, 'raised', 'cleared') AS event FROM news
    QUALIFY (aqi >= 4) <> lag(aqi >= 4, 1, false) OVER (PARTITION BY station_id ORDER BY time_epoch)
),
ages AS (
    SELECT poll_id, row_number() OVER (PARTITION BY station_id ORDER BY poll_epoch DESC, poll_id DESC) AS age
    FROM envelopes
),
collected AS (SELECT poll_id, count(*) AS found FROM complete GROUP BY poll_id),
paired AS (SELECT poll_id FROM weather_responses INTERSECT SELECT poll_id FROM air_responses)
SELECT poll_id, station_id, poll_epoch AS time_epoch,
       CASE WHEN poll_id NOT IN (FROM paired) THEN 'unpaired' WHEN age IS NULL THEN 'bad_body'
            WHEN found IS NULL THEN 'quarantined' ELSE 'collected' END AS fate,
       coalesce(found, 0) AS history_rows, coalesce(age = 1, false) AS is_newest, event
FROM {ALL_POLLS} LEFT JOIN ages USING (poll_id) LEFT JOIN collected USING (poll_id) LEFT JOIN events USING (poll_id)
"""
