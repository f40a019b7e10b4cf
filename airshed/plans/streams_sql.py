"""DuckDB SQL queries that reproduce the final results of `plans.streams`."""

from airshed.plans.shared_sql import (
    RECENCY_RANK,
    ANSWERED_POLLS,
    STATION_TIME_WINDOW,
    IS_PLAUSIBLE,
    JSON_FILES,
    LANDED_CTES,
    OBS_DATE,
    READING,
    TIME,
    WEATHER,
    each,
    aqi_label_expr,
    parsed,
    present,
    scored,
    timestamp,
)

STREAM_COLLECT_OBSERVATIONS = f"""
WITH {LANDED_CTES} SELECT file_id, air_pos, station_id, {READING}, {OBS_DATE} AS obs_date FROM complete
"""

STREAM_PAIR_RESPONSES = f"""
SELECT poll_id, station_id, poll_epoch AS time_epoch,
       make_timestamp(greatest(weather_logged, air_logged)) AS paired_at, weather_body, air_body
FROM {ANSWERED_POLLS} WHERE abs(weather_logged - air_logged) <= 3600000000
"""

STREAM_PROVIDER_UPDATES = f"""
WITH {LANDED_CTES}
SELECT DISTINCT station_id, weather_dt, {WEATHER} FROM envelopes WHERE {present(f"weather_dt, {WEATHER}")}
"""

STREAM_LATEST_READING = f"""
WITH {LANDED_CTES}
SELECT station_id, file_id, count(*) OVER (PARTITION BY station_id) AS points_seen, {READING},
       {aqi_label_expr("aqi")} AS aqi_label
FROM landed QUALIFY {RECENCY_RANK} = 1
"""

STREAM_RECENT_READINGS = f"""
WITH {LANDED_CTES}, recent AS (SELECT * FROM landed QUALIFY {RECENCY_RANK} <= 10)
SELECT station_id, (row_number() OVER {STATION_TIME_WINDOW})::INTEGER AS row_no, file_id, {READING} FROM recent
"""

STREAM_WINDOW_SUMMARY = f"""
WITH {LANDED_CTES},
placed AS (SELECT *, 300 * (floor(time_epoch / 300) - unnest([0, 1])) AS opens FROM landed WHERE {IS_PLAUSIBLE})
SELECT station_id, {timestamp("opens")} AS window_start, {timestamp("opens + 600")} AS window_end,
       count(*) AS points, {each("temp, humidity, pm2_5", "avg({0}) AS mean_{0}")}, max(aqi) AS max_aqi
FROM placed GROUP BY ALL
"""

STREAM_POLLING_SESSIONS = f"""
WITH {LANDED_CTES},
marked AS (
    SELECT station_id, modified_at, file_id IN (SELECT file_id FROM landed) AS is_usable,
           epoch_us(modified_at) - lag(epoch_us(modified_at)) OVER (PARTITION BY station_id ORDER BY modified_at)
               > 7200000000 AS opens
    FROM envelopes
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY modified_at) AS session_no FROM marked
)
SELECT station_id, min(modified_at) AS started_at, max(modified_at) AS ended_at, count(*) AS files,
       count(*) FILTER (is_usable) AS usable_files
FROM numbered GROUP BY station_id, session_no
"""

STREAM_AQI_ALERTS = f"""
WITH {LANDED_CTES},
news AS (
    SELECT * FROM landed WHERE aqi BETWEEN 1 AND 5
    QUALIFY (time_epoch <= max(time_epoch) OVER (
        PARTITION BY station_id ORDER BY modified_at, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
)
SELECT file_id, station_id, time_epoch, aqi, if(aqi >= 4, 'raised', 'cleared') AS event
FROM news QUALIFY (aqi >= 4) <> lag(aqi >= 4, 1, false) OVER {STATION_TIME_WINDOW}
"""

STREAM_SCORED_HISTORY = f"""
WITH {LANDED_CTES}, {scored("landed", "main")}
SELECT file_id, station_id, {READING}, pred_aqi, pred_aqi AS forecast_10min, {TIME} AS time FROM scored
"""

STREAM_NEWEST_ONLY_HISTORY = f"""
WITH picked AS (
    SELECT *, {timestamp("10 * ceil(epoch_us(modified_at) / 10000000)")} AS refreshed_at FROM {JSON_FILES}
    QUALIFY row_number() OVER (
        PARTITION BY station_id, refreshed_at ORDER BY modified_at DESC, file_name DESC, file_id DESC) = 1
),
{parsed("picked")}, {scored("landed", "main")}
SELECT file_id, station_id, refreshed_at, {READING}, pred_aqi, pred_aqi AS forecast_10min, {TIME} AS time
FROM scored
"""

STREAM_LEGACY_HISTORY = f"""
WITH {parsed("legacy_writes", clock="weather_dt", file_id="write_id")}, {scored("landed", "small")}
SELECT station_id, file_name, write_id, {READING}, pred_aqi AS prediction, pred_class AS prediction_int, {TIME} AS time
FROM scored
"""
