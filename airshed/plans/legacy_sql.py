"""DuckDB SQL equivalents of `plans.legacy`."""

from airshed.plans.shared_sql import (
    ALL_POLLS,
    LEGACY_CTES,
    LEGACY_FILES,
    TIME,
    aqi_display_expr,
    each,
    parsed,
    scored,
)

LAND_LEGACY_ENVELOPES = f"""
SELECT poll_id, station_id,
       row_number() OVER (PARTITION BY station_id ORDER BY poll_epoch, poll_id) - 1 AS sequence_no,
       weather_failed, air_failed, envelope
FROM {ALL_POLLS}
"""

LEGACY_FIRST_LAST_FILE = f"""
SELECT station_id, count(*) AS files,
       min(file_name) AS first_name, first(write_id ORDER BY file_name) AS first_write_id,
       max(file_name) AS last_name, last(write_id ORDER BY file_name) AS last_write_id,
       last(write_id ORDER BY modified_at, write_id) AS newest_write_id,
       last_write_id <> newest_write_id AS last_is_stale
FROM {LEGACY_FILES} GROUP BY station_id
"""

LEGACY_SNAPSHOT = f"""
WITH {LEGACY_CTES}, latest AS (SELECT * FROM shown WHERE point_no = points), {scored("latest", "small")}
SELECT station_id, write_id, {aqi_display_expr("aqi")} AS current_aqi, {aqi_display_expr("pred_class")} AS predicted_aqi,
       printf('%+.1f', pred_aqi - aqi) AS delta,
       {each("temp, humidity, wind_speed", "printf('%.1f', {0}) AS {0}")}, cloudiness::VARCHAR AS cloudiness,
       {each("pm2_5, pm10", "printf('%.1f', {0}) AS {0}")}, {each("co, no2", "printf('%.2f', {0}) AS {0}")}
FROM scored
"""

LEGACY_TRENDS = f"""
WITH {LEGACY_CTES}, {scored("shown", "small")}
SELECT write_id, unnest(['Temp (°C)', 'Humidity (%)', 'Wind Speed (m/s)', 'AQI', 'Predicted AQI']) AS series,
       station_id, point_no, {TIME} AS time, unnest([temp, humidity, wind_speed, aqi, pred_class]) AS value
FROM scored
"""

UPSERT_LEGACY_FOLDER = """
SELECT station_id, file_name, write_id, modified_at, content,
       min(modified_at) OVER same_name AS first_written_at, count(*) OVER same_name - 1 AS overwritten
FROM legacy_writes
WINDOW same_name AS (PARTITION BY station_id, file_name)
QUALIFY row_number() OVER (same_name ORDER BY modified_at DESC, write_id DESC) = 1
"""

LEGACY_FOLDER_DASHBOARD = f"""
WITH numbered AS (SELECT *, envelope AS content FROM ({LAND_LEGACY_ENVELOPES})),
{parsed("numbered", clock="weather_dt", file_id="poll_id")}, {scored("landed", "small")}
SELECT station_id, sequence_no, {TIME} AS time, temp, humidity, wind_speed, aqi,
       pred_aqi AS prediction, pred_class AS prediction_int,
       if(sequence_no = max(sequence_no) OVER station, printf('%+.1f', pred_aqi - aqi), NULL) AS delta
FROM scored WINDOW station AS (PARTITION BY station_id) QUALIFY count(*) OVER station >= 2
"""
