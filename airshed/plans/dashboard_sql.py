"""DuckDB reference queries for `plans.dashboard`."""

from airshed.plans.shared_sql import (
    RECENCY_RANK,
    FORMATTED_METRICS,
    STATION_TIME_WINDOW,
    JSON_FILES,
    LANDED_CTES,
    LANDING_RANK,
    READING,
    TIME,
    aqi_display_expr,
    parsed,
    scored,
    timestamp,
)

SERVE_NEWEST_FILE = f"""
WITH newest AS (SELECT * FROM {JSON_FILES} QUALIFY {LANDING_RANK} = 1),
{parsed("newest")}, {scored("landed", "main")}
SELECT station_id, file_id, file_name, modified_at, {READING},
       pred_aqi, pred_aqi AS forecast_10min, {TIME} AS time
FROM scored
"""

SCORE_WITHOUT_MODEL = f"""
WITH {LANDED_CTES}
SELECT file_id, station_id, {TIME} AS time, {aqi_display_expr("aqi")} AS current_aqi,
       NULL::DOUBLE AS pred_aqi, NULL::DOUBLE AS forecast_10min, 'Unknown' AS pred_label
FROM landed
"""

DASHBOARD_SNAPSHOT = f"""
WITH {LANDED_CTES}, latest AS (SELECT * FROM landed QUALIFY {RECENCY_RANK} = 1), {scored("latest", "main")}
SELECT station_id, file_id, {TIME} AS time, {aqi_display_expr("aqi")} AS current_aqi,
       {aqi_display_expr("pred_class")} AS predicted_aqi, predicted_aqi AS forecast_aqi, {FORMATTED_METRICS}
FROM scored
"""

DASHBOARD_RECENT_ROWS = f"""
WITH {LANDED_CTES}, recent AS (SELECT * FROM landed QUALIFY {RECENCY_RANK} <= 10), {scored("recent", "main")}
SELECT station_id, (row_number() OVER {STATION_TIME_WINDOW})::INTEGER AS row_no, file_id, {READING},
       pred_aqi, pred_aqi AS forecast_10min, {TIME} AS time
FROM scored
"""

DASHBOARD_WEATHER_TREND = f"""
WITH {LANDED_CTES}
SELECT file_id, unnest(['Temp', 'Humidity']) AS series, station_id, {TIME} AS time,
       unnest([temp, humidity]) AS value
FROM landed
"""

DASHBOARD_AQI_TREND = f"""
WITH {LANDED_CTES}, {scored("landed", "main")}
SELECT file_id, unnest(['Actual AQI', 'Predicted AQI', 'Forecast AQI (+10 min)']) AS series, station_id,
       unnest([{TIME}, {TIME}, {timestamp("time_epoch + 600")}]) AS time,
       unnest([aqi, pred_aqi, pred_aqi]) AS value,
       max({TIME}) OVER (PARTITION BY station_id) AS last_time
FROM scored
"""

DASHBOARD_FROM_HISTORY = f"""
WITH {LANDED_CTES},
switch AS (SELECT 86400 * floor(max(epoch(modified_at)) / 86400) AS midnight FROM landed_files),
early AS (SELECT * FROM landed WHERE epoch(modified_at) < (SELECT midnight FROM switch)),
late AS (SELECT * FROM landed ANTI JOIN early USING (file_id)),
{scored("early", "small", "before_switch")}, {scored("late", "main", "after_switch")},
stored AS (SELECT *, 'small' AS model_name FROM before_switch UNION ALL SELECT *, 'main' FROM after_switch),
ranked AS (SELECT *, {RECENCY_RANK} AS age, count(*) OVER (PARTITION BY station_id) AS points FROM stored)
SELECT file_id, station_id, model_name, {TIME} AS time, temp, humidity, aqi, pred_aqi, pred_aqi AS forecast_10min,
       {timestamp("time_epoch + 600")} AS forecast_time, max({TIME}) OVER (PARTITION BY station_id) AS last_time,
       if(age <= 10, least(points, 10) + 1 - age, NULL)::INTEGER AS row_no,
       if(age = 1, {aqi_display_expr("pred_class")}, NULL) AS predicted_card
FROM ranked
"""
