"""DuckDB SQL equivalents of the exact (non-approximate) reports in `plans.reports`."""

from airshed.plans.shared_sql import (
    RECENCY_RANK,
    HISTORY_CTES,
    HOUR_START,
    IS_PLAUSIBLE,
    LANDED_CTES,
    MEASUREMENTS,
    OBS_DATE,
    TIME,
    each,
    json_integer,
    json_text,
    aqi_label_expr,
    timestamp,
)

_LOCAL_POINTS_CTES = f"""{HISTORY_CTES},
    local_points AS (
        SELECT *, {timestamp("time_epoch + coalesce(utc_offset, 0)")} AS local_time,
               local_time::DATE AS local_date, hour(local_time)::INTEGER AS local_hour
        FROM plausible LEFT JOIN stations USING (station_id)
    )"""

_NEARBY_CTE = """
    nearby AS (
        SELECT a.station_id, b.station_id AS other_id
        FROM stations a JOIN stations b ON a.station_id <> b.station_id AND b.lat BETWEEN a.lat - 1 AND a.lat + 1
        WHERE sin(radians(b.lat - a.lat) / 2) ** 2
              + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
              <= sin(25 / 6371 / 2) ** 2
    )"""

LATEST_AIR_QUALITY = f"""
WITH {HISTORY_CTES}
SELECT station_id, station_name, country, file_id, {TIME} AS time, aqi, {aqi_label_expr("aqi")} AS aqi_label, pm2_5, pm10
FROM points LEFT JOIN stations USING (station_id) QUALIFY {RECENCY_RANK} = 1
"""

DAILY_STATION_REPORT = f"""
WITH {_LOCAL_POINTS_CTES},
by_hour AS (
    SELECT station_id, local_date, local_hour, count(*) AS points, bool_or(aqi IN (4, 5)) AS is_poor,
           min(temp) AS min_temp, max(temp) AS max_temp, max(aqi) AS max_aqi,
           {each("temp, pm2_5, pm10", "avg({0}) AS mean_{0}")}
    FROM local_points GROUP BY ALL
),
usual AS (
    SELECT station_id, local_date, aqi AS usual_aqi FROM local_points GROUP BY station_id, local_date, aqi
    QUALIFY row_number() OVER (PARTITION BY station_id, local_date ORDER BY count(*) DESC, aqi DESC) = 1
)
SELECT station_id, local_date, sum(points)::BIGINT AS points, count(*)::INTEGER AS hours_covered,
       (count(*) FILTER (is_poor))::INTEGER AS poor_hours, min(min_temp) AS min_temp, max(max_temp) AS max_temp,
       {each("temp, pm2_5, pm10", "avg(mean_{0}) AS mean_{0}")}, max(max_aqi) AS max_aqi, usual_aqi
FROM by_hour JOIN usual USING (station_id, local_date) GROUP BY ALL
"""

DIURNAL_PROFILE = f"""
WITH {_LOCAL_POINTS_CTES},
by_hour AS (
    SELECT station_id, local_date, local_hour, {each("temp, pm2_5, no2, o3", "avg({0}) AS {0}")}
    FROM local_points GROUP BY ALL
)
SELECT station_id, local_hour, count(*) AS days, {each("temp, pm2_5, no2, o3", "avg({0}) AS mean_{0}")}
FROM by_hour GROUP BY ALL
"""

WORST_STATIONS_BY_COUNTRY = f"""
WITH {HISTORY_CTES},
by_day AS (
    SELECT {OBS_DATE} AS obs_date, station_id, country, count(*) AS points, sum(aqi) / count(*) AS mean_aqi,
           max(pm2_5) AS max_pm2_5
    FROM plausible LEFT JOIN stations USING (station_id) GROUP BY ALL
)
SELECT obs_date, station_id, country, (row_number() OVER worst_first)::INTEGER AS rank_no,
       points, mean_aqi, max_pm2_5
FROM by_day
WINDOW worst_first AS (PARTITION BY country, obs_date ORDER BY mean_aqi DESC, max_pm2_5 DESC, station_id)
QUALIFY rank_no <= 10
"""

NETWORK_AQI_ROLLUP = f"""
WITH {HISTORY_CTES},
by_hour AS (
    SELECT station_id, country, {OBS_DATE} AS obs_date, {HOUR_START} AS hour_start, max(aqi) AS worst
    FROM points LEFT JOIN stations USING (station_id) WHERE aqi BETWEEN 1 AND 5 GROUP BY ALL
)
SELECT CASE grouping(country, obs_date) WHEN 0 THEN 'country_day' WHEN 1 THEN 'country' ELSE 'network' END AS grain,
       country, obs_date, count(DISTINCT station_id) AS station_count, count(*) AS station_hours,
       count(*) FILTER (worst = 1) AS good_hours, count(*) FILTER (worst = 2) AS fair_hours,
       count(*) FILTER (worst = 3) AS moderate_hours, count(*) FILTER (worst = 4) AS poor_hours,
       count(*) FILTER (worst = 5) AS very_poor_hours
FROM by_hour GROUP BY ROLLUP (country, obs_date) HAVING count(*) > 0
"""

FEATURE_CORRELATIONS = f"""
WITH {HISTORY_CTES},
cells AS (
    SELECT file_id, name, value,
           rank() OVER (PARTITION BY name ORDER BY value) + (count(*) OVER (PARTITION BY name, value) - 1) / 2
               AS mean_rank
    FROM (UNPIVOT plausible ON {MEASUREMENTS} INTO NAME name VALUE value)
),
measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS points,
           corr(a.value, b.value) AS pearson, corr(a.mean_rank, b.mean_rank) AS spearman
    FROM cells a JOIN cells b ON a.file_id = b.file_id AND a.name < b.name GROUP BY ALL
),
names AS (SELECT unnest([{each(MEASUREMENTS, "'{0}'")}]) AS name),
pairs AS (SELECT a.name AS column_a, b.name AS column_b FROM names a JOIN names b ON a.name < b.name)
SELECT column_a, column_b, coalesce(points, 0) AS points,
       nullif(pearson, 'nan') AS pearson, nullif(spearman, 'nan') AS spearman
FROM pairs LEFT JOIN measured USING (column_a, column_b)
"""

POLLUTION_BY_CONDITION_AND_WIND = f"""
WITH {LANDED_CTES},
described AS (
    SELECT *, lower(trim({json_text("doc", "weather.weather[0].main")}, ' ')) AS condition,
           ({json_integer("doc", "weather.wind.deg")} % 360 + 360) % 360 AS degrees
    FROM landed WHERE {IS_PLAUSIBLE}
)
SELECT station_id, if(condition <> '', condition, 'unknown') AS sky,
       CASE WHEN degrees IS NULL THEN 'unknown' WHEN degrees >= 338 OR degrees <= 22 THEN 'N'
            ELSE ['NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][1 + (degrees - 23) // 45] END AS sector,
       count(*) AS points, count(*) FILTER (aqi IN (4, 5)) AS poor_points,
       {each("wind_speed, pm2_5, pm10", "avg({0}) AS mean_{0}")}
FROM described GROUP BY ALL
"""

NEIGHBOUR_COMPARISON = f"""
WITH {HISTORY_CTES}, {_NEARBY_CTE},
by_hour AS (
    SELECT station_id, {HOUR_START} AS hour_start, avg(pm2_5) AS mean_pm2_5
    FROM plausible SEMI JOIN stations USING (station_id) GROUP BY ALL
)
SELECT own.*, count(other.station_id) AS neighbours, avg(other.mean_pm2_5) AS neighbour_pm2_5,
       own.mean_pm2_5 / nullif(neighbour_pm2_5, 0) AS ratio
FROM by_hour own
LEFT JOIN nearby ON nearby.station_id = own.station_id
LEFT JOIN by_hour other ON other.station_id = nearby.other_id AND other.hour_start = own.hour_start
GROUP BY own.station_id, own.hour_start, own.mean_pm2_5
"""

POLLUTION_ZONES = f"""
WITH RECURSIVE {HISTORY_CTES}, {_NEARBY_CTE},
polluted AS (
    SELECT DISTINCT {OBS_DATE} AS obs_date, station_id
    FROM points SEMI JOIN stations USING (station_id) WHERE aqi IN (4, 5)
),
reached AS (
    SELECT obs_date, station_id, station_id AS origin FROM polluted
    UNION
    SELECT reached.obs_date, other_id, origin
    FROM reached JOIN nearby USING (station_id)
    JOIN polluted ON polluted.station_id = other_id AND polluted.obs_date = reached.obs_date
    WHERE origin < other_id
)
SELECT obs_date, station_id, min(origin) AS zone_id, count(*) OVER (PARTITION BY obs_date, zone_id) AS zone_size
FROM reached GROUP BY obs_date, station_id
"""
