"""DuckDB SQL equivalents of `plans.trends`."""

from airshed.plans.shared_sql import (
    HISTORY_CTES,
    HOUR_START,
    STATION_TIME_WINDOW,
    MEASUREMENTS,
    POLLUTANTS,
    TIME,
    timestamp,
)

COLLAPSE_REPEATED_READINGS = f"""
WITH {HISTORY_CTES},
marked AS (
    SELECT *, [{MEASUREMENTS}] IS DISTINCT FROM lag([{MEASUREMENTS}]) OVER {STATION_TIME_WINDOW} AS opens FROM points
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER {STATION_TIME_WINDOW} AS run_no FROM marked)
SELECT station_id, run_no, count(*) AS polls, min({TIME}) AS valid_from, max({TIME}) AS last_seen,
       lead(valid_from) OVER (PARTITION BY station_id ORDER BY run_no) AS valid_to, {MEASUREMENTS}
FROM numbered GROUP BY station_id, run_no, {MEASUREMENTS}
"""

POLLUTION_EPISODES = f"""
WITH {HISTORY_CTES},
marked AS (
    SELECT *, (lag(aqi) OVER series IN (4, 5) AND time_epoch - lag(time_epoch) OVER series <= 7200) AS goes_on
    FROM plausible WINDOW series AS {STATION_TIME_WINDOW}
),
numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER {STATION_TIME_WINDOW} AS episode_no
    FROM marked WHERE aqi IN (4, 5)
)
SELECT station_id, episode_no, min({TIME}) AS started_at, max({TIME}) AS ended_at,
       max(time_epoch) - min(time_epoch) AS duration_seconds, count(*) AS points, max(aqi) AS max_aqi,
       max(pm2_5) AS peak_pm2_5, first({TIME} ORDER BY pm2_5 DESC, time_epoch) AS peak_at
FROM numbered GROUP BY station_id, episode_no
"""

ROLLING_POLLUTANT_MEANS = f"""
WITH {HISTORY_CTES}
SELECT file_id, station_id, time_epoch, count(*) OVER one_day AS points_24h, count(*) OVER shift AS points_8h,
       avg(pm2_5) OVER one_day AS pm2_5_24h, avg(pm10) OVER one_day AS pm10_24h, avg(o3) OVER shift AS o3_8h
FROM plausible
WINDOW one_day AS (PARTITION BY station_id ORDER BY time_epoch RANGE 86399 PRECEDING),
       shift AS (PARTITION BY station_id ORDER BY time_epoch RANGE 28799 PRECEDING)
"""

AQI_TRANSITIONS = f"""
WITH {HISTORY_CTES},
classes AS (
    SELECT station_id, {HOUR_START} AS hour_start, last(aqi ORDER BY time_epoch, file_id) AS aqi
    FROM points WHERE aqi BETWEEN 1 AND 5 GROUP BY ALL
)
SELECT lead_hours, early.aqi AS from_aqi, late.aqi AS to_aqi, count(*) AS pairs,
       pairs / sum(pairs) OVER (PARTITION BY lead_hours, from_aqi) AS share
FROM (SELECT *, unnest([1, 6, 24]) AS lead_hours FROM classes) early
JOIN classes late
  ON late.station_id = early.station_id AND late.hour_start = early.hour_start + to_hours(lead_hours)
GROUP BY lead_hours, from_aqi, to_aqi
"""

RESAMPLE_TEN_MINUTES = f"""
WITH {HISTORY_CTES},
offers AS (SELECT *, unnest(range(600 * ceil(time_epoch / 600)::BIGINT, time_epoch + 3600, 600)) AS grid FROM points)
SELECT station_id, {timestamp("grid")} AS grid_time, file_id, grid - time_epoch AS age_seconds, {MEASUREMENTS}
FROM offers QUALIFY row_number() OVER (PARTITION BY station_id, grid ORDER BY time_epoch DESC, file_id DESC) = 1
"""

TREND_DOWNSAMPLE = f"""
WITH {HISTORY_CTES},
spans AS (SELECT station_id, min(time_epoch) AS lo, max(time_epoch) AS hi FROM points GROUP BY station_id),
lines AS (UNPIVOT points ON temp, humidity, aqi INTO NAME series VALUE value)
SELECT station_id, series, (200 * (time_epoch - lo) // (hi - lo + 1))::INTEGER AS bucket_no, count(*) AS points,
       min({TIME}) AS first_time, max({TIME}) AS last_time,
       first(value ORDER BY time_epoch, file_id) AS first_value,
       last(value ORDER BY time_epoch, file_id) AS last_value, min(value) AS min_value, max(value) AS max_value
FROM lines JOIN spans USING (station_id) GROUP BY ALL
"""

POLLUTANT_SPIKES = f"""
WITH {HISTORY_CTES},
judged AS (SELECT * FROM plausible QUALIFY count(DISTINCT {HOUR_START}) OVER (PARTITION BY station_id) >= 24),
cells AS (UNPIVOT judged ON {POLLUTANTS} INTO NAME pollutant VALUE value),
centred AS (SELECT *, quantile_disc(value, 0.5) OVER (PARTITION BY station_id, pollutant) AS median_value FROM cells)
SELECT file_id, pollutant, station_id, time_epoch, value, median_value,
       quantile_disc(abs(value - median_value), 0.5) OVER (PARTITION BY station_id, pollutant) AS mad,
       (value - median_value) / (1.4826::DOUBLE * mad) AS score
FROM centred QUALIFY mad > 0 AND score > 10
"""
