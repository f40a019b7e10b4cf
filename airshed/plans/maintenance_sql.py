"""DuckDB SQL equivalents of `plans.maintenance`."""

from airshed.plans.shared_sql import (
    RECENCY_RANK,
    HISTORY_CTES,
    HOUR_START,
    IS_PLAUSIBLE,
    LANDED_CTES,
    OBS_DATE,
    READING,
    each,
)

APPEND_OBSERVATIONS = f"""
WITH {LANDED_CTES},
stored AS (
    SELECT station_id, file_id, air_pos, 0 AS run FROM observations
    UNION ALL SELECT station_id, file_id, air_pos, unnest([1, 2]) FROM complete
)
SELECT station_id, count(*) FILTER (run = 0) AS rows_before, count(*) FILTER (run = 1) AS rows_per_run,
       count(*) AS rows_after, count(DISTINCT (file_id, air_pos)) AS distinct_rows
FROM stored GROUP BY station_id
"""

MERGE_NEW_OBSERVATIONS = f"""
WITH {LANDED_CTES}
SELECT DISTINCT file_id, air_pos, station_id, {READING}, false AS inserted FROM observations
UNION ALL
SELECT file_id, air_pos, station_id, {READING}, true FROM complete ANTI JOIN observations USING (file_id, air_pos)
"""

COMPACT_OBSERVATIONS = f"""
SELECT file_id, air_pos, station_id, {READING}, {OBS_DATE} AS obs_date, count(*) AS copies
FROM observations GROUP BY ALL
"""

UPSERT_STATION_LATEST = f"""
WITH {HISTORY_CTES}, {LANDED_CTES},
candidates AS (
    SELECT station_id, file_id, {READING}, false AS is_landed FROM points QUALIFY {RECENCY_RANK} = 1
    UNION ALL
    SELECT station_id, file_id, {READING}, true FROM landed QUALIFY {RECENCY_RANK} = 1
)
SELECT station_id, file_id, {READING},
       CASE WHEN NOT is_landed THEN 'kept'
            WHEN count(*) OVER (PARTITION BY station_id) = 1 THEN 'inserted' ELSE 'updated' END AS outcome
FROM candidates
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY time_epoch DESC, file_id DESC, is_landed) = 1
"""

REFRESH_HOURLY_SUMMARY = f"""
WITH {HISTORY_CTES}, {LANDED_CTES},
all_points AS (
    SELECT station_id, {READING}, false AS is_new FROM points
    UNION ALL
    SELECT station_id, {READING}, true FROM landed ANTI JOIN observations USING (file_id)
)
SELECT station_id, {HOUR_START} AS hour_start, count(*) AS points,
       {each("temp, humidity, pm2_5, pm10", "avg({0}) AS mean_{0}")},
       max(pm2_5) AS max_pm2_5, max(aqi) AS max_aqi,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS outcome
FROM all_points WHERE {IS_PLAUSIBLE} GROUP BY ALL
"""
