"""DuckDB SQL equivalents of `plans.steps`."""

from airshed.plans.shared_sql import (
    RECENCY_RANK,
    AIR,
    ALL_POLLS,
    ANSWERED_POLLS,
    FORMATTED_METRICS,
    FEATURES,
    HISTORY_CTES,
    STATION_TIME_WINDOW,
    JSON_FILES,
    LANDED_CTES,
    LANDING_RANK,
    LEGACY_CTES,
    OBS_DATE,
    READING,
    TIME,
    WEATHER,
    aqi_display_expr,
    each,
    aqi_label_expr,
    parsed,
    present,
    scored,
    timestamp,
)

_LEGACY_WRITES_CTES = parsed("legacy_writes", clock="weather_dt", file_id="write_id")
_PREDICTIONS = (
    f"WITH {scored('observations', 'main')} SELECT file_id, air_pos, pred_aqi"
)
_SCORED_POINT_COLUMNS = f"station_id, file_id, {READING}, pred_aqi, pred_aqi AS forecast_10min, {TIME} AS time"

FILTERED_SCAN = (
    f"SELECT file_id, station_id, file_name, modified_at, content FROM {JSON_FILES}"
)

JSON_SCAN_LEGACY = f"""
WITH {_LEGACY_WRITES_CTES}
SELECT write_id, doc IS NOT NULL AS is_envelope, weather_dt, {WEATHER}, air_elements FROM envelopes
"""

SOURCE_LINEAGE = f"""
WITH {LANDED_CTES} SELECT file_id, air_pos, file_name AS source_file, modified_at AS source_mtime FROM complete
"""

PARQUET_SCAN = f"SELECT file_id, air_pos, station_id, {READING} FROM observations"

PROJECT_WEATHER = (
    f"WITH {LANDED_CTES} SELECT file_id, time_epoch, {WEATHER} FROM envelopes"
)

EXPLODE_AIR = f"WITH {LANDED_CTES} SELECT file_id, air_pos, air_dt FROM elements"

PROJECT_POLLUTANTS = f"WITH {LANDED_CTES} SELECT file_id, air_pos, {AIR} FROM elements"

DROP_INCOMPLETE = f"{PROJECT_POLLUTANTS} WHERE {present(AIR)}"

FLATTEN_OBSERVATIONS = (
    f"WITH {LANDED_CTES} SELECT file_id, air_pos, station_id, {READING} FROM complete"
)

FLATTEN_LEGACY = f"WITH {_LEGACY_WRITES_CTES} SELECT write_id, air_pos, station_id, {READING} FROM complete"

FEATURE_PROJECTION = f"""
SELECT file_id, air_pos, {each(f"time_epoch, {FEATURES}", "{0}::DOUBLE AS {0}")} FROM observations
"""

ASSEMBLE_ENVELOPE = f"""
SELECT poll_id, station_id, poll_epoch AS time_epoch, content AS envelope FROM {ANSWERED_POLLS}
"""

ASSEMBLE_ENVELOPE_LENIENT = f"SELECT * FROM {ALL_POLLS}"

NEWEST_FILE = f"SELECT station_id, file_id, file_name, modified_at FROM {JSON_FILES} QUALIFY {LANDING_RANK} = 1"

MIN_HISTORY_GATE = (
    f"WITH {LEGACY_CTES} SELECT write_id, station_id, point_no, points FROM shown"
)

FIRST_ROW_PER_ENVELOPE = f"WITH {HISTORY_CTES} SELECT * FROM points"

LATEST_OBSERVATION = f"WITH {HISTORY_CTES} SELECT station_id, file_id, {READING} FROM points QUALIFY {RECENCY_RANK} = 1"

RECENT_OBSERVATIONS = f"""
WITH {HISTORY_CTES}, recent AS (SELECT * FROM points QUALIFY {RECENCY_RANK} <= 10)
SELECT *, (row_number() OVER {STATION_TIME_WINDOW})::INTEGER AS row_no FROM recent
"""

SCORED_HISTORY = f"WITH {LANDED_CTES}, {scored('landed', 'main')} SELECT {_SCORED_POINT_COLUMNS} FROM scored"

HISTORY_APPEND = f"""
WITH {HISTORY_CTES}, {LANDED_CTES},
appended AS (SELECT * FROM points UNION ALL SELECT file_id, station_id, {READING} FROM landed),
{scored("appended", "main")}
SELECT {_SCORED_POINT_COLUMNS} FROM scored
"""

SCORE_NOWCAST = f"{_PREDICTIONS} FROM scored"

FORECAST_HORIZON = f"{_PREDICTIONS}, pred_aqi AS forecast_10min FROM scored"

ROUND_PREDICTION = f"{_PREDICTIONS}, pred_class FROM scored"

AQI_LABEL = f"{_PREDICTIONS}, {aqi_label_expr('pred_class')} AS pred_label FROM scored"

AQI_LABEL_STRICT = (
    f"{_PREDICTIONS}, {aqi_label_expr('pred_aqi')} AS strict_label FROM scored"
)

AQI_DISPLAY = (
    f"{_PREDICTIONS}, {aqi_display_expr('pred_class')} AS predicted_aqi FROM scored"
)

PREDICTION_RESIDUAL = f"{_PREDICTIONS}, pred_aqi - aqi AS residual FROM scored"

EPOCH_TO_TIMESTAMP = f"""
SELECT file_id, air_pos, time_epoch, {TIME} AS time, {OBS_DATE} AS obs_date FROM observations
"""

SHIFT_HORIZON = f"""
SELECT file_id, air_pos, time_epoch, {timestamp("time_epoch + 600")} AS forecast_time FROM observations
"""

FORMAT_METRICS = f"SELECT file_id, air_pos, {FORMATTED_METRICS} FROM observations"

STREAM_INGEST = f"""
WITH {parsed(ANSWERED_POLLS, file_id="poll_id")}
SELECT poll_id AS file_id, air_pos, station_id, {READING} FROM complete
"""
