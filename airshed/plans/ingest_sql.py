"""DuckDB SQL equivalents of `plans.ingest`."""

from airshed.plans.shared_sql import (
    AIR,
    ANSWERED_POLLS,
    LANDED_CTES,
    READING,
    WEATHER,
    json_double,
    json_integer,
    json_list,
    json_text,
    parsed,
    present,
)

LAND_ENVELOPES = f"""
WITH {parsed(ANSWERED_POLLS, file_id="poll_id")}
SELECT poll_id, station_id, time_epoch, content AS envelope, temp, air_elements FROM envelopes
"""

COLLECT_OBSERVATIONS = (
    f"WITH {LANDED_CTES} SELECT file_id, air_pos, station_id, {READING} FROM complete"
)

SCAN_ENVELOPES = f"""
WITH {LANDED_CTES}
SELECT file_id, station_id, file_name, modified_at, doc IS NOT NULL AS is_envelope, time_epoch, weather_dt,
       {WEATHER}, air_elements
FROM envelopes
"""

FLATTEN_BY_PROVIDER_CLOCK = f"""
WITH {parsed("landed_files", clock="weather_dt")}
SELECT file_id, air_pos, station_id, {READING} FROM complete
"""

EXTRACT_EXTENDED_FIELDS = f"""
WITH {LANDED_CTES},
described AS (
    SELECT *, [{json_text("sky", "main")} FOR sky IN {json_list("doc", "weather.weather")}] AS skies
    FROM envelopes WHERE doc IS NOT NULL
)
SELECT file_id, station_id,
       {json_text("doc", "weather.name")} AS place_name,
       {json_double("doc", "weather.coord.lat")} AS lat,
       {json_double("doc", "weather.coord.lon")} AS lon,
       {json_double("doc", "weather.main.feels_like")} AS feels_like,
       {json_integer("doc", "weather.visibility")} AS visibility,
       {json_integer("doc", "weather.wind.deg")} AS wind_deg,
       {json_double("doc", "weather.wind.gust")} AS wind_gust,
       {json_double("doc", "weather.rain.1h")} AS rain_1h,
       if(skies IS NULL, NULL, coalesce(list_aggregate(skies, 'string_agg', ','), '')) AS conditions,
       {json_double("doc", "air.list[0].components.so2")} AS so2,
       {json_double("doc", "air.list[0].components.nh3")} AS nh3
FROM described
"""

AIR_SERIES_BY_PROVIDER_TIME = f"""
WITH {LANDED_CTES}
SELECT station_id, air_dt, file_id, {AIR},
       count(*) OVER measurement AS reports, count(DISTINCT ({AIR})) OVER measurement AS versions
FROM elements WHERE {present(f"polled, air_dt, {AIR}")}
WINDOW measurement AS (PARTITION BY station_id, air_dt)
QUALIFY row_number() OVER (measurement ORDER BY polled DESC, file_id DESC, air_pos) = 1
"""
