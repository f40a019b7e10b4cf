"""DuckDB SQL fragments shared by the other `_sql` modules.

The queries favour simplicity over performance, for example by using windows over a station's full history and
pairwise joins. They are meant for test-sized tables, as an independent check of the Spark jobs.
"""

WEATHER = "temp, humidity, pressure, wind_speed, cloudiness"
POLLUTANTS = "pm2_5, pm10, co, no2, o3"
FEATURES = f"{WEATHER}, {POLLUTANTS}"
AIR = f"aqi, {POLLUTANTS}"
MEASUREMENTS = f"{WEATHER}, {AIR}"
READING = f"time_epoch, {MEASUREMENTS}"

MAX_TREE_DEPTH = 7


def each(columns: str, template: str, separator: str = ", ") -> str:
    """Substitute each column name for `{0}` in `template` and join the results with `separator`."""
    return separator.join(template.format(column) for column in columns.split(", "))


def present(columns: str) -> str:
    """Build a predicate that is true when none of the columns is null or NaN."""
    return f"coalesce({each(columns, 'NOT isnan({0}::DOUBLE)', ' AND ')}, false)"


def json_double(document: str, path: str) -> str:
    arguments = f"{document}, '$.{path}'"
    return f"if(json_type({arguments}) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), json_extract({arguments}), NULL)::DOUBLE"


def json_integer(document: str, path: str, sql_type: str = "INTEGER") -> str:
    arguments = f"{document}, '$.{path}'"
    return f"TRY_CAST(if(json_type({arguments}) IN ('BIGINT', 'UBIGINT'), json_extract({arguments}), NULL) AS {sql_type})"


def json_text(document: str, path: str) -> str:
    arguments = f"{document}, '$.{path}'"
    return f"if(json_type({arguments}) = 'VARCHAR', json_extract_string({arguments}), NULL)"


def json_list(document: str, path: str) -> str:
    return f"if(json_type({document}, '$.{path}') = 'ARRAY', json_extract({document}, '$.{path}[*]'), NULL)"


def timestamp(epoch: str) -> str:
    return f"make_timestamp(({epoch})::BIGINT * 1000000)"


def aqi_label_expr(value: str) -> str:
    return (
        f"CASE {value} WHEN 1 THEN 'Good' WHEN 2 THEN 'Fair' WHEN 3 THEN 'Moderate' WHEN 4 THEN 'Poor'"
        " WHEN 5 THEN 'Very Poor' ELSE 'Unknown' END"
    )


def aqi_display_expr(aqi_class: str) -> str:
    return f"{aqi_class} || ' (' || {aqi_label_expr(aqi_class)} || ')'"


def scored(source: str, model_name: str, cte_name: str = "scored") -> str:
    """Build CTEs that score `source` with a deployed model; the last, `cte_name`, adds `pred_aqi` and `pred_class`.

    `<cte_name>_<n>` holds the node that each distinct feature vector reaches in each tree after n traversal steps.
    """
    feature_value = f"""CASE feature {each(FEATURES, "WHEN '{0}' THEN {0}", " ")} END"""
    traversal_ctes = "".join(f"""
    {cte_name}_{depth} AS (
        SELECT {FEATURES}, credited, node_value - value_before AS credit, node.*
        FROM (
            SELECT {FEATURES}, tree_no, feature AS credited, node_value AS value_before,
                   CASE WHEN left_no = -1 THEN node_no WHEN {feature_value} <= threshold THEN left_no ELSE right_no END
                       AS node_no
            FROM {cte_name}_{depth - 1}
        ) LEFT JOIN {cte_name}_nodes node USING (tree_no, node_no)
    ),""" for depth in range(1, MAX_TREE_DEPTH + 1))
    return f"""
    {cte_name}_nodes AS (SELECT * FROM forest_nodes WHERE model_name = '{model_name}'),
    {cte_name}_0 AS (SELECT * FROM (SELECT DISTINCT {FEATURES} FROM {source}) JOIN {cte_name}_nodes ON node_no = 0),{traversal_ctes}
    {cte_name} AS (
        SELECT *, round_even(pred_aqi, 0)::INTEGER AS pred_class
        FROM {source} LEFT JOIN (
            SELECT {FEATURES}, sum(node_value) / count(*) AS pred_aqi FROM {cte_name}_{MAX_TREE_DEPTH} GROUP BY ALL
        ) USING ({FEATURES})
    )"""


TIME = timestamp("time_epoch")
HOUR_START = f"date_trunc('hour', {TIME})"
OBS_DATE = f"{TIME}::DATE"
IS_PLAUSIBLE = (
    f"{each(FEATURES, 'isfinite({0}::DOUBLE)', ' AND ')} AND least({POLLUTANTS}) >= 0"
)
RECENCY_RANK = (
    "row_number() OVER (PARTITION BY station_id ORDER BY time_epoch DESC, file_id DESC)"
)
STATION_TIME_WINDOW = "(PARTITION BY station_id ORDER BY time_epoch, file_id)"
FORMATTED_METRICS = f"""
    printf('%.1f', temp) AS temp, printf('%.0f', humidity) AS humidity, printf('%.1f', wind_speed) AS wind_speed,
    cloudiness::VARCHAR AS cloudiness, {each("pm2_5, pm10", "printf('%.1f', {0}) AS {0}")},
    {each("co, no2, o3", "printf('%.2f', {0}) AS {0}")}"""

# `points`: the first history row per file. `plausible`: the subset that is valid for computing statistics.
HISTORY_CTES = f"""
    points AS (
        SELECT file_id, station_id, {READING} FROM observations
        QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY air_pos) = 1
    ),
    plausible AS (SELECT * FROM points WHERE {IS_PLAUSIBLE})"""


def parsed(source: str, clock: str = "polled", file_id: str = "file_id") -> str:
    """Build CTEs that parse the JSON `content` column of the files in `source`.

    `envelopes` has one row per file and `elements` one per `air.list` element. `complete` keeps the elements
    with no missing reading values, and `landed` keeps the first complete row per file.
    """
    return f"""
    documents AS (
        SELECT *, if(json_valid(text) AND regexp_full_match(text, '[{{][^\\r\\n]*'), text, NULL) AS doc
        FROM (SELECT *, trim(content, E' \\t\\r\\n') AS text FROM {source})
    ),
    envelopes AS (
        SELECT *,
               {json_integer("doc", "timestamp", "BIGINT")} AS polled,
               {json_integer("doc", "weather.dt", "BIGINT")} AS weather_dt,
               {clock} AS time_epoch,
               {each("temp, humidity, pressure", json_double("doc", "weather.main.{0}") + " AS {0}")},
               {json_double("doc", "weather.wind.speed")} AS wind_speed,
               {json_integer("doc", "weather.clouds.all")} AS cloudiness,
               {json_list("doc", "air.list")} AS air_list,
               len(air_list)::INTEGER AS air_elements
        FROM documents
    ),
    elements AS (
        SELECT *,
               {json_integer("element", "dt", "BIGINT")} AS air_dt,
               {json_integer("element", "main.aqi")} AS aqi,
               {each(POLLUTANTS, json_double("element", "components.{0}") + " AS {0}")}
        FROM (SELECT *, unnest(air_list) AS element, unnest(range(air_elements))::INTEGER AS air_pos FROM envelopes)
    ),
    complete AS (SELECT * FROM elements WHERE {present(READING)}),
    landed AS (SELECT * FROM complete QUALIFY air_pos = min(air_pos) OVER (PARTITION BY {file_id}))"""


JSON_FILES = "(SELECT * FROM landed_files WHERE ends_with(file_name, '.json'))"
LANDED_CTES = parsed(JSON_FILES)
LANDING_RANK = "row_number() OVER (PARTITION BY station_id ORDER BY modified_at DESC, file_name DESC, file_id DESC)"

LEGACY_FILES = """(
    SELECT * FROM legacy_writes
    QUALIFY row_number() OVER (PARTITION BY station_id, file_name ORDER BY modified_at DESC, write_id DESC) = 1
)"""

# `shown`: the legacy poller's points, numbered per station, for stations with at least two points.
LEGACY_CTES = f"""{parsed(LEGACY_FILES, clock="weather_dt", file_id="write_id")},
    shown AS (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY file_name) AS point_no,
               count(*) OVER (PARTITION BY station_id) AS points
        FROM landed QUALIFY points >= 2
    )"""

ANSWERED_POLLS = """(
    SELECT poll_id, w.station_id, w.poll_epoch, w.body AS weather_body, a.body AS air_body,
           epoch_us(w.logged_at) AS weather_logged, epoch_us(a.logged_at) AS air_logged,
           translate(
               printf('{"poll_id":%d,"station_id":%d,"timestamp":%d,"weather":%s,"air":%s}',
                      poll_id, w.station_id, w.poll_epoch, w.body, a.body),
               E'\\r\\n', '  ') AS content
    FROM (SELECT DISTINCT * FROM weather_responses) w JOIN (SELECT DISTINCT * FROM air_responses) a USING (poll_id)
    WHERE json_valid(w.body) AND json_valid(a.body)
)"""

ALL_POLLS = """(
    SELECT poll_id, coalesce(w.station_id, a.station_id) AS station_id,
           coalesce(w.poll_epoch, a.poll_epoch) AS poll_epoch,
           (w.status = 200 AND json_valid(w.body)) IS NOT TRUE AS weather_failed,
           (a.status = 200 AND json_valid(a.body)) IS NOT TRUE AS air_failed,
           translate(
               printf('{"weather":%s,"air":%s}', if(weather_failed, '{}', w.body), if(air_failed, '{}', a.body)),
               E'\\r\\n', '  ') AS envelope
    FROM (SELECT DISTINCT * FROM weather_responses) w FULL JOIN (SELECT DISTINCT * FROM air_responses) a USING (poll_id)
)"""
