"""Test data builders. All data is synthetic, including the deliberately malformed JSON and error pages."""

import datetime
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from airshed.schema import FEATURES, POLLUTANTS
from airshed.sources.dataset import TABLE_SCHEMAS

MIDNIGHT_EPOCH = 1_709_251_200
HOUR, DAY = 3600, 86400
SKEWED_STATION_ID = 1

DEFAULT_READING_VALUES = {
    "temp": 21.5,
    "humidity": 60.0,
    "pressure": 1010.0,
    "wind_speed": 3.25,
    "cloudiness": 40,
    "aqi": 2,
    "pm2_5": 12.5,
    "pm10": 25.0,
    "co": 110.0,
    "no2": 0.5,
    "o3": 41.0,
}


def moment(epoch):
    return datetime.datetime.fromtimestamp(epoch, datetime.UTC)


def to_table(schema, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark, schema, rows):
    return spark.createDataFrame(to_table(schema, rows), schema)


def write_tables(output_dir, **rows_by_table):
    """Write every input table as Parquet. Omitted tables are written empty."""
    Path(output_dir).mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_table(schema, rows_by_table.get(name, [])),
            Path(output_dir, f"{name}.parquet"),
        )
    return str(output_dir)


def make_observation(
    file_id, station_id=1, time_epoch=MIDNIGHT_EPOCH, air_pos=0, **values
):
    return dict(
        file_id=file_id,
        air_pos=air_pos,
        station_id=station_id,
        time_epoch=time_epoch,
        **DEFAULT_READING_VALUES | values,
    )


def weather_body(dt=MIDNIGHT_EPOCH, **values):
    values = DEFAULT_READING_VALUES | values
    return {
        "dt": dt,
        "main": {name: values[name] for name in ("temp", "humidity", "pressure")},
        "wind": {"speed": values["wind_speed"]},
        "clouds": {"all": values["cloudiness"]},
    }


def make_air_element(dt=MIDNIGHT_EPOCH, **values):
    values = DEFAULT_READING_VALUES | values
    return {
        "dt": dt,
        "main": {"aqi": values["aqi"]},
        "components": {name: values[name] for name in POLLUTANTS},
    }


def envelope(timestamp=MIDNIGHT_EPOCH, elements=None, **values):
    elements = [make_air_element(**values)] if elements is None else elements
    return {
        "timestamp": timestamp,
        "weather": weather_body(**values),
        "air": {"list": elements},
    }


def make_landed_file(file_id, content, station_id=1, landed=MIDNIGHT_EPOCH, name=None):
    return {
        "file_id": file_id,
        "station_id": station_id,
        "file_name": name or f"poll_{file_id}.json",
        "modified_at": moment(landed),
        "content": json.dumps(content) if isinstance(content, dict) else content,
    }


def make_response(
    poll_id,
    body,
    station_id=1,
    poll_epoch=MIDNIGHT_EPOCH,
    logged_epoch=None,
    status=200,
    elapsed_ms=100,
):
    return {
        "poll_id": poll_id,
        "station_id": station_id,
        "poll_epoch": poll_epoch,
        "logged_at": moment(poll_epoch if logged_epoch is None else logged_epoch),
        "elapsed_ms": elapsed_ms,
        "status": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def make_tree_nodes(model_name, tree_no, tree):
    """Flatten a tree of nested `(value, feature, threshold, left, right)` tuples into node rows. Leaves are numbers."""
    rows, queue = [], [tree]
    for node_no, node in enumerate(queue):
        value, feature, threshold, *children = (
            node if isinstance(node, tuple) else (node, "", 0.0)
        )
        left_no, right_no = (len(queue), len(queue) + 1) if children else (-1, -1)
        queue.extend(children)
        columns = TABLE_SCHEMAS["forest_nodes"].names
        rows.append(
            dict(
                zip(
                    columns,
                    (
                        model_name,
                        tree_no,
                        node_no,
                        feature,
                        threshold,
                        left_no,
                        right_no,
                        value,
                    ),
                )
            )
        )
    return rows


def make_deployed_models():
    """Build two forests small enough that predictions often equal a class value or lie halfway between two."""
    rng = random.Random(1)

    def build_tree(depth):
        value = float(rng.randint(0, 6))
        if depth == 0:
            return value
        feature = rng.choice(FEATURES)
        return (
            value,
            feature,
            float(DEFAULT_READING_VALUES[feature]),
            build_tree(depth - 1),
            build_tree(rng.randrange(depth)),
        )

    depths = {"main": (7, 4, 3, 0), "small": (5, 2)}
    trees = (
        (name, tree_no, build_tree(depth))
        for name in depths
        for tree_no, depth in enumerate(depths[name])
    )
    return [row for named_tree in trees for row in make_tree_nodes(*named_tree)]


def make_edge_case_tables():
    """Build tables with ties, boundary values, dirty data and skew (one station has over a third of the rows)."""
    rng = random.Random(7)
    weather, air = _responses(rng)
    return {
        "stations": _make_stations(),
        "observations": _generate_observations(rng),
        "landed_files": _generate_landed_files(rng),
        "legacy_writes": _generate_legacy_writes(rng),
        "weather_responses": weather,
        "air_responses": air,
        "forest_nodes": make_deployed_models(),
    }


def _make_stations():
    rows = [
        (1, " Busy ", "AA", 10.0, 179.95, 20700, 15),
        (2, "Across the line", "AA", 10.0, -179.95, -43200, 600),
        (3, None, None, 10.0, -179.95, None, 0),
        (4, "", "aa", 10.2, -179.95, 1, -5),
        (5, "北極", "BB", 89.95, 0.0, 50400, 2**31 - 1),
        (6, "北極", "BB", 89.95, 180.0, -12600, 1800),
        (-7, "Negative", "", -90.0, 0.0, 0, 15),
        (99, "Never polled", "CC", 10.0, 180.0, 0, 15),
        *(
            (station_id, "Chain", "AA", 0.0, 0.2 * station_id, 0, 3600)
            for station_id in range(10, 24)
        ),
    ]
    return [dict(zip(TABLE_SCHEMAS["stations"].names, row)) for row in rows]


def _polls(rng, count):
    """Yield (station_id, epoch) pairs with time gaps on both sides of every job threshold."""
    gaps = (
        0,
        0,
        0,
        1,
        15,
        15,
        30,
        60,
        61,
        300,
        539,
        540,
        600,
        660,
        661,
        2400,
        3600,
        7200,
        7201,
        28800,
        DAY,
    )
    station_ids = (
        [SKEWED_STATION_ID] * 30 + [2, 3, 4, 5, 6, -7, 8] * 3 + list(range(10, 24))
    )
    last_poll_epochs = {-7: -DAY}
    for _ in range(count):
        station_id = rng.choice(station_ids)
        gap = rng.choice(gaps[:10] if station_id >= 10 else gaps)
        last_poll_epochs[station_id] = (
            last_poll_epochs.get(station_id, MIDNIGHT_EPOCH) + gap
        )
        yield station_id, last_poll_epochs[station_id]


def _generate_reading_values(rng):
    if rng.random() < 0.3:
        return {"aqi": 4}
    values = {
        name: DEFAULT_READING_VALUES[name] + rng.choice((-0.5, 0, 0.25, 0.125, 2.175))
        for name in FEATURES
    }
    values |= {
        "cloudiness": rng.choice((0, 40, 41, 100)),
        "aqi": rng.choice((1, 2, 3, 4, 4, 5)),
    }
    edge_cases = [
        {"aqi": 0},
        {"aqi": 6},
        {"temp": -0.04},
        {"temp": -0.0},
        {"temp": 0.0},
        {"temp": 301.15},
        {"temp": -math.inf},
        {"humidity": 62.5},
        {"humidity": 100.5},
        {"pressure": 849.0, "cloudiness": 101},
        {"pm2_5": 0.0},
        {"pm2_5": 900.0, "o3": 1e5},
        {"pm10": -9999.0},
        {"co": math.inf},
    ]
    return values | (rng.choice(edge_cases) if rng.random() < 0.3 else {})


def _generate_observations(rng):
    rows = []
    for file_id, (station_id, epoch) in zip(
        rng.sample(range(1000), 1000), _polls(rng, 1000)
    ):
        for air_pos in rng.choice(([0], [0], [0], [2], [3, 1, 7])):
            rows += [
                make_observation(
                    file_id, station_id, epoch, air_pos, **_generate_reading_values(rng)
                )
            ] * rng.choice((1, 1, 1, 3))
    return rows + [make_observation(5000, station_id=77)] * 300


def _generate_file_content(rng, epoch):
    values = _generate_reading_values(rng) | {
        "dt": epoch - epoch % 600 - rng.choice((0, 0, 600))
    }
    payload = envelope(epoch, **values)
    valid_element = make_air_element(**values)
    weather = payload["weather"]
    weather["name"] = rng.choice(
        ("Zürich ", 'say "NaN"', "Infinity", "", 12, None, {"x": 1})
    )
    weather["wind"]["deg"] = rng.choice(
        (0, 22, 23, 337, 338, 360, -1, -400, 2**31 - 1, 90.0, "90", None)
    )
    weather["weather"] = rng.choice(
        ([{"main": " Rain "}, {"main": "Mist"}], [{"main": "RAIN"}], [], None, "x")
    )
    weather["rain"] = rng.choice(({"1h": 2}, {"1h": "2"}, {}, 3))
    invalid_overrides = [
        {"timestamp": None},
        {"timestamp": str(epoch)},
        {"timestamp": float(epoch)},
        {"weather": {"cod": 401, "message": "no"}},
        {"weather": weather | {"dt": None}},
        {"weather": weather | {"clouds": {"all": 40.0}}},
        {"weather": weather | {"weather": [5, {"main": 5}, None, {"main": "Fog"}]}},
        {"weather": weather_body(temp="Infinity")},
        {"weather": weather_body(humidity=math.nan)},
        {"weather": weather_body(**values | {"humidity": 60})},
        {"air": []},
        {"air": {"list": []}},
        {"air": {"list": valid_element}},
        {"air": {"list": [None, make_air_element(o3=math.nan)]}},
        {
            "air": {
                "list": [
                    7,
                    [valid_element],
                    make_air_element(aqi=2.0),
                    valid_element,
                    make_air_element(dt=None),
                    make_air_element(dt=valid_element["dt"]),
                ]
            }
        },
    ]
    text = json.dumps(
        payload | (rng.choice(invalid_overrides) if rng.random() < 0.3 else {})
    )
    json_edge_cases = [
        None,
        "",
        " \t\n",
        "{}",
        "null",
        f"[{text}]",
        text[:-1],
        text[:90],
        text + text,
        text + " x",
    ]
    json_edge_cases += [
        f"\n {text}\r\n",
        text.replace(", ", ",\n", 1),
        text.replace('"', "'"),
    ]
    return rng.choice(json_edge_cases) if rng.random() < 0.15 else text


def _generate_landed_files(rng):
    names = ["poll.json"] * 8 + [
        "Poll.json",
        "é.json",
        "😀.json",
        "～.json",
        ".json",
        "x.JSON",
        "x.json.tmp",
    ]
    delays = (0, 0, 0, 0, 0, 0.000001, 60, 60.000001, 60.5, -5, 3 * DAY)
    return [
        make_landed_file(
            file_id,
            _generate_file_content(rng, epoch),
            station_id,
            epoch + rng.choice(delays),
            rng.choice(names),
        )
        for file_id, (station_id, epoch) in zip(
            rng.sample(range(950, 1550), 600), _polls(rng, 600)
        )
    ] + [make_landed_file(6000, envelope(), station_id=88)]


def _generate_legacy_writes(rng):
    names = [f"poll_{i:06d}.json" for i in range(40)] + [
        "poll_000001.json.bak",
        "Poll",
        "😀",
        "～",
    ]
    polls = [*_polls(rng, 150), (66, MIDNIGHT_EPOCH)]
    files = (
        make_landed_file(
            file_id,
            _generate_file_content(rng, epoch),
            station_id,
            MIDNIGHT_EPOCH + rng.choice((-1, 0, 9, DAY)),
            rng.choice(names),
        )
        for file_id, (station_id, epoch) in enumerate(polls)
    )
    return [file | {"write_id": file["file_id"]} for file in files]


def _responses(rng):
    logs = [], []
    for poll_id, (station_id, epoch) in zip(
        rng.sample(range(300), 300), _polls(rng, 300)
    ):
        values = _generate_reading_values(rng)
        for log, payload in zip(
            logs, (weather_body(**values), {"list": [make_air_element(**values)] * 2})
        ):
            text = json.dumps(payload)
            json_edge_cases = [
                None,
                "",
                "<html>Busy</html>",
                text[:-1],
                text + "}",
                "null",
                "[1]",
                '"ok"',
                "12",
                "{}",
            ]
            json_edge_cases += [
                json.dumps(payload, indent=1),
                '{"a.b":[[1,"1"],{"":null,"c":true},[]],"a":{"b":NaN}}',
            ]
            row = make_response(
                poll_id,
                rng.choice(json_edge_cases) if rng.random() < 0.25 else text,
                station_id + rng.choice((0,) * 9 + (1,)),
                epoch + rng.choice((0,) * 9 + (1,)),
                epoch + rng.choice((0, 0, 0, 0, HOUR, HOUR + 0.000001, 5 * HOUR)),
                rng.choice((200,) * 9 + (203, 500, None)),
                rng.choice((None, 5, 80, 80, rng.randrange(10_000))),
            )
            log += [row] * rng.choice((0, 1, 1, 1, 1, 1, 1, 3))
    return logs
