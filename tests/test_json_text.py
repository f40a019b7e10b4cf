"""Compare the JSON expressions with Python's parser on synthetic, deliberately corrupted documents."""

import json
import math
import random

import pytest
from pyspark.sql.types import ArrayType, StructType

from airshed.functions.json_text import (
    mask_values,
    is_json,
    is_one_line,
    parse_object,
    to_one_line,
)
from airshed.schema import DOUBLE, ENVELOPE_SCHEMA, INT, LONG, STRING, make_struct
from tests.made_up import make_air_element, envelope, frame

INVALID = object()

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "{}",
        " {}\n",
        "[]",
        "[{}]",
        "null",
        "true",
        "5",
        '"text"',
        '"{}"',
        "NaN",
        "-Infinity",
        "nul",
    ),
    *(
        "{}{}",
        "{},{}",
        "{} x",
        '{},"a":1',
        "{}]",
        "{}}",
        '{"a":1,}',
        "{'a':1}",
        "{a:1}",
        '{"a":01}',
        '{"a":1.}',
    ),
    *(
        '{"a":+1}',
        '{"a":+INF}',
        '{"a":+Infinity}',
        '{"a":"+INF"}',
        '{"a":"\t"}',
        '{"a":"\\x"}',
        '{"a":1}// note',
    ),
    '{"timestamp":1,"timestamp":2}',
    *(
        '{"timestamp":1}],"x":[2',
        '{"timestamp":1}],"closed":true} <html>',
        '{},{}],"x":[2',
        "{},{}]}",
        "1,null]}",
    ),
    '{"timestamp":99999999999999999999,"weather":{"clouds":{"all":3000000000},"main":{"temp":1e999}}}',
    '{"Timestamp":1,"weather":{"main":{"temp":-0.0,"humidity":"NaN"},"name":"\\"temp\\":\\"NaN\\""}}',
    '{":12,":1,"x\\":5,":"a\\":\\"b","pm2_5":2.5e3}',
]


def replace_random_value(rng, value):
    """Return `value` with one randomly chosen node replaced by a random value."""
    if isinstance(value, dict) and value and rng.random() < 0.85:
        key = rng.choice(list(value))
        return value | {key: replace_random_value(rng, value[key])}
    if isinstance(value, list) and value and rng.random() < 0.85:
        index = rng.randrange(len(value))
        return [
            *value[:index],
            replace_random_value(rng, value[index]),
            *value[index + 1 :],
        ]
    return rng.choice(
        [
            None,
            True,
            2,
            2.0,
            "2",
            "",
            "NaN",
            "-Infinity",
            math.nan,
            math.inf,
            [],
            [1],
            {},
            {"dt": 3},
        ]
    )


def inject_typo(rng, text):
    index = rng.randrange(len(text))
    head, tail = text[:index], text[index:]
    return rng.choice(
        [head, tail, head + tail[1:], head + rng.choice('{}[],:"x ') + tail]
    )


def load(text):
    try:
        return json.loads(text)
    except ValueError:
        return INVALID


def coerce_to_type(value, data_type):
    if isinstance(data_type, StructType):
        return (
            {f.name: coerce_to_type(value.get(f.name), f.dataType) for f in data_type}
            if isinstance(value, dict)
            else None
        )
    if isinstance(data_type, ArrayType):
        return (
            [coerce_to_type(element, data_type.elementType) for element in value]
            if isinstance(value, list)
            else None
        )
    if data_type == DOUBLE:
        return float(value) if type(value) in (int, float) else None
    limit = {INT: 2**31, LONG: 2**63}[data_type]
    return value if type(value) is int and -limit <= value < limit else None


def shape(value):
    if isinstance(value, dict):
        return {key: shape(member) for key, member in value.items()}
    if isinstance(value, list):
        return [shape(element) for element in value]
    return float if type(value) is int else type(value)


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(3)
    valid_envelope = envelope(elements=[make_air_element(), make_air_element(aqi=5)])
    mistyped = [
        json.dumps(replace_random_value(rng, replace_random_value(rng, valid_envelope)))
        for _ in range(1500)
    ]
    corrupted = [
        inject_typo(rng, rng.choice([json.dumps(valid_envelope), rng.choice(mistyped)]))
        for _ in range(2500)
    ]
    rows = ({"text": text} for text in EDGE_CASE_TEXTS + mistyped + corrupted)
    return frame(spark, make_struct(text=STRING), rows).repartition(4)


def evaluate_column(df, column):
    return [
        (row["text"], row["result"])
        for row in df.withColumn("result", column).toArrow().to_pylist()
    ]


def test_is_json_matches_python_parser(texts):
    for text, is_valid in evaluate_column(texts, is_json("text")):
        assert is_valid is (load(text) is not INVALID), text


def test_type_mismatch_nulls_only_the_affected_value(texts):
    for text, parsed in evaluate_column(texts, parse_object("text", ENVELOPE_SCHEMA)):
        assert repr(parsed) == repr(coerce_to_type(load(text), ENVELOPE_SCHEMA)), text


def test_masking_preserves_keys_types_and_validity(texts):
    for text, masked in evaluate_column(texts, mask_values("text")):
        assert shape(load(masked)) == shape(load(text)), text


def test_null_input_is_not_valid_json(spark):
    null_df = frame(spark, make_struct(text=STRING), [{"text": None}])
    assert tuple(
        null_df.select(is_json("text"), parse_object("text", ENVELOPE_SCHEMA)).first()
    ) == (False, None)


def test_only_embedded_line_breaks_make_text_multiline(spark):
    df = frame(
        spark,
        make_struct(text=STRING),
        ({"text": text} for text in ["{}", "\n{}\r\n", "{\n}", "{\r}"]),
    )
    rows = df.select(is_one_line("text"), to_one_line("text")).collect()
    assert list(map(tuple, rows)) == [
        (True, "{}"),
        (True, " {}  "),
        (False, "{ }"),
        (False, "{ }"),
    ]
