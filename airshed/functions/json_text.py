"""JSON parsing that is strict about syntax and lenient about types.

On its own, `from_json` accepts trailing content, returns partial results for truncated documents, parses the
string "Infinity" as a number, and nulls an entire array if one element has the wrong type. These expressions
handle those cases without leaving the JVM. Unquoted NaN, Infinity and -Infinity are treated as numbers.

Throughout this module, `text` is the name of a string column.
"""

import secrets
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from airshed.schema import DOUBLE, STRING, make_struct, extend_struct

_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'

# The input is wrapped in an array and followed by a sentinel. The array and the sentinel share a random key, so
# input that closes the array early can neither forge the sentinel nor reopen the array.
_SENTINEL_KEY = f"end_{secrets.token_hex(12)}"
_SENTINEL_JSON = f'{{"{_SENTINEL_KEY}":true}}'

_HAS_SINGLE_ELEMENT = f"frame.fault IS NULL AND size(frame.{_SENTINEL_KEY}) <=> 2"
_IS_CLEAN_PARSE = (
    f"{_HAS_SINGLE_ELEMENT} AND get(frame.{_SENTINEL_KEY}, 1).{_SENTINEL_KEY} <=> true"
)
_IS_SINGLE_VALUE = (
    f"{_HAS_SINGLE_ELEMENT} AND get(frame.{_SENTINEL_KEY}, 1) <=> '{_SENTINEL_JSON}'"
)


def strip(text: str) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks from `text`."""
    return F.expr(_strip_whitespace(text))


def is_one_line(text: str) -> Column:
    """Check whether `text` is a single line, ignoring leading and trailing whitespace."""
    return F.expr(
        f"NOT {_has_line_break(text)} OR NOT {_has_line_break(_strip_whitespace(text))}"
    )


def to_one_line(text: str) -> Column:
    """Replace line breaks with spaces. In valid JSON they only occur between tokens, so values are unchanged."""
    return F.expr(
        rf"if({_has_line_break(text)}, translate({text}, '\r\n', '  '), {text})"
    )


def is_json(text: str) -> Column:
    """Check whether `text` is exactly one JSON value of any type. The result is never null."""
    is_plain_object = _parse_with_sentinel(
        text, make_struct(), _IS_CLEAN_PARSE, non_finite=False
    )
    return F.expr(f"{is_plain_object} OR {_is_json_value(text)}")


def parse_object(text: str, schema: StructType) -> Column:
    """Parse `text` with `schema`, returning null unless it is exactly one JSON object.

    A missing or mistyped field becomes null without affecting the others. Nearly all documents parse cleanly
    in a single pass; only the rest are parsed again.
    """
    value = f"frame.{_SENTINEL_KEY}[0]"
    fields = ", ".join(f"{value}.`{name}` AS `{name}`" for name in schema.names)
    result_sql = f"""
        CASE WHEN {_IS_CLEAN_PARSE} THEN if({value} IS NULL, NULL, struct({fields}))
             WHEN startswith({_strip_whitespace(text)}, '{{') AND {_is_json_value(text)} THEN {_parse_lenient(text, schema)}
        END"""
    return F.expr(_parse_with_sentinel(text, schema, result_sql, non_finite=False))


def text_value(variant: Column) -> Column:
    """Return the string value of a variant, or null if it holds any other type."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def mask_values(text: str) -> Column:
    """Replace simple field values with `0` and `""`, so documents with the same structure compare equal.

    Keys, types and validity are preserved: a quote after a letter or digit can only close a string.
    """
    key_end_pattern = r'":(?<=\w":) ?'
    numbers_masked = F.regexp_replace(
        text, key_end_pattern + r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?=[,}])", '":0'
    )
    return F.regexp_replace(
        numbers_masked, key_end_pattern + r'"[^"\\\x00-\x1f]*+"', '":""'
    )


def _strip_whitespace(text: str) -> str:
    return rf"btrim({text}, ' \t\r\n')"


def _has_line_break(text: str) -> str:
    # Searching bytes is faster than searching characters.
    return rf"(contains(binary({text}), binary('\n')) OR contains(binary({text}), binary('\r')))"


def _parse_with_sentinel(
    text: str, dtype: DataType, result_sql: str, non_finite: bool
) -> str:
    """Build SQL that parses `text` once with a trailing sentinel and exposes it to `result_sql` as `frame`."""
    element_type = (
        extend_struct(dtype, **{_SENTINEL_KEY: BooleanType()})
        if isinstance(dtype, StructType)
        else dtype
    )
    schema = make_struct(**{_SENTINEL_KEY: ArrayType(element_type)}, fault=STRING)
    parse_sql = f"""from_json(
        concat('{{"{_SENTINEL_KEY}":[', {text}, ',{_SENTINEL_JSON}]}}'), '{schema.json()}',
        map('columnNameOfCorruptRecord', 'fault', 'allowSingleQuotes', 'false',
            'allowNonNumericNumbers', '{str(non_finite).lower()}'))"""
    return f"transform(array({parse_sql}), frame -> {result_sql})[0]"


def _is_json_value(text: str) -> str:
    has_invalid_infinity = (
        rf"regexp_replace({text}, r'{_STRING_LITERAL}', '') RLIKE r'INF|\+Infinity'"
    )
    return f"({_parse_with_sentinel(text, STRING, _IS_SINGLE_VALUE, non_finite=True)} AND NOT {has_invalid_infinity})"


def _parse_lenient(text: str, schema: StructType) -> str:
    """Build SQL that parses a well-formed object with type mismatches, handling each array element separately."""
    double_keys = "|".join(rf"\Q{name}\E" for name in _double_fields(schema))
    sanitized = rf"""regexp_replace({text}, r'("(?:{double_keys})"\s*:\s*){_STRING_LITERAL}', '$1null')"""
    return _with_parsed_elements(
        f"from_json({sanitized}, '{_with_text_elements(schema).json()}')", schema
    )


def _double_fields(dtype: DataType) -> Iterator[str]:
    if isinstance(dtype, ArrayType):
        yield from _double_fields(dtype.elementType)
    elif isinstance(dtype, StructType):
        for field in dtype:
            yield from (
                [field.name]
                if field.dataType == DOUBLE
                else _double_fields(field.dataType)
            )


def _with_text_elements(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return make_struct(
            **{field.name: _with_text_elements(field.dataType) for field in dtype}
        )
    return ArrayType(STRING) if isinstance(dtype, ArrayType) else dtype


def _with_parsed_elements(value: str, dtype: DataType) -> str:
    if isinstance(dtype, ArrayType):
        element_sql = f"if(startswith(item, '{{'), from_json(item, '{dtype.elementType.json()}'), NULL)"
        return f"transform({value}, item -> {element_sql})"
    if _with_text_elements(dtype) == dtype:
        return value
    fields = (
        f"{_with_parsed_elements(f'part.`{field.name}`', field.dataType)} AS `{field.name}`"
        for field in dtype
    )
    return f"transform(array({value}), part -> if(part IS NULL, NULL, struct({', '.join(fields)})))[0]"
