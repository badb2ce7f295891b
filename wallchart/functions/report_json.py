"""Strict parsing of match reports in JSON Lines format.

Spark's built-in JSON parsers accept trailing text and coerce values, so on their own they cannot detect malformed
reports. They are used as a fast path for lines in the simple, expected format; all other lines go to a Python UDF.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, from_json, try_validate_utf8, when

_ID_FIELDS = ("report_id", "tournament", "player1", "player2")
_SCHEMA = "report_id bigint, tournament bigint, player1 bigint, player2 bigint, is_draw boolean"

# The fast path matches up to five known fields, with integers short enough that they cannot overflow.
_MEMBER_PATTERN = rf' ?"(?:(?:{"|".join(_ID_FIELDS)})": ?(?:null|0|-?[1-9][0-9]{{0,17}})|is_draw": ?(?:true|false|null))'
_SIMPLE_LINE_PATTERN = rf"\A\{{{_MEMBER_PATTERN}(?:,{_MEMBER_PATTERN}){{0,4}}\}}\z"
_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[\[\]{}])', re.DOTALL)


def _reject_constant(literal: str) -> None:
    raise ValueError(f"{literal} is not standard JSON")


def _parse_integer(literal: str) -> int | float:
    """Parse an integer literal. Values outside int64 are valid JSON but invalid ids, so they are returned as floats."""
    if len(literal) <= 20 and -(2**63) <= (value := int(literal)) < 2**63:
        return value
    return float(literal)


def _strip_nested_values(decoder: json.JSONDecoder, line: str) -> str:
    """Validate nested arrays and objects, innermost first, and replace them with ``[]`` without using recursion."""
    stack: list[list[str]] = [[]]
    for token in _STRING_OR_BRACKET.split(line):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 2:
            decoder.decode("".join(stack.pop()))
            stack[-1].append("[]")
    if len(stack) > 2:
        raise ValueError("unclosed brackets")
    return "".join(token for level in stack for token in level)


def _parse_line(decoder: json.JSONDecoder, line: str) -> dict | None:
    try:
        try:
            parsed = decoder.decode(line)
        except RecursionError:
            parsed = decoder.decode(_strip_nested_values(decoder, line))
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    report = {
        name: parsed[name]
        for name in (*_ID_FIELDS, "is_draw")
        if parsed.get(name) is not None
    }
    return (
        report
        if all(
            type(value) is (int if name in _ID_FIELDS else bool)
            for name, value in report.items()
        )
        else None
    )


def _parse_lines(lines: pa.Array) -> pa.Array:
    decoder = json.JSONDecoder(
        parse_int=_parse_integer, parse_constant=_reject_constant
    )
    report_type = pa.struct(
        [*[(name, pa.int64()) for name in _ID_FIELDS], ("is_draw", pa.bool_())]
    )
    return pa.array(
        [
            None if line is None else _parse_line(decoder, line)
            for line in lines.to_pylist()
        ],
        report_type,
    )


def is_blank(line: Column) -> Column:
    """Return whether the line is null, empty or only whitespace."""
    return line.isNull() | ~line.rlike("[^ \t\r\n]")


def parse_report(line: Column) -> Column:
    """Parse a line into a struct of the five report fields, or null if it is not one correctly typed JSON object."""
    is_simple = line.rlike(_SIMPLE_LINE_PATTERN)
    fallback = arrow_udf(_parse_lines, _SCHEMA)(
        when(~is_simple, try_validate_utf8(line))
    )
    return when(is_simple, from_json(line, _SCHEMA)).otherwise(fallback)
