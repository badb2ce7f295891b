"""Encode and parse a relational database's bulk-load text format: one row per line, with tab-delimited fields."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, replace, when

# The null marker, the required escapes (backslash and delimiters), and the optional escapes a dump may use.
NULL = r"\N"
_ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}
_OPTIONAL_ESCAPES = {"\b": r"\b", "\f": r"\f", "\v": r"\v"}
# Fields never contain a raw tab, so this can safely replace an escaped backslash while other escapes are decoded.
_BACKSLASH_PLACEHOLDER = "\\\t"


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def escape_field(text: Column) -> Column:
    """Escape backslashes, tabs and line breaks in a field value."""
    return _replace_all(text, _ESCAPES)


def line(fields: list[Column]) -> Column:
    """Join escaped fields into a tab-delimited line, writing nulls as the null marker."""
    return concat_ws("\t", *[coalesce(field, lit(NULL)) for field in fields])


def read_number(field: Column) -> Column:
    """Parse a 32-bit integer (optional minus sign and ASCII digits) as a long. Return null for anything else."""
    return when(field.rlike(r"\A-?[0-9]++\z"), field.try_cast("int").cast("long"))


def read_text(field: Column) -> Column:
    """Unescape a field from left to right. Return null if it contains a raw line break or an invalid escape."""
    masked = _replace_all(field, {_ESCAPES["\\"]: _BACKSLASH_PLACEHOLDER})
    unescape_map = {
        escape: char
        for char, escape in (_ESCAPES | _OPTIONAL_ESCAPES).items()
        if char != "\\"
    }
    return when(
        ~masked.rlike(r"[\r\n]|\\(?![\tbfnrtv])"),
        _replace_all(masked, unescape_map | {_BACKSLASH_PLACEHOLDER: "\\"}),
    )
