"""Normalization of user-entered names for matching."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_replace,
    trim,
    when,
)

# Placeholders entered instead of a real name, lowercased and without punctuation.
PLACEHOLDER_NAMES = (
    "anonymous",
    "bye",
    "guest",
    "n a",
    "none",
    "null",
    "tba",
    "tbd",
    "unknown",
    "walk in",
)
_ACCENT_PATTERN = "[\N{COMBINING GRAVE ACCENT}-\N{COMBINING LATIN SMALL LETTER X}]"


def name_key(name: Column | str) -> Column:
    """Lowercase and trim a name, collapsing runs of spaces, tabs and line breaks into a single space."""
    return trim(regexp_replace(lower(name), "[ \t\r\n]+", " "))


def _strip_accents(names: pd.Series) -> pd.Series:
    return (
        names.str.normalize("NFKD")
        .str.replace(_ACCENT_PATTERN, "", regex=True)
        .str.normalize("NFC")
    )


def person_key(name_col: str) -> Column:
    """Build a looser key for matching people: strip accents, symbols and punctuation, and reorder "Last, First".

    Returns null for names that do not identify a player, such as "Guest".
    """
    non_ascii = when(col(name_col).rlike(r"[^\p{ASCII}]"), col(name_col))
    unaccented = lower(
        coalesce(pandas_udf(_strip_accents, "string")(non_ascii), name_col)
    )
    reordered = regexp_replace(unaccented, r"\A([^,]*),([^,]*)\z", "$2 $1")
    normalized = trim(regexp_replace(reordered, r"[^\p{L}\p{M}\p{N}]+", " "))
    return nullif(
        regexp_replace(normalized, rf"\A(?:{'|'.join(PLACEHOLDER_NAMES)})\z", ""),
        lit(""),
    )
