"""Splitting raw CSV lines into fields with Spark regular expressions (no Python per row).

Standard quoting: fields are separated by commas; a field in double quotes may hold
commas, and a doubled quote inside it stands for one quote. A line is well quoted when
it is a comma-separated sequence of such fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers (*+) never step back, so a field may be of any length.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
# The whole line is a comma-separated sequence of well-formed fields.
WELL_QUOTED = rf"^{_FIELD}(?:,{_FIELD})*+$"
# One field and the comma after it; the line gets a closing comma so every field has one.
_FIELD_AND_COMMA = rf"({_FIELD}),"


def without_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def split_fields(line: Column) -> Column:
    """Array of the raw (still quoted) fields of a well-quoted line, in one linear scan."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1)


def unquote(field: Column) -> Column:
    """Field text without its surrounding quotes, doubled quotes made single."""
    return F.when(field.startswith('"'),
                  F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
                  ).otherwise(field)
