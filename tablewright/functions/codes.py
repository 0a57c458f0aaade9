"""Parsing of numeric codes held as text, and normalisation of graded labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign, digits only; surrounding spaces are allowed.
WHOLE_NUMBER = r"^ *[+-]?\d+ *$"
# A whole number as written in flight delays: optional minus sign, digits only.
SIGNED_MINUTES = r"^-?\d+$"


def whole_number(c, data_type: str = "bigint") -> Column:
    """Text -> integer when it is a whole number that fits ``data_type``; NULL otherwise.

    Letter codes and fractional text such as ``1.5`` give NULL (a plain cast would
    truncate ``1.5`` to 1 when ANSI mode is off).
    """
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(WHOLE_NUMBER), F.trim(text).try_cast(data_type))


def signed_minutes(c) -> Column:
    """Flight delay text -> int minutes; ``NA`` and other text give NULL."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(SIGNED_MINUTES), text.try_cast("int"))


def normalised_grade(c) -> Column:
    """Trim surrounding spaces and upper-case a grade label; NULL stays NULL."""
    text = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(text))
