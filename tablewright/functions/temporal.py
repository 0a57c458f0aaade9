"""Date and time parsing and calendar arithmetic.

Every parser here is lenient: text that does not fit the whole pattern, or names a day
that does not exist, becomes NULL instead of raising, whatever the ANSI setting. Strict
mode (``on_error="raise"``) turns such text into an error that names the bad value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text formats of the service-call feed.
CALL_DATE_FORMAT = "MM/dd/yyyy"
CALL_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
VERSION_TIME_FORMAT = "yyyy/MM/dd hh:mm:ss a"
# Month-first dates typed by hand, one or two digits for month and day.
FLEXIBLE_DATE_FORMAT = "M/d/y"

# Strict shapes of the feed formats: fixed-width fields, 12-hour clock with AM/PM.
_SHAPES = {
    CALL_DATE_FORMAT: r"^\d{2}/\d{2}/\d{4}$",
    CALL_TIME_FORMAT: r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M$",
    VERSION_TIME_FORMAT: r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2} [AP]M$",
    FLEXIBLE_DATE_FORMAT: r"^\d{1,2}/\d{1,2}/\d+$",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _shape_guard(text: Column, fmt: str, parsed: Column) -> Column:
    shape = _SHAPES.get(fmt)
    if shape is None:
        return parsed
    return F.when(text.rlike(shape), parsed)


def _strict(text: Column, parsed: Column, what: str, on_error: str) -> Column:
    if on_error == "null":
        return parsed
    if on_error != "raise":
        raise ValueError(f"on_error must be 'null' or 'raise', not {on_error!r}")
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot parse {what}: "), text)),
    ).otherwise(parsed)


def _typed_by_hand(text: Column) -> Column:
    """Month-first text as year-month-day; a year is taken literally and may have up to seven digits.

    A date parser would fail on years beyond its range, where this cast gives NULL.
    """
    year = F.regexp_extract(text, r"/0*(\d*)$", 1)
    month_day = F.translate(F.regexp_extract(text, r"^(\d+/\d+)/", 1), "/", "-")
    return F.concat_ws("-", F.when(F.length(year) < 4, F.lpad(year, 4, "0")).otherwise(year), month_day).try_cast("date")


def parse_date(c, fmt: str = CALL_DATE_FORMAT, on_error: str = "null") -> Column:
    """Text -> DATE under ``fmt``; NULL (or an error) for text that does not fit."""
    text = _col(c)
    parsed = _typed_by_hand(text) if fmt == FLEXIBLE_DATE_FORMAT else F.try_to_date(text, fmt)
    parsed = _shape_guard(text, fmt, parsed)
    return _strict(text, parsed, f"date as {fmt}", on_error)


def parse_timestamp(c, fmt: str = CALL_TIME_FORMAT, on_error: str = "null") -> Column:
    """Text -> TIMESTAMP under ``fmt`` in the session zone; NULL for text that does not fit."""
    text = _col(c)
    parsed = _shape_guard(text, fmt, F.try_to_timestamp(text, F.lit(fmt)))
    return _strict(text, parsed, f"time as {fmt}", on_error)


def parse_version_time(c) -> Column:
    """``data_as_of`` / ``data_loaded_at`` text -> TIMESTAMP (yyyy/MM/dd hh:mm:ss a)."""
    return parse_timestamp(c, VERSION_TIME_FORMAT)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.unix_timestamp(end) - F.unix_timestamp(start)


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end`` as a double."""
    return seconds_between(start, end) / F.lit(60.0)


def year_range(c: Column, year: int) -> Column:
    """``year(c) = year`` written as a half-open date range, so Parquet can push it down."""
    return (c >= F.make_date(F.lit(year), F.lit(1), F.lit(1))) & (
        c < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    )


def date_from_parts(year, month, day) -> Column:
    """The calendar date with these parts; NULL when a part is NULL or the date does not exist.

    ``make_date`` raises under ANSI for impossible dates; building a timestamp with the
    lenient ``try_make_timestamp_ntz`` and casting keeps the result NULL instead.
    """
    ts = F.try_make_timestamp_ntz(
        years=_col(year), months=_col(month), days=_col(day),
        hours=F.lit(0), mins=F.lit(0), secs=F.lit(0),
    )
    return ts.cast("date")


def unpadded_date_from_parts(year, month, day) -> Column:
    """Parts joined as unpadded text and read strictly as yyyyMMdd.

    Only an eight-digit text can be a date, which happens when month and day both have
    two digits; every other combination is NULL and never a guessed date.
    """
    text = F.concat(_col(year).cast("string"), _col(month).cast("string"), _col(day).cast("string"))
    return F.when(text.rlike(r"^\d{8}$"), F.try_to_date(text, "yyyyMMdd"))


def convert_date_column(df: DataFrame, date_format: str, field_name: str,
                        on_error: str = "null") -> DataFrame:
    """Replace text column ``field_name`` by its DATE value under ``date_format``, in place.

    A column that is already a DATE is returned unchanged, whatever the pattern.
    """
    if dict(df.dtypes).get(field_name) == "date":
        return df
    return df.withColumn(field_name, parse_date(field_name, date_format, on_error))
