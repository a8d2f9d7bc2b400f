"""Date string parsing and calendar attributes for timestamps without a time zone."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.rules import (
    DAYPARTS,
    NO_PERIOD,
    SALE_CALENDAR,
    UNKNOWN_DAYPART,
    SalePeriod,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAYPART_HOURS = 24 // len(DAYPARTS)

DateRewriter = Callable[[Column], Column]


def _month_first_to_iso(text: Column, century: str = "") -> Column:
    """Convert a month-first timestamp string to ISO order. Splitting on delimiters is twice as fast as a regex."""
    year = F.substring_index(F.substring_index(text, " ", 1), "/", -1)
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    return F.concat(
        F.lit(century),
        year,
        F.lit("-"),
        month_and_day,
        F.lit(" "),
        F.substring_index(text, " ", -1),
    )


# Supported timestamp patterns, each mapped to its ISO 8601 converter: month first with a two-digit
# year, month first with a four-digit year, and ISO itself.
DATE_FORMATS: Mapping[str, DateRewriter] = {
    r"\d\d?/\d\d?/\d\d \d\d?:\d\d": partial(_month_first_to_iso, century="20"),
    r"\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d": _month_first_to_iso,
    r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d": lambda text: text,
}


def parse_timestamp(
    text: Column,
    formats: Mapping[str, DateRewriter] = DATE_FORMATS,
    strict: bool = False,
) -> Column:
    """Parse ``text`` as a ``timestamp_ntz``, ignoring leading and trailing spaces.

    Blank text returns null. Text that is not a valid timestamp in one of ``formats`` returns null, or fails
    the job if ``strict`` is set. Spark's lenient pattern parser uses the session time zone and would
    shift times that fall in a daylight-saving gap, so the text is converted to ISO format and cast instead.
    """
    trimmed = F.trim(text)
    candidates = [
        F.when(trimmed.rlike(rf"\A(?:{pattern})\z"), to_iso(trimmed))
        for pattern, to_iso in formats.items()
    ]
    parsed = F.coalesce(*candidates).try_cast("timestamp_ntz")
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("unreadable date: "), text))
    return F.when(~is_blank(text), F.coalesce(parsed, parse_error))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or all spaces."""
    return text.isNull() | (F.trim(text) == "")


def is_unreadable(text: Column, parsed: Column) -> Column:
    """Check whether ``text`` is non-blank but failed to parse."""
    return parsed.isNull() & ~is_blank(text)


def date_status(text: Column, parsed: Column) -> Column:
    """Return the parse status: ``ok``, ``missing`` or ``unreadable``."""
    return (
        F.when(parsed.isNotNull(), "ok")
        .when(is_blank(text), "missing")
        .otherwise("unreadable")
    )


def weekday_name(timestamp: Column) -> Column:
    """Return the full English name of the day of the week."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(timestamp))


def month_name(timestamp: Column) -> Column:
    """Return the full English name of the month."""
    return F.get(F.lit(list(MONTHS)), F.month(timestamp) - 1)


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Return the date and calendar attributes of a timestamp as a mapping for ``withColumns``."""
    return {
        "invoice_day": timestamp.cast("date"),
        "year": F.year(timestamp),
        "month_number": F.month(timestamp),
        "day_of_month": F.dayofmonth(timestamp),
        "weekday": weekday_name(timestamp),
        "month_name": month_name(timestamp),
    }


def time_of_day(timestamp: Column) -> Column:
    """Return the name of the six-hour daypart, or ``Unknown`` for a null timestamp."""
    return F.coalesce(
        F.get(F.lit(list(DAYPARTS)), _daypart_index(timestamp)), F.lit(UNKNOWN_DAYPART)
    )


def daypart_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its six-hour daypart."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(
        hours=_daypart_index(timestamp) * DAYPART_HOURS
    )


def special_period(
    timestamp: Column,
    calendar: Sequence[SalePeriod] = SALE_CALENDAR,
    default: str = NO_PERIOD,
) -> Column:
    """Return the label of the first period in ``calendar`` that contains the timestamp, or ``default``."""
    matches = [
        F.when(
            (timestamp >= _timestamp_ntz_literal(start))
            & (timestamp < _timestamp_ntz_literal(end)),
            label,
        )
        for label, start, end in calendar
    ]
    return F.coalesce(*matches, F.lit(default))


def _daypart_index(timestamp: Column) -> Column:
    return (F.hour(timestamp) / DAYPART_HOURS).cast("int")


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
