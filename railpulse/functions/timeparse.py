"""Parsing of the feed's date and clock-time text.

Service days are written ``01JAN2022``; some files drop the leading zero
(``1MAR2022``) and the month may be in any case.  Clock times are ``H:MM:SS``
with one or two hour digits.  Everything here returns null for text that
cannot be read instead of failing the job, so callers can quarantine rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = ",JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _timestamp(date_text: Column, time_text: Column) -> Column:
    """``1MAR2022`` and ``6:05:00`` as a zone-less timestamp.

    Casts read ``2022-3-1 6:05:00.0`` many times faster than a pattern or a regular expression reads the feed's text.
    They also take other forms of a clock time; the colons' places and the fraction at the end rule these out.
    """
    name = F.concat(F.lit(","), F.upper(F.substr(date_text, F.lit(-7), F.lit(3))))
    month = F.ceil(F.position(name, F.lit(MONTHS)) / 4).cast("string")
    day = F.substr(date_text, F.lit(1), F.length(date_text) - 7)
    iso = F.concat(F.substr(date_text, F.lit(-4)), F.lit("-"), month, F.lit("-"), day, F.lit(" "), time_text, F.lit(".0"))
    colons = [F.substr(time_text, F.lit(place), F.lit(1)) == ":" for place in (-3, -6)]
    return F.when(colons[0] & colons[1], iso.try_cast("timestamp_ntz"))


def parse_service_date(c) -> Column:
    """Service-day text as a date, its day of one or two digits and its month in any case; null when unreadable."""
    return _timestamp(_col(c), F.lit("00:00:00")).cast("date")


def _clock_part(c: Column, place: int) -> Column:
    return F.substr(F.substring_index(F.substring_index(c, ":", place), ":", -1), F.lit(1), F.lit(2)).try_cast("int")


def clock_minutes(c) -> Column:
    """Minutes since midnight of a clock time, seconds dropped (6:05:59 -> 365)."""
    c = _col(c)
    return F.when(clock_readable(c), _clock_part(c, 1) * 60 + _clock_part(c, 2))


def clock_seconds(c) -> Column:
    """Seconds since midnight of a clock time; null when unreadable."""
    return clock_minutes(c) * 60 + _clock_part(_col(c), 3)


def clock_readable(c) -> Column:
    """True when a clock time (one or two digits of the hour) can be read, null when it is null."""
    c = _col(c)
    return F.when(c.isNotNull(), _timestamp(F.lit("01JAN2000"), c).isNotNull())


def date_readable(c) -> Column:
    """True when a date can be read, null when it is null."""
    c = _col(c)
    return F.when(c.isNotNull(), parse_service_date(c).isNotNull())


def combine_date_time(date_text, time_text) -> Column:
    """Zone-less timestamp of a date text and a clock text; null if either is null or unreadable."""
    return _timestamp(_col(date_text), _col(time_text))


def floor_hour(ts) -> Column:
    """Start of the hour of a zone-less timestamp, staying zone-less."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def minutes_between(start, end) -> Column:
    """Fractional minutes from ``start`` to ``end``; negative when ``end`` is earlier."""
    return F.timestamp_diff("SECOND", _col(start), _col(end)).cast("double") / 60.0


def weekday_name(d) -> Column:
    """English weekday name with a capital initial (Monday .. Sunday)."""
    return F.date_format(_col(d), "EEEE")


def year_month(d) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def batch_name(path_col, replace: dict[str, str] | None = None) -> Column:
    """File stem of a path (``.../punctuality_raw_2022_01.parquet`` -> ``punctuality_raw_2022_01``).

    ``replace`` rewrites parts of the name, for example a raw prefix into a
    processed one for the output of a batch.
    """
    stem = F.regexp_extract(_col(path_col), r"([^/]+?)(\.[^./]*)?$", 1)
    for old, new in (replace or {}).items():
        stem = F.replace(stem, F.lit(old), F.lit(new))
    return stem


def pad_to(array_col, length, value=0.0) -> Column:
    """Right-pad an array with ``value``, a number or a column, up to ``length`` elements (never truncates)."""
    arr = _col(array_col)
    n = F.lit(length) if isinstance(length, int) else _col(length)
    missing = F.greatest(n - F.size(arr), F.lit(0))
    filler = value if isinstance(value, Column) else F.lit(value).cast("float")
    return F.concat(arr, F.array_repeat(filler, missing))


def strip_space(c) -> Column:
    """Text without the white space around it: spaces, tabs and line ends."""
    return F.btrim(_col(c), F.lit(" \t\n\r\x0b\x0c"))
