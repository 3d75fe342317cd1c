"""Column helpers that type dirty text: flags, clock times, durations,
month labels, decimals and coordinate pairs.

Every helper returns a Column made of Spark built-ins, so it stays inside
whole-stage code generation; invalid input gives null, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# hh:mm:ss with two-digit fields; the clock form also bounds hours to 0-23.
HMS_PATTERN = r"^[0-9]{2}:[0-5][0-9]:[0-5][0-9]$"
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

# Digits with an optional decimal point; signs, exponents, NaN and suffixes fail.
PLAIN_DECIMAL_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"

# English month names in calendar order, and the short labels that the
# helpline files also use for September, July and June.
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december"]
MONTH_ALIASES = {"sept": 9, "july": 7, "june": 6}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_flag(c: Column | str) -> Column:
    """Trimmed, upper-cased flag text (``' y '`` becomes ``'Y'``)."""
    return F.upper(F.trim(_col(c)))


def is_yes(c: Column | str) -> Column:
    """True when the flag reads Y after trimming and upper-casing, else False."""
    return F.coalesce(normalized_flag(c) == F.lit("Y"), F.lit(False))


def is_hms(c: Column | str, clock: bool = False) -> Column:
    """Whether text is a valid ``hh:mm:ss`` (hours 0-23 when ``clock``); null stays null."""
    return _col(c).rlike(CLOCK_PATTERN if clock else HMS_PATTERN)


def hms_seconds(c: Column | str, clock: bool = False) -> Column:
    """Seconds of an ``hh:mm:ss`` text; null when absent or malformed."""
    c = _col(c)
    parts = F.split(c, ":")
    seconds = (parts.getItem(0).cast("long") * 3600
               + parts.getItem(1).cast("long") * 60
               + parts.getItem(2).cast("long"))
    return F.when(is_hms(c, clock), seconds)


def clock_hour(c: Column | str) -> Column:
    """Hour 0-23 of a valid clock time, else null."""
    c = _col(c)
    return F.when(is_hms(c, clock=True), F.substring(c, 1, 2).cast("int"))


def sunday_week(d: Column | str) -> Column:
    """Week of year with weeks starting on Sunday, plus one (range 1-54).

    Equals ``strftime('%U') + 1``: days before the first Sunday are week 1.
    """
    d = _col(d)
    return (F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7) + 1).cast("int")


def iso_week_label(d: Column | str) -> Column:
    """``yyyy-Www`` pairing the calendar year with the ISO week number.

    This keeps the convention that 2021-01-01 is ``2021-W53``.
    """
    d = _col(d)
    return F.format_string("%04d-W%02d", F.year(d), F.weekofyear(d))


def month_label(d: Column | str) -> Column:
    return F.date_format(_col(d), "yyyy-MM")


def quarter_label(d: Column | str) -> Column:
    d = _col(d)
    return F.format_string("%04d-Q%d", F.year(d), F.quarter(d))


def month_number(text: Column | str) -> Column:
    """Month 1-12 of a month label, or null.

    The label is trimmed and compared case-insensitively with the full
    English names and the short forms Sept, July and June.
    """
    key = F.lower(F.trim(_col(text)))
    names = {name: i + 1 for i, name in enumerate(MONTH_NAMES)}
    names.update(MONTH_ALIASES)
    pairs = []
    for name, number in names.items():
        pairs += [F.lit(name), F.lit(number)]
    return F.try_element_at(F.create_map(*pairs), key)


def month_name(number: Column | str) -> Column:
    """Full English month name for a month number 1-12."""
    names = F.array(*[F.lit(n.capitalize()) for n in MONTH_NAMES])
    return F.try_element_at(names, _col(number).cast("int"))


def plain_decimal(c: Column | str) -> Column:
    """Trimmed text as a double when it is a plain decimal, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast("double"))


def is_plain_decimal(c: Column | str) -> Column:
    return F.coalesce(F.trim(_col(c)).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def coordinate_pair(text: Column | str) -> Column:
    """``struct(lat, lon)`` from ``'lat, lon'`` text, brackets allowed."""
    t = F.regexp_replace(F.trim(_col(text)), r"^\[|\]$", "")
    parts = F.split(t, ",")
    lat = F.trim(parts.getItem(0)).try_cast("double")
    lon = F.trim(F.try_element_at(parts, F.lit(2))).try_cast("double")
    return F.struct(lat.alias("lat"), lon.alias("lon"))


def is_blank(c: Column | str) -> Column:
    """True for null or text that is empty after trimming."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))
