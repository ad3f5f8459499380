"""Scalar column expressions shared by the operators.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from airlens.config import ALLOWED_POLLUTANTS, POLLUTANT_ALIASES, RECORDS_PREFIX, RECORDS_SUFFIX

# Text of an integer, optionally with a decimal part that is ignored.
_INTEGER_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?$"
# Reading time as the archive writes it: seconds precision and a 'Z' or ±HH:mm offset.
_READING_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"
# A yyyymmdd day at the end of a file name, before its extensions.
_FILE_DAY = r"([0-9]{8})(\.[^/.]+)*$"
# Station, year and month segments of a station-day key.
_KEY_PARTS = r"^records/csv\.gz/locationid=([0-9]+)/year=([0-9]{4})/month=([0-9]{2})/[^/]+$"

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters counted as surrounding whitespace: space, tab, line feed, vertical tab, form feed, carriage return.
_WHITESPACE = " \t\n\u000b\f\r"


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding whitespace, tabs and line breaks included."""
    return F.trim(col_of(c), F.lit(_WHITESPACE))


def is_blank(c: str | Column) -> Column:
    """Null, or nothing left after removing surrounding whitespace."""
    stripped = strip_ws(c)
    return stripped.isNull() | (stripped == "")


@F.pandas_udf(StringType())
def _casefold(texts: pd.Series) -> pd.Series:
    return texts.map(str.casefold, na_action="ignore")


def casefold(c: str | Column) -> Column:
    """Caseless form of text by full Unicode folding, for small tables such as the registry.

    Spark's own upper and lower lose the dotless i and the final sigma.
    """
    return _casefold(col_of(c))


def integer_id(c: str | Column) -> Column:
    """An id written as text, as an integer.

    Surrounding whitespace is allowed and a decimal part is ignored
    ('0159', ' 159 ', '159.0' are all 159); any other text is null.
    """
    stripped = strip_ws(c)
    plain = stripped.try_cast("bigint")
    whole = F.regexp_extract(stripped, r"^([+-]?[0-9]+)", 1)
    # Plain integer text takes the cheap cast; only other text meets the pattern.
    return F.when(plain.isNotNull(), plain).when(stripped.rlike(_INTEGER_TEXT), whole.try_cast("bigint"))


def normalize_pollutant(
    c: str | Column, aliases: Mapping[str, str] = POLLUTANT_ALIASES
) -> Column:
    """Trim spaces, lower-case and apply whole-value aliases; null stays null."""
    base = F.lower(F.trim(col_of(c)))
    out = base
    for raw, name in aliases.items():
        out = F.when(base == F.lit(raw), F.lit(name)).otherwise(out)
    return out


def is_allowed_pollutant(c: str | Column, allowed: Iterable[str] = ALLOWED_POLLUTANTS) -> Column:
    """True for one of the supported pollutants, false for others and null."""
    return F.coalesce(col_of(c).isin(*allowed), F.lit(False))


def parse_measurement_time(c: str | Column) -> Column:
    """Instant of a reading time such as '2024-01-01T02:00:00+05:30' or '...Z'.

    Only yyyy-MM-dd'T'HH:mm:ss followed by 'Z' or a ±HH:mm offset is read;
    anything else (no offset, compact offset, fractional seconds, trailing
    space, impossible dates) gives null instead of an error.
    """
    text = col_of(c)
    # The strict pattern only accepts the two lengths ('Z' or a ±HH:mm offset);
    # the length test rules out other text before any parsing.
    return F.when(
        F.length(text).isin(20, 25),
        F.try_to_timestamp(text, F.lit(_READING_TIME_PATTERN)),
    )


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """UTC clock hour (0 to 23) of an instant."""
    return F.pmod(F.floor(F.unix_seconds(col_of(ts)) / SECONDS_PER_HOUR), F.lit(24)).cast("int")


def utc_hour_start(ts: str | Column) -> Column:
    """The instant at which the UTC hour of an instant starts."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_of(ts)) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def utc_midnight(d: str | Column) -> Column:
    """00:00 UTC of a date, as an instant."""
    return F.timestamp_seconds(F.unix_date(col_of(d)).cast("bigint") * SECONDS_PER_DAY)


def month_start(d: str | Column) -> Column:
    return F.trunc(col_of(d), "month")


def file_day(key: str | Column) -> Column:
    """The yyyymmdd day ending a file name, as a date; null if absent or invalid."""
    digits = F.regexp_extract(col_of(key), _FILE_DAY, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def is_station_file(key: str | Column) -> Column:
    """A station-day archive file: under the records prefix, ending '.csv.gz'."""
    k = col_of(key)
    return k.startswith(RECORDS_PREFIX) & k.endswith(RECORDS_SUFFIX)


def key_location_text(key: str | Column) -> Column:
    """The 'locationid=' segment of a key as written, or null."""
    seg = F.regexp_extract(col_of(key), r"^records/csv\.gz/locationid=([^/]+)/", 1)
    return F.when(seg != "", seg)


def key_parts(key: str | Column) -> tuple[Column, Column, Column]:
    """(location_id bigint, year int, month int) of a well-formed station-day key."""
    k = col_of(key)
    ok = k.rlike(_KEY_PARTS)
    loc = F.when(ok, F.regexp_extract(k, _KEY_PARTS, 1).try_cast("decimal(38,0)").cast("bigint"))
    year = F.when(ok, F.regexp_extract(k, _KEY_PARTS, 2).cast("int"))
    month = F.when(ok, F.regexp_extract(k, _KEY_PARTS, 3).cast("int"))
    return loc, year, month



def is_nan(c: str | Column) -> Column:
    return F.coalesce(F.isnan(col_of(c)), F.lit(False))


def is_finite(c: str | Column) -> Column:
    """Not null, not NaN, not infinite."""
    v = col_of(c)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def round_half_away(c: str | Column, scale: int) -> Column:
    """Round a double to `scale` decimals, halves away from zero.

    Spark rounds the shortest decimal text of the double (so 0.5005 becomes
    0.501); NaN and infinities pass through.
    """
    return F.round(col_of(c), scale)


def decimal_ratio(numerator: str | Column, denominator: str | Column, scale: int) -> Column:
    """numerator / denominator of two counts, exactly, rounded half away from zero."""
    num = col_of(numerator).cast("decimal(20,0)")
    den = F.when(col_of(denominator) != 0, col_of(denominator).cast("decimal(20,0)"))
    return F.round(num / den, scale).cast("double")
