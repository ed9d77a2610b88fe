"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Accepted order-date layouts, day first: dd-mm-yyyy, yyyy-mm-dd, d/m/yyyy,
# with one or two digits for day and month; the whole field must match.
_DMY_DASH = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z"
_YMD_DASH = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
_DMY_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def _iso(y: Column, m: Column, d: Column) -> Column:
    return F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))


def parse_order_date(c: Column | str) -> Column:
    """Read a day-first order date; anything else, impossible dates included,
    gives null."""
    c = F.col(c) if isinstance(c, str) else c
    iso = (
        F.when(c.rlike(_DMY_DASH), _iso(F.regexp_extract(c, _DMY_DASH, 3),
                                        F.regexp_extract(c, _DMY_DASH, 2),
                                        F.regexp_extract(c, _DMY_DASH, 1)))
        .when(c.rlike(_YMD_DASH), _iso(F.regexp_extract(c, _YMD_DASH, 1),
                                       F.regexp_extract(c, _YMD_DASH, 2),
                                       F.regexp_extract(c, _YMD_DASH, 3)))
        .when(c.rlike(_DMY_SLASH), _iso(F.regexp_extract(c, _DMY_SLASH, 3),
                                        F.regexp_extract(c, _DMY_SLASH, 2),
                                        F.regexp_extract(c, _DMY_SLASH, 1)))
    )
    return F.try_to_date(iso, "yyyy-MM-dd")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of an instant (TIMESTAMP), independent of the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    # Whole days before the division: a quotient of doubles could round up late in a day.
    return F.date_from_unix_date(F.round((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_day(ts), "month")


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in hours, to the microsecond, as a double."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_HOUR))


def year_from_file_name(c: Column | str) -> Column:
    """The four digits after 'yob' in a yearly name file's path."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(c, r"yob([0-9]{4})", 1).try_cast("int")


def business_date_from_file_name(c: Column | str) -> Column:
    """The yyyy-mm-dd business-date folder of a food-order file's path."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(F.regexp_extract(c, r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd")
