"""Column expressions shared by the cleaning steps and the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs Python at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of every timestamp in the raw extracts.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

EARTH_RADIUS_KM = 6371.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_timestamp_text(c: str | Column) -> Column:
    """True where the text is a real calendar time in TIMESTAMP_FORMAT."""
    return F.try_to_timestamp(_col(c), F.lit(TIMESTAMP_FORMAT)).isNotNull()


def parse_timestamp_strict(c: str, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Parse text to a zone-less timestamp of the same wall-clock value.

    Null stays null. Any other text that is not a valid time fails the job
    (whatever the session's ANSI setting), so bad input never turns silently
    into a missing value.
    """
    text = F.col(c)
    valid = F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
    return (
        F.when(text.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(valid, F.to_timestamp_ntz(text, F.lit(fmt)))
        .otherwise(F.raise_error(F.concat(F.lit(f"cannot parse {c} as a timestamp: "), text)))
        .alias(c)
    )


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, two zone-less timestamps.

    Computed from the calendar days between the dates and the wall-clock
    seconds of day, so no session time zone (and no daylight-saving jump)
    enters the difference. Null if either is null.
    """
    a, b = _col(start), _col(end)

    def second_of_day(t: Column) -> Column:
        return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)

    return (F.datediff(F.to_date(b), F.to_date(a)).cast("bigint") * 86400 + second_of_day(b) - second_of_day(a)).cast(
        "bigint"
    )


def wall_clock_instant(ntz: str | Column) -> Column:
    """The instant whose UTC reading equals the zone-less wall-clock time.

    Lets event-time operators that need an instant (watermarks, windows)
    work on zone-less times without the session time zone shifting them.
    """
    return F.timestamp_seconds(seconds_between(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ntz))


def instant_wall_clock(instant: str | Column) -> Column:
    """Inverse of ``wall_clock_instant``: the UTC reading of an instant, zone-less."""
    seconds = F.unix_seconds(_col(instant))
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.floor(seconds / 86400).cast("int"), F.lit(0), F.lit(0), F.pmod(seconds, F.lit(86400)).cast("decimal(18,6)")
    )


def month_name(date_col: str | Column) -> Column:
    """Full English month name with a capital initial (January..December)."""
    return F.date_format(_col(date_col), "MMMM")


def gross(price: str = "price", freight: str = "freight_value") -> Column:
    """Line value including freight; null when either part is null."""
    return F.col(price) + F.col(freight)


def sum_as_double(c: str | Column) -> Column:
    """Exact decimal sum, converted to double only at the end."""
    return F.sum(_col(c)).cast("double")


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-null values, from the exact decimal sum (null if none)."""
    x = _col(c)
    return F.try_divide(F.sum(x).cast("double"), F.count(x).cast("double"))


def as_of_date(as_of: dt.date | str | None) -> Column:
    """The reference date of a recency report; None means today."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def idle_days(as_of: dt.date | str | None, last: str | Column) -> Column:
    """Whole days from ``last`` to the as-of date."""
    return F.datediff(as_of_date(as_of), _col(last))


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))
