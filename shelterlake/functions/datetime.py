"""Timestamp parsing and calendar parts for intake and outcome times.

Exports write local wall-clock times without a zone, so everything is
``timestamp_ntz`` and independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: ``yyyy-MM-dd HH:mm:ss`` and ``MM/dd/yyyy hh:mm:ss AM``.
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_US = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([AP]M)$"


def parse_timestamp(c: Column) -> Column:
    """Parse export text as ``timestamp_ntz``; anything else, including impossible dates, is NULL.

    A strict pattern picks the layout; the text is then cast, which checks the
    calendar (NULL for 30 February). The 12-hour layout is rewritten to the
    24-hour one with its hour kept, cast, and moved by the AM/PM shift.
    """
    iso = F.when(c.rlike(_ISO), c.try_cast("timestamp_ntz"))
    hour12 = F.substring(c, 12, 2).try_cast("int")
    as_iso = F.regexp_replace(c, _US, "$3-$1-$2 $4:$5:$6").try_cast("timestamp_ntz")
    pm = F.substring(c, 21, 2) == "PM"
    shift = F.when(pm & (hour12 != 12), 12).when(~pm & (hour12 == 12), -12).otherwise(0)
    us = F.when(c.rlike(_US) & hour12.between(1, 12), as_iso + F.make_interval(hours=shift))
    return F.coalesce(iso, us)


def date_parts(ts: Column, prefix: str) -> list[Column]:
    """Year, month, day, weekday (Monday 0) and weekend flag (false when NULL)."""
    dow = F.weekday(ts)
    return [
        F.year(ts).alias(f"{prefix}_year"),
        F.month(ts).alias(f"{prefix}_month"),
        F.dayofmonth(ts).alias(f"{prefix}_day"),
        dow.alias(f"{prefix}_dayofweek"),
        F.coalesce(dow >= 5, F.lit(False)).alias(f"{prefix}_is_weekend"),
    ]


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time, from its calendar fields.

    Built from the date and time of day, so no session time zone (and no
    daylight-saving gap or overlap) enters the arithmetic.
    """
    day = F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400_000_000)
    clock = F.hour(ts).cast("long") * F.lit(3_600_000_000) + F.minute(ts).cast("long") * F.lit(60_000_000)
    seconds = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    return day + clock + seconds


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, floored, negative allowed."""
    micros = wall_clock_micros(end) - wall_clock_micros(start)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def length_of_stay(intake: Column, outcome: Column) -> Column:
    """Whole days in care; NULL when either time is missing or the outcome precedes the intake."""
    return F.when(outcome >= intake, whole_days_between(intake, outcome))
