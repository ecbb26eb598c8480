"""Parsing of the API's date and datetime text into Spark time types.

API datetimes look like ``2015-12-01T10:20:30.000+0000``: a local wall-clock
time followed by its UTC offset.  Parsing is pure column arithmetic on
``timestamp_ntz`` values, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trailing zone of an API datetime: Z, +HHMM, -HHMM or +HH:MM.
ZONE_PATTERN = r"(Z|[+-]\d{2}:?\d{2})\z"
API_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def api_instant(text: Column | str) -> Column:
    """UTC instant (``timestamp_ntz``) of an API datetime text; null if unreadable.

    One regular expression finds the zone; the local part is cast as is and
    shifted back by the zone's offset.
    """
    text = _col(text)
    # The element of a list, so that the expression runs once a row and not once for each use.
    return F.get(F.transform(F.array(F.regexp_extract(text, ZONE_PATTERN, 1)), lambda zone: _shifted(text, zone)), 0)


def _shifted(text: Column, zone: Column) -> Column:
    """UTC instant of a datetime text that ends with ``zone``."""
    local_ts = F.left(text, F.length(text) - F.length(zone)).try_cast("timestamp_ntz")
    digits = F.replace(zone, F.lit(":"), F.lit(""))
    minutes = F.substring(digits, 2, 2).try_cast("int") * 60 + F.substring(digits, 4, 2).try_cast("int")
    offset = (
        F.when(zone == "", F.lit(0))
        .when(zone == "Z", F.lit(0))
        .when(zone.startswith("-"), -minutes)
        .otherwise(minutes)
    )
    valid = F.substring(text, 11, 1) == "T"
    return F.when(valid, local_ts - F.make_dt_interval(F.lit(0), F.lit(0), offset))


def api_date(text: Column | str) -> Column:
    """Date of an API date text (``YYYY-MM-DD``); null if unreadable."""
    text = _col(text)
    return F.when(text.rlike(API_DATE_PATTERN), text.try_cast("date"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact seconds from ``start`` to ``end`` (microsecond precision), as double."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)
