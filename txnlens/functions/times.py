"""Timestamp helpers.

All event and processing times are naive local times (``timestamp_ntz``).  The
helpers below never go through the session time zone, so results do not depend
on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date, optionally followed by 'T' or a space and hh:mm, hh:mm:ss or
# hh:mm:ss.f with 1-6 fraction digits.  No zone designator or offset.
ISO_NAIVE_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?\z"

_EPOCH = "1970-01-01 00:00:00"


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal from text, a datetime, a Column, or None (the clock)."""
    if value is None:
        return F.localtimestamp()
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def as_of_time(value=None) -> dt.datetime:
    """Resolve an ``as_of`` parameter (text, datetime, date or None for now) to a naive datetime.

    Cutoffs derived from it become literals, which Catalyst folds and pushes
    into Parquet scans.
    """
    if value is None:
        return dt.datetime.now().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip().replace("T", " "))


def date_lit(value) -> Column:
    """A ``date`` literal from text or a date."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(str(value)).cast("date")


def parse_iso_naive(text: Column) -> Column:
    """Parse ISO date or date-time text without a zone; null when it does not qualify.

    The shape is checked first because a bare cast also accepts forms such as
    ``2024`` or ``2024-01-15T10:30Z`` that the ingest rule calls malformed.  A text of
    another shape is cast as an empty one, so that ``text`` is read only once.
    """
    return F.regexp_extract(text, ISO_NAIVE_PATTERN, 0).try_cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a naive timestamp."""
    return F.timestamp_diff("MICROSECOND", ntz(_EPOCH), ts)


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds since the epoch, truncated towards the past."""
    us = epoch_micros(ts)
    return ((us - F.pmod(us, F.lit(1000))) / 1000).cast("bigint")


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds."""
    return F.timestamp_diff("MICROSECOND", start, end)
