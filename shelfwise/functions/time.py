"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(col))
    return F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / MICROS_PER_HOUR


def ingestion_stamp(at: datetime | None = None) -> str:
    """One ISO-8601 UTC text for a whole run, ending in ``+00:00``.

    The time is taken once, on the Spark driver, and enters plans as a
    literal so that every action and every retried task sees the same value.
    The fraction is omitted when it is zero, as ``datetime.isoformat`` does.
    """
    moment = at or datetime.now(timezone.utc)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc).isoformat()
