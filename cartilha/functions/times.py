"""UTC timestamp conversions that don't depend on the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def from_micros(micros: int) -> datetime:
    """Convert a ``unix_micros`` value to a UTC datetime. Collecting a timestamp would use the local time zone."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)


def iso_text(instant: Column) -> Column:
    """Format as ISO-8601 (``2026-04-06T07:05:33.671904+00:00``). Unlike ``date_format``, ``to_csv`` takes a time zone."""
    text = F.to_csv(
        F.struct(instant), {"timestampFormat": ISO_FORMAT, "timeZone": "UTC"}
    )
    return F.when(instant.isNotNull(), text)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(instant)
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, MICROS_PER_DAY)) / MICROS_PER_DAY).cast("int")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
