"""Time parsing and local-time derivations.

Every function here gives the same answer whatever the session time zone is:
instants are parsed with an explicit offset or an explicit zone, and local fields are
read from a ``TIMESTAMP_NTZ`` wall-clock value produced with ``convert_timezone``.

Wall-clock text in a zone with clock changes resolves like ``java.time``: an ambiguous
fall-back time takes the earlier instant, a skipped spring-forward time moves one hour
later (Paris 02:30 on the last Sunday of March is 03:30 local, 01:30 UTC).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO local date-time with minutes, optional seconds and a mandatory offset or Z.
ISO_WITH_OFFSET = "yyyy-MM-dd'T'HH:mm[:ss]XXX"
DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_with_offset(text) -> Column:
    """ISO text carrying an offset or ``Z`` -> that instant; anything else -> null."""
    return F.try_to_timestamp(_col(text), F.lit(ISO_WITH_OFFSET))


def parse_wall_clock(text, tz: str) -> Column:
    """ISO text without offset, read as wall-clock time in ``tz`` -> instant, else null."""
    as_utc_wall = F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit(ISO_WITH_OFFSET))
    return F.to_utc_timestamp(as_utc_wall, tz)


def parse_instant(text, tz: str, strict: bool = False) -> Column:
    """Feed time text -> instant.

    ``yyyy-MM-ddTHH:mm[:ss]`` with an offset or ``Z`` is that instant; without an offset
    it is wall-clock time in ``tz``. Other text and null give null, or raise when
    ``strict`` is set.
    """
    text = _col(text)
    parsed = F.coalesce(parse_with_offset(text), parse_wall_clock(text, tz))
    if strict:
        return F.when(text.isNull() | parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit("unparsable time: "), text)))
    return parsed


def parse_bound(text, tz: str, wall_clock: bool = True) -> Column:
    """Calendar bound text -> instant. Like :func:`parse_instant`, plus date-only text
    (``yyyy-MM-dd``) meaning local midnight in ``tz``. With ``wall_clock=False`` ISO text
    without an offset is rejected (null)."""
    text = _col(text)
    date_only = F.when(text.rlike(DATE_ONLY), parse_wall_clock(F.concat(text, F.lit("T00:00")), tz))
    parts = [parse_with_offset(text)]
    if wall_clock:
        parts.append(parse_wall_clock(text, tz))
    return F.coalesce(*parts, date_only)


def local_time(ts, tz: str) -> Column:
    """Instant -> wall-clock ``TIMESTAMP_NTZ`` in ``tz``."""
    return F.convert_timezone(None, F.lit(tz), _col(ts))


_HOUR_US = 3_600_000_000
_DAY_US = 86_400_000_000


def _local_micros(ts, tz: str) -> Column:
    """Wall-clock time in ``tz`` as microseconds since 1970-01-01 00:00 (local). Uses
    ``from_utc_timestamp``, whose result does not depend on the session zone."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), tz))


def hour_of_day(ts, tz: str) -> Column:
    """Local hour 0-23 in ``tz`` (null for null)."""
    return F.pmod(F.floor(_local_micros(ts, tz) / _HOUR_US), F.lit(24)).cast("int")


def day_of_week(ts, tz: str) -> Column:
    """Local weekday in ``tz``: 1 = Sunday ... 7 = Saturday (1970-01-01 was a Thursday)."""
    return (F.pmod(F.floor(_local_micros(ts, tz) / _DAY_US) + 4, F.lit(7)) + 1).cast("int")


def local_date(ts, tz: str) -> Column:
    """Local calendar date of an instant in ``tz``."""
    return F.date_from_unix_date(F.floor(_local_micros(ts, tz) / _DAY_US).cast("int"))


def local_midnight(day, tz: str) -> Column:
    """Instant of local midnight starting calendar date ``day`` in ``tz``."""
    day = _col(day)
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day),
                            F.lit(0), F.lit(0), F.lit(0), F.lit(tz))


def floor_hour(ts) -> Column:
    """Instant floored to its whole hour (UTC hour; equal to the local hour in
    whole-hour zones). Pure arithmetic on epoch microseconds."""
    hour_us = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / hour_us) * hour_us)


def format_local(ts, tz: str, pattern: str) -> Column:
    """Render an instant as local wall-clock text in ``tz`` with a datetime pattern."""
    return F.date_format(local_time(ts, tz), pattern)


def batch_label(fetched_at, tz: str, prefix: str = "traffic_") -> Column:
    """Landed batch label: ``prefix`` + local fetch time as ``yyyyMMdd_HHmmss``."""
    return F.concat(F.lit(prefix), format_local(fetched_at, tz, "yyyyMMdd_HHmmss"))


def hours_in_local_day(day, tz: str) -> Column:
    """Length of a local calendar day in hours (23, 24 or 25 around clock changes)."""
    day = _col(day)
    start = local_midnight(day, tz)
    end = local_midnight(F.date_add(day, 1), tz)
    return ((F.unix_seconds(end) - F.unix_seconds(start)) / 3600).cast("int")
