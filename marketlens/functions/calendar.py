"""Calendar arithmetic on zone-less timestamps.

Order milestones are ``TIMESTAMP_NTZ``: converting them to a date never
consults the session time zone, so day counts are the same on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

# The two text shapes a date may arrive in when an extract is read as text.
DATE_PATTERNS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(c, kind=None) -> Column:
    """The calendar date of a date, timestamp or date-shaped string.

    Strings must be ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``; anything else
    raises instead of silently becoming NULL or a wrong date.
    """
    c = _col(c)
    if kind is None or isinstance(kind, (DateType, TimestampNTZType, TimestampType)):
        return F.to_date(c)
    if isinstance(kind, StringType):
        parsed = F.coalesce(*[F.try_to_timestamp(c, F.lit(p)) for p in DATE_PATTERNS])
        return F.when(c.isNull(), F.lit(None).cast("date")).otherwise(
            F.coalesce(F.to_date(parsed),
                       F.raise_error(F.concat(F.lit("not a date: "), c)).cast("date")))
    raise TypeError(f"cannot take a calendar date of {kind}")


def calendar_days(end, start) -> Column:
    """Signed whole calendar days from ``start`` to ``end`` (23:59 to 00:01 is 1)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def epoch_micros(c) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, built from
    its calendar fields (day number, hour, minute, second with fraction), so
    the session time zone and its daylight-saving changes never enter."""
    c = _col(c)
    return (F.unix_date(F.to_date(c)).cast("long") * F.lit(86_400_000_000)
            + F.hour(c).cast("long") * F.lit(3_600_000_000)
            + F.minute(c).cast("long") * F.lit(60_000_000)
            + (F.extract(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long"))


def seconds_between(end, start) -> Column:
    """Exact seconds from ``start`` to ``end`` as a double (microsecond
    precision), measured on the zone-less clock."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000.0)


def hour_start(c) -> Column:
    """A zone-less timestamp truncated to its hour (stays ``TIMESTAMP_NTZ``)."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def hours_between(end, start) -> Column:
    """Exact hours from ``start`` to ``end`` as a double."""
    return seconds_between(end, start) / F.lit(3600.0)
