"""Time helpers.

Exports store instants as zone-less UTC timestamps (``TIMESTAMP_NTZ``).
Local wall-clock values always name their zone explicitly, so results never
depend on the session or machine time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "Australia/Melbourne"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(c: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """UTC instant (zone-less) as wall-clock time in ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(c))


def local_date(c: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """The calendar date in ``tz`` of a UTC instant."""
    return F.to_date(local_time(c, tz))


def epoch_seconds(c: Column | str) -> Column:
    """Seconds since 1970 of a zone-less UTC timestamp."""
    return F.unix_timestamp(_col(c))


def from_epoch_local(c: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Epoch seconds as wall-clock time in ``tz`` (zone-less)."""
    # Adding seconds to the zone-less epoch keeps the session zone out of it.
    utc = F.timestamp_add("SECOND", _col(c),
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return local_time(utc, tz)


def local_midnight_utc(day: str, tz: str = DEFAULT_TZ) -> Column:
    """The UTC instant (zone-less) of local midnight starting ``day`` (ISO)."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"),
                              F.lit(f"{day} 00:00:00").cast("timestamp_ntz"))
