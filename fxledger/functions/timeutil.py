"""Time helpers.

Market times are UTC wall times stored as ``timestamp_ntz``; audit and
valuation times are instants stored as ``timestamp``.  Every helper here is
independent of the session time zone, so a job gives the same answer on any
cluster.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def as_utc(moment: datetime | str) -> datetime:
    """Return ``moment`` as a naive datetime holding UTC wall time."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment.replace("Z", "+00:00"))
    if moment.tzinfo is not None:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return moment


def wall_time(moment: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal holding the UTC wall time of ``moment``."""
    return F.lit(as_utc(moment).isoformat(sep=" ")).cast("timestamp_ntz")


def instant(moment: datetime | str) -> Column:
    """A ``timestamp`` literal for the UTC instant ``moment``."""
    return F.timestamp_micros(F.lit(wall_micros_of(moment)))


def wall_micros_of(moment: datetime | str) -> int:
    """Microseconds since the epoch of ``moment`` read as UTC."""
    delta = as_utc(moment) - datetime(1970, 1, 1)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def wall_micros(wall: Column) -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz`` column read as UTC."""
    return F.timestamp_diff("MICROSECOND", _epoch(), wall)


def to_instant(wall: Column) -> Column:
    """The ``timestamp`` instant of a UTC wall time (``timestamp_ntz``)."""
    return F.timestamp_micros(wall_micros(wall))


def to_wall(ts: Column) -> Column:
    """The UTC wall time (``timestamp_ntz``) of a ``timestamp`` instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch())


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours as a double, for two ``timestamp_ntz``."""
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return micros.cast("double") / F.lit(float(MICROS_PER_HOUR))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (``timestamp_ntz``), rounded down."""
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
