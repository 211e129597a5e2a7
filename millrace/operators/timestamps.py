"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

``date_trunc``, ``timestampdiff`` and ``unix_micros`` interpret these in the session time zone,
which gives incorrect results around daylight saving transitions. Subtraction doesn't, so these
helpers are built on it. Arguments are column names or SQL expression strings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def micros_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.expr(f"({end} - {start}) DIV {_MICROSECOND}")


def seconds_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start``, truncated to whole seconds."""
    return F.expr(f"({end} - {start}) DIV INTERVAL '1' SECOND")


def epoch_micros(timestamp: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_EPOCH, timestamp)


def from_epoch_micros(micros: str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return F.expr(f"{_EPOCH} + {_MICROSECOND} * {micros}")


def floor_time(timestamp: str, seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``seconds`` since the Unix epoch."""
    remainder = f"pmod(({timestamp} - {_EPOCH}) DIV {_MICROSECOND}, {seconds * MICROS_PER_SECOND}L)"
    return F.expr(f"{timestamp} - {_MICROSECOND} * {remainder}")
