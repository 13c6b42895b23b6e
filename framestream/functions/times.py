"""Time arithmetic on zone-free timestamps.

All frame times are UTC wall times stored as ``TIMESTAMP_NTZ``.  These helpers
convert between them and epoch microseconds with ``timestampadd`` /
``timestampdiff``, which ignore the session time zone, so results do not depend
on ``spark.sql.session.timeZone``.  Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def to_micros(ts: Column | str) -> Column:
    """Epoch microseconds of a TIMESTAMP_NTZ column (BIGINT)."""
    return F.timestamp_diff("MICROSECOND", epoch(), F.col(ts) if isinstance(ts, str) else ts)


def from_micros(us: Column | str) -> Column:
    """TIMESTAMP_NTZ at the given epoch microseconds."""
    return F.timestamp_add("MICROSECOND", F.col(us) if isinstance(us, str) else us, epoch())


def instant(ts: Column | str) -> Column:
    """The UTC instant (TIMESTAMP) of a UTC wall time (TIMESTAMP_NTZ).

    Streaming watermarks require TIMESTAMP; the conversion goes through epoch
    microseconds, so it does not depend on the session time zone."""
    return F.timestamp_micros(to_micros(ts))


def floor_micros(us: Column, step_us: int) -> Column:
    """Largest multiple of ``step_us`` at or below ``us`` (works below zero too)."""
    return us - F.pmod(us, F.lit(step_us))


def floor_time(ts: Column | str, step_us: int) -> Column:
    """Floor a TIMESTAMP_NTZ to a multiple of ``step_us`` since the epoch."""
    return from_micros(floor_micros(to_micros(ts), step_us))


def parse_interval_us(interval: str | int | float) -> int:
    """'2 seconds', '500 ms', '1 hour' or a number of seconds -> microseconds."""
    if isinstance(interval, (int, float)):
        return int(round(interval * MICROS_PER_SECOND))
    amount, _, unit = interval.strip().partition(" ")
    unit = unit.strip().lower().rstrip("s") or "second"
    scale = {
        "microsecond": 1,
        "u": 1,
        "millisecond": 1_000,
        "m": 1_000,
        "second": MICROS_PER_SECOND,
        "sec": MICROS_PER_SECOND,
        "minute": 60 * MICROS_PER_SECOND,
        "min": 60 * MICROS_PER_SECOND,
        "hour": MICROS_PER_HOUR,
        "day": 24 * MICROS_PER_HOUR,
    }[unit]
    return int(round(float(amount) * scale))


def diff_ms(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in milliseconds, as DOUBLE."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double") / 1000.0


def diff_us(later: Column | str, earlier: Column | str) -> Column:
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.timestamp_diff("MICROSECOND", earlier, later)
