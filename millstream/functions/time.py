"""Time helpers.

All arithmetic is done on integer microseconds since the epoch, which keeps
window grids exact and independent of the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted envelope timestamp spellings: date, 'T' or a space, time, and an
# optional fraction of 1 to 6 digits. Times are UTC and carry no zone.
ENVELOPE_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

MICROS_PER_SECOND = 1_000_000

_UNITS = {"us": 1, "ms": 1_000, "s": MICROS_PER_SECOND, "m": 60 * MICROS_PER_SECOND,
          "min": 60 * MICROS_PER_SECOND, "h": 3600 * MICROS_PER_SECOND,
          "d": 86400 * MICROS_PER_SECOND}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(text, pattern: str = ENVELOPE_TS_PATTERN) -> Column:
    """Parse a zone-less UTC timestamp string; anything off the pattern gives null.

    The appended 'Z' pins the instant to UTC whatever the session zone is, and
    ``try_cast`` turns impossible dates (Feb 30) into null.
    """
    s = _col(text)
    return F.when(s.rlike(pattern),
                  F.concat(F.regexp_replace(s, " ", "T"), F.lit("Z")).try_cast("timestamp"))


def micros(ts) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(_col(ts))


def from_micros(us) -> Column:
    """Timestamp from microseconds since the epoch."""
    return F.timestamp_micros(_col(us))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(86400 * MICROS_PER_SECOND)).cast("int"))


def utc_minute(ts) -> Column:
    """Timestamp truncated to the whole UTC minute."""
    us = micros(ts)
    return from_micros(us - F.pmod(us, F.lit(60 * MICROS_PER_SECOND)))


def interval_micros(spec) -> int:
    """Window length in microseconds from '5s', '10 min', '1h', '2d' or a number of seconds."""
    if isinstance(spec, (int, float)):
        return int(round(spec * MICROS_PER_SECOND))
    m = re.fullmatch(r"\s*([0-9]+(?:\.[0-9]+)?)\s*(us|ms|s|min|m|h|d)?\s*", str(spec))
    if not m:
        raise ValueError(f"cannot read interval {spec!r}")
    number, unit = float(m.group(1)), m.group(2) or "s"
    return int(round(number * _UNITS[unit]))


def format_envelope_ts(ts) -> Column:
    """Write a timestamp the way envelopes spell it: YYYY-MM-DDTHH:MM:SS.ffffff (UTC).

    Built from integer parts so the text does not depend on the session zone.
    """
    us = micros(ts)
    day_us = F.lit(86400 * MICROS_PER_SECOND)
    days = F.floor(us / day_us).cast("int")
    tod = F.pmod(us, day_us)

    def part(value, width):
        return F.lpad(value.cast("string"), width, "0")

    return F.concat(
        F.date_from_unix_date(days).cast("string"), F.lit("T"),
        part(F.floor(tod / F.lit(3600 * MICROS_PER_SECOND)), 2), F.lit(":"),
        part(F.floor(F.pmod(tod, F.lit(3600 * MICROS_PER_SECOND)) / F.lit(60 * MICROS_PER_SECOND)), 2), F.lit(":"),
        part(F.floor(F.pmod(tod, F.lit(60 * MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND)), 2), F.lit("."),
        part(F.pmod(tod, F.lit(MICROS_PER_SECOND)), 6),
    )


def epoch_millis_to_second(ms) -> Column:
    """Epoch milliseconds cut down to the whole second, as a timestamp."""
    return F.timestamp_seconds(F.floor(_col(ms) / F.lit(1000)))
