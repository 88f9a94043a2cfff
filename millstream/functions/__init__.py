"""Column helpers shared by the operators: time, numbers, hashing noise, moments."""

from millstream.functions.time import (
    parse_utc_timestamp, utc_date, utc_minute, micros, from_micros, interval_micros,
    format_envelope_ts, epoch_millis_to_second,
)
from millstream.functions.values import to_double, nan_to_null
