"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the session time zone,
which shifts any that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    hour,
    lit,
    lpad,
    minute,
    pmod,
    replace,
    second,
)

EPOCH = date(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date (at midnight) or a datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    return call_function("div", end - start, lit(MICROSECOND))


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(timestamp_ntz_literal(EPOCH), timestamp)


def floor_timestamp(timestamp: Column, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval`` since the epoch."""
    return timestamp - lit(MICROSECOND) * pmod(
        epoch_micros(timestamp), lit(interval // MICROSECOND)
    )


def format_timestamp(timestamp: Column, seconds: bool) -> Column:
    """Format ``timestamp`` as ``yyyyMMdd-HHmm``, or as ``yyyyMMdd-HHmmss`` if ``seconds`` is true."""
    extractors = (hour, minute, second) if seconds else (hour, minute)
    time_parts = [
        lpad(extract(timestamp).cast("string"), 2, "0") for extract in extractors
    ]
    return concat(
        replace(timestamp.cast("date").cast("string"), lit("-")), lit("-"), *time_parts
    )
