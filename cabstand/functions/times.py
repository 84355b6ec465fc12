"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``unix_micros``, ``timestamp_diff``, ``date_trunc`` and Python ``datetime`` literals all convert
through the session time zone, which shifts timestamps that fall in a DST transition. These
helpers are independent of the session time zone.
"""

from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import col, convert_timezone, expr, lit, to_date

from cabstand.functions.names import quoted

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _literal(timestamp: datetime) -> str:
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def in_range(column: str, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp is in the half-open interval ``[start, end)``."""
    return expr(
        f"{quoted(column)} >= {_literal(start)} AND {quoted(column)} < {_literal(end)}"
    )


def to_local(column: str, tz: str | None) -> Column:
    """Convert a UTC timestamp to local time in ``tz``. Return it unchanged if ``tz`` is None."""
    if tz is None:
        return col(column)
    return convert_timezone(lit("UTC"), lit(tz), column)


def to_stored(local_time: datetime, tz: str | None) -> datetime:
    """Convert a local datetime in ``tz`` to naive UTC. Return it unchanged if ``tz`` is None."""
    if tz is None:
        return local_time
    return local_time.replace(tzinfo=ZoneInfo(tz)).astimezone(UTC).replace(tzinfo=None)


def day_start(column: str, tz: str | None) -> Column:
    """Truncate a timestamp to local midnight, converted back to UTC if ``tz`` is set."""
    local_midnight = to_date(to_local(column, tz)).cast("timestamp_ntz")
    return (
        local_midnight
        if tz is None
        else convert_timezone(lit(tz), lit("UTC"), local_midnight)
    )


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the microseconds elapsed from ``start_col`` to ``end_col``."""
    return expr(f"({quoted(end_col)} - {quoted(start_col)}) div {_MICROSECOND}")


def epoch_micros(column: str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00."""
    return expr(f"({quoted(column)} - {_literal(EPOCH)}) div {_MICROSECOND}")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 00:00 to a timestamp."""
    return expr(_literal(EPOCH)) + expr(_MICROSECOND) * micros


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    name = quoted(column)
    return expr(
        f"CAST(to_date({name}) AS TIMESTAMP_NTZ) + hour({name}) * INTERVAL '1' HOUR"
    )
