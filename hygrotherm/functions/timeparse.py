"""Strict ISO-8601 event-time parsing that never fails a query."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text: 'yyyy', 'yyyy-MM' or 'yyyy-MM-dd', then optionally 'T' or one
# space with 'HH:mm', optional ':ss', an optional 1-6 digit fraction and an
# optional 'Z' or '+hh:mm' / '-hh:mm' offset.
ISO_PATTERN = (
    r"^([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)(Z|[+-][0-9]{2}:[0-9]{2})?)?)?)?\z"
)


_FULL_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_DATE_PATTERN = r"^[0-9]{4}(?:-[0-9]{2}(?:-[0-9]{2})?)?\z"


def parse_event_time(text: Column) -> Column:
    """Parse ``text`` to a UTC timestamp, or NULL when it is not accepted.

    Missing date and time parts take their lowest value.  Text without an
    offset is read as UTC; text with one is converted to UTC.  Impossible dates
    (month 13, 30 February) give NULL through ``try_cast``.  The result does
    not depend on the session time zone because the offset is always explicit.
    """
    # Fast path: a full date with a clock time, which Spark's cast reads as is
    # once the offset is explicit ('Z' appended when there is none).
    with_clock = text.rlike(_FULL_PATTERN)
    has_offset = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    zoned = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    # The cast takes an offset only after seconds.
    short = ~F.substring(text, 17, 1).eqNullSafe(":")
    zoned = F.when(short, F.concat(F.substring(zoned, 1, 16), F.lit(":00"), F.substring(zoned, 17, 6))).otherwise(zoned)
    fast = zoned.try_cast("timestamp")

    def part(i: int) -> Column:
        return F.regexp_extract(text, ISO_PATTERN, i)

    # Date-only forms: missing month and day take their lowest value.
    month = F.when(part(2) == "", F.lit("01")).otherwise(part(2))
    day = F.when(part(3) == "", F.lit("01")).otherwise(part(3))
    date_only = F.concat(part(1), F.lit("-"), month, F.lit("-"), day, F.lit("T00:00:00Z"))
    return F.when(with_clock, fast).when(text.rlike(_DATE_PATTERN), date_only.try_cast("timestamp"))


def floor_time(ts: Column, seconds: int) -> Column:
    """``ts`` rounded down to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step))


def bucket_of(ts: Column, seconds: int) -> Column:
    """Index of the ``seconds``-long epoch-aligned bucket holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double (microsecond exact)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
