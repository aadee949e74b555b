"""Timestamp parsing and arithmetic for the source feeds.

A timestamp is parsed either as a *wall-clock time* (``timestamp_ntz``), which ignores the UTC offset, or as an
*instant* (``timestamp``), which applies the offset and defaults to UTC. Unparseable input returns null. Nothing
here depends on the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.reuse import reused
from wardlake.functions.text import ColumnOrName, as_column, trim

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Each timestamp pattern matches only the date and time. A lookahead validates the offset (at most 18 hours).
_ISO_OFFSET = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_COMPACT_OFFSET = r"[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)"
_CSV_PATTERN = rf"\d{{4}}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d:\d\d(?=(?:Z|{_ISO_OFFSET})?\z))"
_HL7_PATTERN = rf"\d{{8}}(?:\z|\d{{6}}(?=(?:{_COMPACT_OFFSET})?\z))"
_CCDA_PATTERN = rf"\d{{8}}(?:\d{{4}}|\d{{6}})?(?=(?:Z|{_COMPACT_OFFSET})?\z)"


def _extract_timestamp_prefix(text: ColumnOrName, pattern: str) -> Column:
    """Extract the prefix matching ``pattern``, rejecting the invalid year 0000."""
    return F.regexp_substr(text, F.lit(rf"\A(?!0000){pattern}"))


@reused
def compact_wall_clock(text: ColumnOrName, pattern: str) -> Column:
    """Parse the leading ``yyyyMMdd[HHmm[ss]]`` digits matched by ``pattern`` as a wall-clock time."""
    digits = F.rpad(_extract_timestamp_prefix(text, pattern), 14, "0")
    iso_text = F.regexp_replace(
        digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    return iso_text.try_cast("timestamp_ntz")


@reused
def leading_date(text: ColumnOrName) -> Column:
    """Parse the first eight characters as a ``yyyyMMdd`` date, ignoring the rest."""
    return compact_wall_clock(text, r"\d{8}").cast("date")


@reused
def csv_wall_clock(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd``, alone or with ``HH:mm:ss`` and an optional ``Z`` or ``[+-]HH:MM``, as a wall-clock time."""
    return _extract_timestamp_prefix(trim(text), _CSV_PATTERN).try_cast("timestamp_ntz")


@reused
def hl7_wall_clock(text: ColumnOrName) -> Column:
    """Parse ``yyyyMMdd``, or ``yyyyMMddHHmmss`` with an optional ``[+-]HHMM``, as a wall-clock time."""
    return compact_wall_clock(trim(text), _HL7_PATTERN)


@reused
def ccda_wall_clock(text: ColumnOrName) -> Column:
    """Parse 8, 12 or 14 digits with an optional ``Z`` or ``[+-]HHMM`` as a wall-clock time.

    Falls back to the CSV format, which C-CDA narrative tables use.
    """
    return F.coalesce(
        compact_wall_clock(trim(text), _CCDA_PATTERN), csv_wall_clock(text)
    )


def _apply_offset(wall_clock: Column, text: ColumnOrName) -> Column:
    offset_text = F.regexp_substr(trim(text), F.lit(r"[+-]\d\d:?\d\d\z"))
    hhmm = F.coalesce(F.replace(offset_text, F.lit(":")).cast("int"), F.lit(0))
    offset_seconds = (hhmm / 100).cast(
        "int"
    ) * SECONDS_PER_HOUR + hhmm % 100 * SECONDS_PER_MINUTE
    return F.timestamp_seconds(wall_seconds(wall_clock) - offset_seconds)


@reused
def csv_instant(text: ColumnOrName) -> Column:
    """Parse a CSV timestamp as an instant."""
    return _apply_offset(csv_wall_clock(text), text)


@reused
def hl7_instant(text: ColumnOrName) -> Column:
    """Parse an HL7 timestamp as an instant."""
    return _apply_offset(hl7_wall_clock(text), text)


@reused
def ccda_instant(text: ColumnOrName) -> Column:
    """Parse a C-CDA timestamp as an instant."""
    return _apply_offset(ccda_wall_clock(text), text)


def wall_clock_literal(dt: datetime) -> Column:
    """Convert a Python ``datetime`` to a ``timestamp_ntz`` literal."""
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


@reused
def wall_seconds(wall_clock: ColumnOrName) -> Column:
    """Convert a wall-clock time to seconds since 1970-01-01 00:00:00."""
    return (as_column(wall_clock) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "long"
    )


def utc_wall_clock(instant: ColumnOrName) -> Column:
    """Convert an instant to its wall-clock time in UTC."""
    elapsed = F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(instant)
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed


@reused
def month_of(date_or_wall_clock: ColumnOrName) -> Column:
    """Truncate a date or wall-clock time to the first day of its month."""
    return F.trunc(as_column(date_or_wall_clock).cast("date"), "month")


def count_boundaries_crossed(
    start_seconds: Column, end_seconds: Column, unit: int
) -> Column:
    """Count the ``unit`` boundaries between two times. With ``SECONDS_PER_HOUR``, 10:59 to 11:01 crosses one."""
    return F.floor(end_seconds / unit) - F.floor(start_seconds / unit)
