"""Purchase date parsing and time-zone-independent timestamp arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, make_dt_interval, octet_length, when

MICROS_PER_DAY = 86_400_000_000


def parse_day(text: Column) -> Column:
    """Parse ``text`` strictly as ``yyyy-MM-dd`` or ``yyyyMMdd``, returning null if invalid.

    Spark's cast validates the digits and the calendar date but also accepts year 0, signs,
    padding, one-digit parts and trailing text. Checking the length, the dashes and both ends
    rejects those at half the cost of a regular expression.
    """
    length = octet_length(text)
    with_dashes = concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    )
    ends_are_digits = (text >= "0001") & text.substr(-1, 1).between("0", "9")
    is_dashed = (length == 10) & (text.substr(5, 1) == "-") & (text.substr(8, 1) == "-")
    iso_date = when(length == 8, with_dashes).when(is_dashed, text)
    return when(ends_are_digits, iso_date).try_cast("date")


def date_form(text: Column) -> Column:
    """Classify a date string's format as 'dashed', 'compact', 'missing' or 'unreadable'."""
    return (
        when(text.isNull(), "missing")
        .when(parse_day(text).isNull(), "unreadable")
        .when(text.contains("-"), "dashed")
        .otherwise("compact")
    )


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a date or ``timestamp_ntz`` to wall-clock microseconds since the Unix epoch."""
    elapsed = timestamp.cast("timestamp_ntz") - _epoch()
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``. Inverse of ``epoch_micros``."""
    return _epoch() + make_dt_interval(secs=micros.cast("decimal(18,0)") / 1_000_000)


def days_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional 24-hour days."""
    return (epoch_micros(end) - epoch_micros(start)) / MICROS_PER_DAY
