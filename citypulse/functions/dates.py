"""Date and time expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A zone-less timestamp written exactly as yyyy-MM-ddTHH:mm:ss (years 0001-9999).
ISO_SECONDS = r"^(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


def strict_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` into a TIMESTAMP_NTZ; anything else is null.

    The layout is checked by one anchored pattern; the cast then rejects
    impossible dates and times (30 February, month 00, hour 24, second 60),
    giving null instead of an error so one bad row never aborts a job.
    """
    return F.when(text.rlike(ISO_SECONDS), text.try_cast("timestamp_ntz"))


def listing_day(source: Column) -> Column:
    """Listing day encoded in a listing file name (``.../yyyyMMdd-type-N``).

    The first eight characters after the last '/' are read as yyyyMMdd;
    anything that is not a real calendar date gives null.
    """
    head = F.substring(F.substring_index(source, "/", -1), 1, 8)
    iso = F.concat_ws("-", F.substring(head, 1, 4), F.substring(head, 5, 2), F.substring(head, 7, 2))
    return F.when(head.rlike(r"^(?!0000)\d{8}$"), iso.try_cast("date"))


def _time_of_day(at: Column) -> Column:
    """Microseconds since midnight on the clock."""
    second = (F.extract(F.lit("SECOND"), at) * 1_000_000).cast("long")
    return F.hour(at) * F.lit(3_600_000_000) + F.minute(at).cast("long") * F.lit(60_000_000) + second


def microseconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier of zone-less timestamps; the session's time zone plays no part."""
    return F.date_diff(later, earlier) * F.lit(86_400_000_000) + _time_of_day(later) - _time_of_day(earlier)


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours as a double, fractions kept; no time zone involved."""
    return microseconds_between(later, earlier) / F.lit(3.6e9)


def day_start(day: Column) -> Column:
    """Midnight at the start of a date, as a zone-less timestamp."""
    return day.cast("timestamp_ntz")
