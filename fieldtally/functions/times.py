"""Visit times: text such as ``2/3/2025 6:00`` or ``02/03/2025 06:00``.

Times carry no zone.  They are parsed into ``timestamp_ntz`` values and
durations are taken from the interval between them, so no result depends on
the session time zone or on daylight-saving changes in it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Month/day/year and 24-hour time; one-digit fields may be zero padded.
VISIT_TIME_FORMAT = "M/d/yyyy H:mm"

# The same form as a regular expression, for text that must be validated.
_VISIT_TIME_PARTS = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def parse_visit_time(col: Column | str) -> Column:
    """Parse visit-time text; NULL stays NULL and malformed text is an error."""
    return F.to_timestamp_ntz(_c(col), F.lit(VISIT_TIME_FORMAT))


def parse_visit_time_strict(col: Column | str) -> Column:
    """Parse visit-time text, giving NULL for anything that is not a real time.

    The text must have the ``M/d/yyyy H:mm`` shape and name a real calendar
    date with hour 0-23 and minute 0-59.
    """
    c = _c(col)
    parts = F.split(c, "[/ :]")

    def part(i):
        return F.get(parts, i).cast("int")

    return F.when(
        c.rlike(_VISIT_TIME_PARTS),
        F.try_make_timestamp_ntz(part(2), part(0), part(1), part(3), part(4), F.lit(0)),
    )


def duration_seconds(checkin_ts: Column | str, checkout_ts: Column | str) -> Column:
    """Signed whole seconds from check-in to check-out (NULL if either is NULL)."""
    return (_c(checkout_ts) - _c(checkin_ts)).cast("long")


def calendar_days(checkin_ts: Column | str, checkout_ts: Column | str) -> Column:
    """Signed number of calendar dates crossed between check-in and check-out."""
    return F.datediff(F.to_date(_c(checkout_ts)), F.to_date(_c(checkin_ts)))


def with_visit_times(entries: DataFrame) -> DataFrame:
    """Add ``checkin_ts``, ``checkout_ts`` and ``checkin_date`` to entry rows."""
    return (
        entries.withColumn("checkin_ts", parse_visit_time("CHECKIN_TIME"))
        .withColumn("checkout_ts", parse_visit_time("CHECKOUT_TIME"))
        .withColumn("checkin_date", F.to_date(F.col("checkin_ts")))
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact signed seconds (with fractions) from ``start`` to ``end``.

    Computed from calendar fields, so it needs no time zone: whole days
    between the dates plus the difference of the clock readings.
    """
    a, b = _c(start), _c(end)
    days = F.datediff(F.to_date(b), F.to_date(a)).cast("double") * F.lit(86400.0)
    clock_a = F.hour(a) * 3600 + F.minute(a) * 60
    clock_b = F.hour(b) * 3600 + F.minute(b) * 60
    frac = F.date_part(F.lit("SECOND"), b).cast("double") - F.date_part(F.lit("SECOND"), a).cast("double")
    return days + (clock_b - clock_a).cast("double") + frac
