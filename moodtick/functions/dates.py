"""Date and time expressions. None depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday abbreviations that may open a post's creation time.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def post_instant(created_at: Column) -> Column:
    """Parse ``EEE MMM dd HH:mm:ss Z yyyy`` (English names, numeric offset).

    Returns NULL for anything else (ISO text, epoch millis, empty, junk).
    The weekday is checked as a word and dropped before parsing, because the
    ``EEE`` field is not accepted by Spark's lenient-free parser; the offset
    in the text fixes the instant, so the session zone plays no part.
    """
    prefix_ok = created_at.rlike("^(" + "|".join(WEEKDAYS) + ") ")
    rest = F.substring(created_at, 5, 1 << 20)
    return F.when(prefix_ok, F.try_to_timestamp(rest, F.lit("MMM dd HH:mm:ss Z yyyy")))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The instant at 00:00 UTC of a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400)


def is_weekday(day: Column) -> Column:
    """Monday to Friday (``weekday`` counts Monday as 0)."""
    return F.weekday(day) < 5


def quote_date(text: Column) -> Column:
    """``M/d/yyyy`` with one- or two-digit month and day; NULL when not a real date."""
    shaped = text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    return F.when(shaped, F.to_date(F.try_to_timestamp(text, F.lit("M/d/yyyy"))))
