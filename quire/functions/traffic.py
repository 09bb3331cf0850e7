"""Column expressions for the request log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.text import trimmed


def event_ts(time_stamp: Column | str = "time_stamp") -> Column:
    """Epoch seconds (with fractions) as a timestamp, rounded to the microsecond."""
    return F.timestamp_micros(_micros(time_stamp))


def _micros(time_stamp: Column | str) -> Column:
    c = F.col(time_stamp) if isinstance(time_stamp, str) else time_stamp
    return F.round(c * F.lit(1000000.0)).cast("long")


def utc_date(time_stamp: Column | str = "time_stamp") -> Column:
    """The UTC day of epoch seconds, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(_micros(time_stamp) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(time_stamp: Column | str = "time_stamp") -> Column:
    """The UTC hour of epoch seconds."""
    return F.pmod(F.floor(_micros(time_stamp) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def day_start(day: Column) -> Column:
    """Epoch seconds at which a UTC day begins; constant days make a filter that scans can use."""
    return (F.unix_date(day.cast("date")) * F.lit(86_400)).cast("double")


def url_last_segment(query: Column | str = "query") -> Column:
    """The part of a URL after its last '/', taken as is (query string kept)."""
    c = F.col(query) if isinstance(query, str) else query
    return F.substring_index(c, "/", -1)


def is_view(query: Column | str = "query", prefix: str = "B") -> Column:
    """True when the URL's last segment starts with the book-id prefix."""
    return url_last_segment(query).startswith(prefix)


def signed_in_user(user_id: Column | str = "user_id") -> Column:
    """The user id text, with the anonymous marker 'None' read as NULL."""
    c = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.when(c != "None", c)


def admin_flag(user_type: Column | str = "user_type") -> Column:
    """Logged admin flag: 'true'/'1' true, 'false'/'0' false, otherwise NULL."""
    c = F.col(user_type) if isinstance(user_type, str) else user_type
    t = F.lower(trimmed(c))
    return F.when(t.isin("true", "1"), F.lit(True)).when(
        t.isin("false", "0"), F.lit(False)
    )


def utc_weekday(time_stamp: Column | str = "time_stamp") -> Column:
    """UTC day of week of epoch seconds, with Monday = 1 and Sunday = 7."""
    return (F.weekday(utc_date(time_stamp)) + 1).cast("int")


def recent_cutoff(as_of) -> Column:
    """Epoch seconds of midnight eight days before `as_of`, the start of the recent window."""
    return day_start(F.date_sub(F.lit(as_of).cast("date"), 8))
