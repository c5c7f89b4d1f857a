"""Date and time expressions for event timestamps and calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event datetime text: date, a space or 'T', time, and an optional
# fraction of one to six digits.  Anything else (empty text, words, other
# layouts) is not an instant.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_datetime(text) -> Column:
    """Read event datetime text as a UTC ``timestamp_ntz``.

    Text that does not have the accepted layout, or names an impossible date
    or time, gives NULL instead of failing the job.
    """
    text = _col(text)
    return F.when(text.rlike(DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def valid_datetime_text(text) -> Column:
    """True when non-null datetime text reads as an instant."""
    return parse_event_datetime(text).isNotNull()


def week_start(date) -> Column:
    """The Monday on or before ``date``."""
    return F.trunc(_col(date), "week")


def month_start(date) -> Column:
    """The first day of ``date``'s month."""
    return F.trunc(_col(date), "month")


def micros(time) -> Column:
    """Microseconds since 1970 of a ``timestamp_ntz``, whatever the session's timezone."""
    time = _col(time)
    seconds = F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("long") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")


def hour_start(time) -> Column:
    """The full hour on or before a ``timestamp_ntz``, whatever the session's timezone."""
    time = _col(time)
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))


def local_time(utc_time, tz) -> Column:
    """Wall-clock time in timezone ``tz`` of a UTC ``timestamp_ntz``.

    NULL when either argument is NULL.  Daylight saving is applied.
    """
    utc_time, tz = _col(utc_time), _col(tz)
    return F.when(
        tz.isNotNull(), F.convert_timezone(F.lit("UTC"), tz, utc_time)
    )
