"""Time parsing and dated names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO date, optionally followed by a time of day.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c) -> Column:
    """ISO date (midnight) or date and time to TIMESTAMP_NTZ; other text is NULL.

    Each value is parsed on its own, so files mixing both forms are fine.
    """
    s = _col(c)
    return F.when(s.rlike(ISO_TIME_PATTERN), s.try_cast("timestamp_ntz"))


def floor_hour(c) -> Column:
    """The start of a TIMESTAMP_NTZ's hour, whatever the session's time zone."""
    time = _col(c)
    return time - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(time), F.date_part(F.lit("SECOND"), time))


def epoch_micros(c) -> Column:
    """Microseconds of a TIMESTAMP_NTZ since 1970, whatever the session's time zone."""
    time = _col(c)
    minutes = (F.unix_date(time.cast("date")).cast("long") * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("long")


def snapshot_name(date_col) -> Column:
    """``data_DD_MM_YYYY.csv`` for a forecast day."""
    return F.concat(F.lit("data_"), F.date_format(_col(date_col), "dd_MM_yyyy"), F.lit(".csv"))
