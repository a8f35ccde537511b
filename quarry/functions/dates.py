"""Date and time expressions over ISO local date-time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_iso_local(text: Column | str) -> Column:
    """ISO local date-time text (``T`` separator, optional fraction) as TIMESTAMP_NTZ; null when malformed."""
    col = F.col(text) if isinstance(text, str) else text
    return col.try_cast("timestamp_ntz")


def format_iso_local(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS``, plus ``.ffffff`` only when the microseconds are not zero.

    This is the layout of Python's ``datetime.isoformat()``.
    """
    # The cast ignores the session's time zone, in which a formatted time may not exist.
    text = F.regexp_replace(ts.cast("string"), " ", "T")
    fraction = F.regexp_extract(text, r"\.(\d+)$", 1)
    return F.when(fraction == "", text).otherwise(
        F.concat(F.substring_index(text, ".", 1), F.lit("."), F.rpad(fraction, 6, "0")))


def plus_days(ts: Column, days: int) -> Column:
    """``ts`` plus exactly ``days`` × 24 hours (not calendar years)."""
    return ts + F.make_dt_interval(F.lit(days))
