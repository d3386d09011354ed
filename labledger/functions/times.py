"""Time arithmetic on timestamp_ntz columns and parsing of scenario durations.

Timestamps carry no zone, so every difference is taken in exact microseconds
and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labledger.functions.numeric import floor_div

MICROS_PER_SECOND = 1_000_000

# H:MM or H:MM:SS with one or two hour digits; \z, unlike $, allows no line end after it.
_NEEDED_TIME = r"^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?\z"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """end minus start in microseconds (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start if isinstance(start, Column) else F.col(start),
                            end if isinstance(end, Column) else F.col(end))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end minus start in whole seconds, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def needed_seconds(text: Column | str) -> Column:
    """Seconds of a needed time written H:MM or H:MM:SS, at most 24:00:00.

    Null when the text is not such a time: minutes and seconds must be two
    digits below 60.  ``H:MM`` means zero seconds.
    """
    t = F.col(text) if isinstance(text, str) else text
    ok = t.rlike(_NEEDED_TIME)
    # try_cast: the parts of a non-matching text are empty strings, and Spark
    # may evaluate shared casts before the match test guards them.
    h = F.regexp_extract(t, _NEEDED_TIME, 1).try_cast("int")
    m = F.regexp_extract(t, _NEEDED_TIME, 2).try_cast("int")
    s_txt = F.regexp_extract(t, _NEEDED_TIME, 4)
    s = F.when(s_txt == "", F.lit(0)).otherwise(s_txt.try_cast("int"))
    total = h.cast("bigint") * 3600 + m * 60 + s
    return F.when(ok & (m < 60) & (s < 60) & (total <= 24 * 3600), total)
