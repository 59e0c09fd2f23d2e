"""Rain flags and the time window used to measure each session's rainfall."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.functions.numbers import flag
from gridcast.functions.text import matches, to_number
from gridcast.settings import SESSIONS

SESSION_FLAGS = tuple(f"{session}_prcp_binary" for session in SESSIONS)
WEATHER_FLAGS = (*SESSION_FLAGS, "is_raining")

HOURS_BEFORE, HOURS_AFTER = 1, 3

_SESSION_START_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def session_flags(threshold: float) -> list[Column]:
    """Return one flag per session, set if its `_prcp` text parses to a value above the threshold."""
    return [
        flag(to_number(F.col(f"{session}_prcp")) > threshold).alias(name)
        for session, name in zip(SESSIONS, SESSION_FLAGS)
    ]


def session_start(date: Column, time: Column) -> Column:
    """Parse strict `yyyy-MM-dd` and `HH:mm:ss` strings into a `timestamp_ntz`; null if invalid."""
    text = F.concat(date, F.lit(" "), time)
    return F.when(matches(text, _SESSION_START_PATTERN), text.try_cast("timestamp_ntz"))


def weather_window(start: Column) -> tuple[Column, Column]:
    """Return bounds one hour before and three after the start, clamped in whole hours to that day."""
    hour = F.hour(start)
    before = F.make_dt_interval(hours=F.least(hour, F.lit(HOURS_BEFORE)))
    after = F.make_dt_interval(hours=F.least(23 - hour, F.lit(HOURS_AFTER)))
    return start - before, start + after
