"""Reading numbers and lap times from dirty text. Unreadable text gives null, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.functions.numbers import finite

NULL_MARKER = "\\N"
WHITESPACE = " \t\n\x0b\x0c\r"

# Possessive quantifiers keep matching linear however long a junk value is.
_NUMBER_PATTERN = r"\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+"
_INTEGER_PATTERN = r"[+-]?+\d++"
_STANDARD_LAP_TIME_PATTERN = r"\d:\d\d\.\d\d\d"

# One value of a CSV line: enclosed in quotes, with inner quotes doubled, or without any.
CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_CSV_RECORD_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'

# The ways in which sources spell "no value": nothing at all, \N, nan and none.
_MISSING_VALUE_PATTERN = r"(?i)\s*+(?:\\N|nan|none)?+\s*+"


def matches(text: Column, pattern: str) -> Column:
    """Whether the whole of the text matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_csv_record(text: Column) -> Column:
    """Whether quotes enclose only whole values, and every line break lies inside them."""
    return matches(
        text, f"(?:{_CSV_RECORD_FIELD_PATTERN})(?:,(?:{_CSV_RECORD_FIELD_PATTERN}))*+"
    )


def strip(text: Column) -> Column:
    """Remove surrounding ASCII white space, of which `trim` alone removes only blanks."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    return text.isNull() | matches(text, r"\s*+")


def is_missing_marker(text: Column) -> Column:
    """Whether the text spells out a missing value, ignoring case and padding."""
    return matches(text, _MISSING_VALUE_PATTERN)


def null_if_marker(text: Column) -> Column:
    """Null for exactly `\\N` or empty text."""
    return F.when(~text.isin("", NULL_MARKER), text)


def to_number(text: Column) -> Column:
    """A finite decimal number. Stricter than a cast, which accepts `83.5d`, `NaN` and `inf`."""
    return finite(F.when(matches(text, _NUMBER_PATTERN), text.try_cast("double")))


def to_integer(text: Column, kind: str = "bigint") -> Column:
    """Digits with an optional sign and no padding, if they fit the type."""
    return F.when(matches(text, _INTEGER_PATTERN), text.try_cast(kind))


def is_standard_lap_time(text: Column) -> Column:
    """Whether the text is plain `m:ss.mmm`, as nearly all lap times are. A cheap first test."""
    return matches(text, _STANDARD_LAP_TIME_PATTERN)


def _parse_seconds(text: Column, pattern: str) -> Column:
    millis = F.concat(F.substring(text, 3, 2), F.substring(text, 6, 3)).cast("int")
    usual = (F.ascii(text) - ord("0")) * 60.0 + millis / 1000
    minutes = F.substring_index(text, ":", 1).try_cast("double")
    seconds = F.substring_index(F.substring_index(text, ":", 2), ":", -1).try_cast(
        "double"
    )
    value = F.when(text.contains(":"), minutes * 60 + seconds).otherwise(
        text.try_cast("double")
    )
    # The first two branches give what the third would, at half the cost.
    return (
        F.when(text == NULL_MARKER, None)
        .when(is_standard_lap_time(text), usual)
        .when(matches(text, pattern), finite(value))
    )


def lap_seconds(text: Column) -> Column:
    """Seconds from `86.572` or `1:26.572`; a second colon makes the text unreadable."""
    return _parse_seconds(text, f"{_NUMBER_PATTERN}(?::{_NUMBER_PATTERN})?+")


def lap_seconds_lenient(text: Column) -> Column:
    """As `lap_seconds`, but minutes must be whole and anything after a second colon is ignored."""
    return _parse_seconds(
        text,
        rf"\s*+{_INTEGER_PATTERN}\s*+:{_NUMBER_PATTERN}(?s::.*+)?+|{_NUMBER_PATTERN}",
    )


def split_list(text: Column) -> Column:
    """The stripped pieces between commas, empty and repeated ones included."""
    return F.transform(F.split(text, ","), strip)


def full_name(forename: Column, surname: Column) -> Column:
    return F.concat(forename, F.lit(" "), surname)
