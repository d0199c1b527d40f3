"""Strict parsing of timestamp strings.

After trimming spaces, a *valid* string is a real date as `yyyy-MM-dd`, a space or `T`, `HH:mm:ss`,
and optionally `Z` or a `+HH:mm` or `-HH:mm` offset of at most 18 hours. Spark's cast is far more
lenient (it accepts a bare year, for example), so a regex validates the format and the cast
validates the date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OFFSET = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_TIMESTAMP_PATTERN = rf"\A *{_DAY}[ T]{_TIME}(?:{_OFFSET})? *\z"
_WALL_CLOCK_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def parse_wall_clock(text: Column, strict: bool = False) -> Column:
    """Parse a string as a wall-clock time, ignoring any offset.

    Invalid input returns null, or fails the job if `strict` is set.
    """
    local_text = F.substring(F.trim(text), 1, _WALL_CLOCK_LENGTH)
    return _parse_if_valid(text, local_text.try_cast("timestamp_ntz"), strict)


def parse_instant(text: Column, strict: bool = False) -> Column:
    """Parse a string as an instant, defaulting to UTC if it has no offset.

    Invalid input returns null, or fails the job if `strict` is set.
    """
    trimmed = F.trim(text)
    zone_suffix = F.when(F.length(trimmed) == _WALL_CLOCK_LENGTH, "Z").otherwise("")
    return _parse_if_valid(
        text, F.concat(trimmed, zone_suffix).try_cast("timestamp_ltz"), strict
    )


def compose_wall_clock(date_text: Column, time_text: Column) -> Column:
    """Combine `yyyy-MM-dd` and `HH:mm:ss` as wall-clock time; null if either is null or invalid."""
    text = F.concat(date_text, F.lit(" "), time_text)
    return F.when(text.rlike(rf"\A{_DAY} {_TIME}\z"), text.try_cast("timestamp_ntz"))


def _parse_if_valid(text: Column, value: Column, strict: bool) -> Column:
    parsed = F.when(text.rlike(_TIMESTAMP_PATTERN), value)
    if not strict:
        return parsed
    return F.coalesce(
        parsed, F.raise_error(F.format_string("unreadable time text: '%s'", text))
    )
