"""Helpers for timestamps, time zone conversion and day windows.

An *instant* is a `timestamp`; a *wall-clock time* is a `timestamp_ntz`. Time zones are passed as
arguments, so nothing here depends on the session time zone or the current time.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The grid's local time zone, which observes DST.
LOCAL_ZONE = "America/Chicago"
# The feature tables use a fixed UTC-5 offset. Etc/ zone names invert the sign.
FEATURE_ZONE = "Etc/GMT+5"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_WALL_CLOCK_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def require_instant(moment: datetime) -> datetime:
    """Reject a naive datetime, whose meaning would depend on the system time zone."""
    if moment.utcoffset() is None:
        raise ValueError(f"{moment} names no instant: give it a time zone")
    return moment


def to_micros(moment: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the Unix epoch."""
    return (require_instant(moment) - _EPOCH) // timedelta.resolution


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return _EPOCH + micros * timedelta.resolution


def local_date_at(as_of: datetime, zone: str) -> date:
    """Return the local date in `zone` at `as_of`."""
    return require_instant(as_of).astimezone(ZoneInfo(zone)).date()


def days_between(first: date, last: date) -> list[date]:
    """Return all dates from `first` to `last`, inclusive."""
    return [first + n * DAY for n in range((last - first).days + 1)]


def window_bounds(
    as_of: datetime, days_back: int, days_ahead: int, zone: str
) -> tuple[datetime, datetime]:
    """Return the local midnights `days_back` before and `days_ahead` after `as_of`'s local date."""
    start, end = (
        local_date_at(as_of, zone) + days * DAY for days in (-days_back, days_ahead)
    )
    return tuple(datetime.combine(day, time(), ZoneInfo(zone)) for day in (start, end))


def in_time_range(instant: str, start: datetime, end: datetime) -> Column:
    """Build a predicate for `[start, end)`. The bounds are literals, so it can be pushed down."""
    return (F.col(instant) >= start) & (F.col(instant) < end)


def in_day_window(
    instant: str, as_of: datetime, days_back: int, days_ahead: int, zone: str
) -> Column:
    """Build an `in_time_range` predicate for the range given by `window_bounds`."""
    return in_time_range(instant, *window_bounds(as_of, days_back, days_ahead, zone))


def on_utc_days(instant: str, days: Sequence[date]) -> Column:
    """Build a predicate for sorted UTC `days`, as a balanced tree of ranges for filter pushdown."""
    if not days:
        return F.lit(False)
    if days[-1] - days[0] < len(days) * DAY:
        first, last = (
            datetime.combine(day, time(), timezone.utc) for day in (days[0], days[-1])
        )
        return in_time_range(instant, first, last + DAY)
    mid = len(days) // 2
    return on_utc_days(instant, days[:mid]) | on_utc_days(instant, days[mid:])


def time_slot(instant: Column | str, width: timedelta) -> Column:
    """Return an instant's time bucket index since the Unix epoch. `width` must be whole seconds."""
    return F.floor(F.unix_seconds(instant) / width.total_seconds())


def slot_start(slot: Column, width: timedelta) -> Column:
    """Return the start timestamp of a `time_slot` bucket."""
    return F.timestamp_seconds(slot * int(width.total_seconds()))


def floor_hour(instant: Column | str) -> Column:
    """Truncate an instant to the UTC hour."""
    return slot_start(time_slot(instant, HOUR), HOUR)


def shift_timestamp(instant: Column | str, delta: timedelta) -> Column:
    """Shift an instant by a fixed duration, regardless of DST transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + delta // timedelta.resolution)


def whole_periods(start: Column | str, end: Column | str, period: timedelta) -> Column:
    """Count the periods between two instants, floored; negative if `end` precedes `start`."""
    elapsed = F.unix_micros(end) - F.unix_micros(start)
    period_micros = F.lit(period // timedelta.resolution)
    return F.call_function(
        "div", elapsed - F.pmod(elapsed, period_micros), period_micros
    )


def utc_day(instant: Column | str) -> Column:
    """Return an instant's UTC date."""
    return F.date_from_unix_date(time_slot(instant, DAY).cast("int"))


def local_day(instant: Column | str, zone: str) -> Column:
    """Return an instant's local date in `zone`."""
    return utc_day(F.from_utc_timestamp(instant, zone))


def hour_of_day(instant: Column | str, zone: str = FEATURE_ZONE) -> Column:
    """Return an instant's local hour (0-23) in `zone`."""
    return F.pmod(time_slot(F.from_utc_timestamp(instant, zone), HOUR), F.lit(24)).cast(
        "int"
    )


def midnight(day: Column | str, zone: str) -> Column:
    """Return the instant at which `day` starts in `zone`."""
    return F.to_utc_timestamp(slot_start(F.unix_date(day).cast("bigint"), DAY), zone)


def to_wall_clock(instant: Column | str, zone: str) -> Column:
    """Convert an instant to wall-clock time in `zone`, with second precision."""
    seconds = F.unix_seconds(F.from_utc_timestamp(instant, zone))
    return F.expr(_WALL_CLOCK_EPOCH) + seconds.cast("interval second")


def format_instant(instant: Column | str, zone: str) -> Column:
    """Format an instant as `yyyy-MM-dd HH:mm:ss` in `zone`."""
    return to_wall_clock(instant, zone).cast("string")


def as_utc(wall_clock: Column) -> Column:
    """Interpret `wall_clock` as a UTC instant, with second precision."""
    return F.timestamp_seconds((wall_clock - F.expr(_WALL_CLOCK_EPOCH)).cast("bigint"))


def is_skipped(wall_clock: Column, zone: str) -> Column:
    """Check whether a local time falls in `zone`'s spring-forward DST gap."""
    local_ts = as_utc(wall_clock)
    return F.from_utc_timestamp(F.to_utc_timestamp(local_ts, zone), zone) != local_ts


def is_ambiguous(wall_clock: Column, zone: str) -> Column:
    """Check whether a local time occurs twice during `zone`'s fall-back DST transition.

    Spark picks the earlier instant. The time is ambiguous if applying the next day's UTC offset
    gives a later instant with the same local time.
    """
    local_ts = as_utc(wall_clock)
    later = shift_timestamp(
        F.to_utc_timestamp(shift_timestamp(local_ts, DAY), zone), -DAY
    )
    return (later > F.to_utc_timestamp(local_ts, zone)) & (
        F.from_utc_timestamp(later, zone) == local_ts
    )


def localize(wall_clock: Column, zone: str) -> Column:
    """Convert a wall-clock time in `zone` to an instant.

    Ambiguous times return null. Nonexistent times shift forward to the end of the DST gap, which
    is assumed to start on a whole local hour.
    """
    local_ts = as_utc(wall_clock)
    resolved_ts = F.when(is_skipped(wall_clock, zone), floor_hour(local_ts)).when(
        ~is_ambiguous(wall_clock, zone), local_ts
    )
    return F.to_utc_timestamp(resolved_ts, zone)
