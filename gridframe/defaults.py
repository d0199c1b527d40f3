"""Default timestamps and date ranges for the query entry points.

The values match the sample archive. The underlying jobs have no default timestamp.
"""

from datetime import datetime, timezone

AS_OF = datetime(2025, 11, 3, 20, 30, tzinfo=timezone.utc)
NIGHT_BEFORE = datetime(2025, 11, 3, 5, 30, tzinfo=timezone.utc)
DAY_AFTER = datetime(2025, 11, 4, 20, 30, tzinfo=timezone.utc)
DAILY_SCHEDULE = tuple(
    datetime(2025, 11, day, 20, 30, tzinfo=timezone.utc) for day in range(2, 6)
)

BARS_START = datetime(2025, 6, 12)
BARS_END = datetime(2025, 6, 20)

DELIVERIES = 3

LOAD_HOLDOUT_START = datetime(2025, 10, 31, tzinfo=timezone.utc)
WIND_HOLDOUT_START = datetime(2025, 11, 4, tzinfo=timezone.utc)
