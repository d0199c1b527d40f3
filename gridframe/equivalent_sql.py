"""DuckDB reference implementations that the tests use to verify query results.

Each package stores its statements in `sql/<name>.sql`. They use whole-series windows and all-pairs
joins, which are easy to verify but would not scale. A statement declares its dependencies in a
line such as `-- uses: load_feed, price_feed`. Placeholders such as `$weather` expand to the shared
fragments below. Instants are represented as timezone-naive UTC timestamps.
"""

import re
from functools import cache
from pathlib import Path
from string import Template

from gridframe.schemas import WEATHER_MEASURES

_CALENDAR = """
    year({clock})::INT AS year, month({clock})::INT AS month, day({clock})::INT AS day,
    (isodow({clock}) - 1)::INT AS dayofweek, hour({clock})::INT AS hour,
    (isodow({clock}) >= 6)::INT AS is_weekend,
    round(sin(2 * pi() * hour({clock}) / 24), 12) AS hour_sin"""

_FRAGMENTS = {
    "weather": ", ".join(WEATHER_MEASURES),
    "calendar": _CALENDAR.format(clock="date - INTERVAL 5 HOUR"),
    "calendar_of_clock": _CALENDAR.format(clock="clock"),
    # DuckDB can constant-fold `isnan` to false based on Parquet statistics, which exclude NaN.
    "is_nan": "::VARCHAR LIKE '%nan'",
}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _load_sql_templates()


def build_statement(name: str) -> str:
    """Build the named SQL statement, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql_templates()[dep]})"
        for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_templates()[name])
        for dep in line.split(", ")
    ]
    all_deps = [
        resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))


@cache
def _load_sql_templates() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {
        path.stem: Template(path.read_text()).safe_substitute(_FRAGMENTS)
        for path in paths
    }
