"""Generate a dirty copy of the sample tables. All data quality issues are synthetic."""

import random
import re
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gridframe.schemas import INPUT_SCHEMAS

EDGE_CASE_LOCATIONS = [
    "",
    " ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "Cañada 漢",
    "\\",
]
EDGE_CASE_TIMES = [
    "2025-06-13 10:00:00+18:00",
    "2025-06-13 10:00:00+18:01",
    "2025-06-13T23:59:59-00:30",
    "2025-06-13 24:00:00",
    "2025-06-13 10:00:60",
    "2025-06-13 10:00:00.5",
    "2025-06-13 10:00:00\n",
    "\t2025-06-13 10:00:00",
    "2025-6-13 10:00:00",
    "2025-06-13",
    "2025-06-20 00:00:00Z",
    "2025-06-12 00:00:00",
    "1969-12-31 23:30:00",
]
EDGE_CASE_FIELDS = [
    '"1.5"',
    " 2e3 ",
    ".5",
    "5.",
    "+",
    "nan",
    "Infinity",
    "1d",
    "0x1",
    'a"b',
    '"x',
    '""',
]
EDGE_CASE_JSON_VALUES = [
    '"12.5"',
    '"n/a"',
    '"NaN"',
    "true",
    "[1]",
    '{"value":1}',
    "7",
    "-1e2",
]

_NON_NULLABLE_COLUMNS = {
    "row_id",
    "response_id",
    "line_id",
    "series_id",
    "ticker",
    "line_text",
}
_NON_NULLABLE_COLUMNS |= {"request_kind", "fetched_at"}
_TABLES_WITH_UNIQUE_IDS = {"stored_history", "stored_forecast", "history_csv_lines"}


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    """Copy the input tables, injecting nulls, edge cases, revisions, outlier dates and key skew."""
    for name in INPUT_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name not in ("grid_series", "model_tensors"):
            rows = _corrupt_table(name, table, random.Random(name))
            table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(table, target_dir / f"{name}.parquet")


def _corrupt_table(name: str, table: pa.Table, rng: random.Random) -> list[dict]:
    id_col = table.column_names[0]
    rows = list({row[id_col]: row for row in table.to_pylist()}.values())
    revisions = rng.sample(rows, len(rows) // 25)
    if name in _TABLES_WITH_UNIQUE_IDS:
        revisions += [rows[len(rows) // 2]] * (len(rows) // 2)
    rows += [
        {**row, id_col: rng.choice([-1, 1]) * (2**62 + n)}
        for n, row in enumerate(revisions)
    ]
    for row in rows:
        for field in table.schema:
            row[field.name] = _corrupt_value(
                field, row[field.name], abs(row[id_col]) >= 2**62, rng
            )
    if name.startswith("stored"):
        for n, row in enumerate(row for row in rows[:60] if row["date"]):
            row["date"] -= timedelta(days=n % 4 * 400 if n else 21_000)
    if name not in _TABLES_WITH_UNIQUE_IDS:
        rows += rng.sample(rows, len(rows) // 25) + [rows[len(rows) // 2]] * (
            len(rows) // 2
        )
    rng.shuffle(rows)
    return rows


def _corrupt_value(field: pa.Field, value, is_revision: bool, rng: random.Random):
    random_value = rng.random()
    if value is None:
        return None
    if pa.types.is_floating(field.type):
        if random_value < 0.001:
            return rng.choice([None, float("nan")])
        return round(value + random_value, 1) if is_revision else value
    if random_value < 0.01 and field.name not in _NON_NULLABLE_COLUMNS:
        return None
    if field.name == "body":
        return _corrupt_json(value, rng) if random_value > 0.7 else value
    if random_value < 0.97:
        return value
    if pa.types.is_timestamp(field.type):
        return value + timedelta(
            microseconds=rng.choice([-1, 1, 1_800_000_000, 2_345_678_901])
        )
    if field.name == "line_text":
        fields = value.split(",")
        fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
        return ",".join(fields)
    edge_cases = {
        "location": EDGE_CASE_LOCATIONS,
        "bar_time": EDGE_CASE_TIMES,
        "request_kind": ["Yesterday"],
    }
    return rng.choice(edge_cases.get(field.name, [value]))


def _corrupt_json(body: str, rng: random.Random) -> str:
    def corrupt_dew_point(match: re.Match) -> str:
        return (
            f'"dew":{rng.choice(EDGE_CASE_JSON_VALUES)}'
            if rng.random() < 0.2
            else match[0]
        )

    return rng.choice(
        [
            re.sub(r'"dew":[\d.]+', corrupt_dew_point, body),
            re.sub(r'"dew":[\d.]+', corrupt_dew_point, body).replace(
                '"temp"', '"Temp"', 3
            ),
            body.replace('"hours":[', '"hours":[null,5,', 1),
            body.replace('"days":[', '"days":[7,{"hours":"none"},', 1),
            body.replace("05:00:00", "5:00:00").replace("06:00:00", "07:00:00"),
            body + " trailing text",
            f"[{body}]",
        ]
    )
