"""Helpers for building small tables and comparing results."""

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridframe.functions.clock import HOUR
from gridframe.schemas import INPUT_SCHEMAS
from gridframe.sources.inputs import nan_as_null
from gridframe.sources.table import Table, Version


def get_sample_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as `sf0.001`."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def hour(offset: float) -> datetime:
    """Return the timestamp `offset` hours after 2025-11-03 00:00 UTC."""
    return parse_utc("2025-11-03") + offset * HOUR


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_input_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow input table, defaulting to sequential IDs and a `series_id` of 1."""
    schema = INPUT_SCHEMAS[name]
    records = [
        {schema.names[0]: n, "series_id": 1, **row} for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_input_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from `create_input_table`, mapping NaN to null as the reader does."""
    return nan_as_null(
        spark.createDataFrame(create_input_table(name, rows), INPUT_SCHEMAS[name])
    )


def write_input_table(data_dir: Path, name: str, rows: Iterable[dict]) -> None:
    """Write the result of `create_input_table` to `<data_dir>/<name>.parquet`."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_input_table(name, rows), data_dir / f"{name}.parquet")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_nulls_last(zip(*(column.to_pylist() for column in table.columns)))


def sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in ascending order with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


class SimulatedJobFailure(Exception):
    """Raised by a test to simulate a job failure."""


@contextmanager
def stopping_at(table_name: str, after: bool = False) -> Iterator[None]:
    """Fail any job just before it commits to `table_name`, or just after if `after` is set."""
    original_commit = Table.commit

    def commit_or_fail(table: Table, version: Version) -> None:
        should_fail = Path(table.path).name == table_name
        if after or not should_fail:
            original_commit(table, version)
        if should_fail:
            raise SimulatedJobFailure

    with patch.object(Table, "commit", commit_or_fail):
        yield


def run_duckdb_query(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement over the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables match, ignoring row order and comparing floats within `tolerance`."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    for name in actual.column_names:
        left, right = actual[name].combine_chunks(), expected[name].combine_chunks()
        while pa.types.is_list(left.type):
            assert (
                left.value_lengths() == right.value_lengths()
            ), f"the lengths of {name} differ"
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, f"{name} is {left.type}, not {right.type}"
        assert pc.is_null(left) == pc.is_null(right), f"the nulls of {name} differ"
        if pa.types.is_floating(left.type):
            values = (array.to_numpy(zero_copy_only=False) for array in (left, right))
            np.testing.assert_allclose(
                *values, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert left == right, f"{name} differs: {left.diff(right)[:200]!r}"


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC and sort by the non-list columns, with float columns last."""
    fields = [
        pa.field(name, pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype)
        for name, dtype in zip(table.schema.names, table.schema.types)
    ]
    sortable_fields = [field for field in fields if not pa.types.is_list(field.type)]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_keys]
    )
