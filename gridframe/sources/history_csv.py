"""Strict line-by-line CSV import and lossless CSV export for hourly tables."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridframe.functions.calendar import CALENDAR_TYPES, with_calendar
from gridframe.functions.clock import FEATURE_ZONE, floor_hour, format_instant
from gridframe.functions.time_text import parse_instant
from gridframe.operators.blocks import repartition_by_block
from gridframe.operators.evaluation import with_computed
from gridframe.schemas import (
    BIGINT,
    DOUBLE,
    HISTORY_VALUES,
    LOAD_MEASURES,
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
    STRING,
    TIMESTAMP,
    SchemaError,
    struct,
    value_types,
)
from gridframe.session import run_concurrently, materialize
from gridframe.sources.days import daily_table, with_utc_day
from gridframe.sources.files import Folder
from gridframe.sources.formats import create_reader
from gridframe.sources.inputs import nan_as_null
from gridframe.sources.table import Table, empty_dataframe, save

_FEATURE_ZONE_OFFSET = "-05:00"
# Extracts the file path from Spark's header mismatch error.
_FAILED_FILE_PATTERN = re.compile(r"CSV file: (\S+)")

# Possessive quantifiers keep matching linear and non-recursive, regardless of line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_NUMBER_PATTERN = r" *+(?:NaN|[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+)?+ *+"


def csv_schema(value_cols: Sequence[str] = HISTORY_VALUES) -> StructType:
    """Return the CSV schema in file order: load measures, `date`, then the other value columns."""
    other_cols = [name for name in value_cols if name not in LOAD_MEASURES]
    return struct(
        **value_types(LOAD_MEASURES), date=TIMESTAMP, **value_types(other_cols)
    )


def parse_lines(
    lines_df: DataFrame, value_cols: Sequence[str] = HISTORY_VALUES
) -> DataFrame:
    """Add a `status` to each line, plus the hour (`date`) and typed values for `ok` lines.

    The status is the first match among `blank`, `header`, `bad_fields`, `bad_date`, `bad_number`
    and `ok`. Spark's CSV reader accepts misplaced quotes and does not report why it rejected a
    line, so lines are validated with regular expressions built from the declared schema.
    """
    schema = csv_schema(value_cols)
    text = F.col("line_text")
    line_pattern = ",".join(_FIELD_PATTERN for _ in schema)
    typed_line_pattern = ",".join(
        (
            f'(?>"{_NUMBER_PATTERN}"|{_NUMBER_PATTERN})'
            if field.dataType == DOUBLE
            else _FIELD_PATTERN
        )
        for field in schema
    )
    quoted = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    unquoted = F.transform(
        quoted, lambda field: F.regexp_replace(field, r'\A"|"\z|"(")', "$1")
    )
    fields = F.when(text.contains('"'), unquoted).otherwise(F.split(text, ","))
    date = floor_hour(parse_instant(F.get("_fields", schema.names.index("date"))))
    status = (
        F.when(F.isnotnull("_date") & text.rlike(rf"\A{typed_line_pattern}\z"), "ok")
        .when(F.trim(text) == "", "blank")
        .when(text.startswith(f"{schema.names[0]},"), "header")
        .when(~text.rlike(rf"\A{line_pattern}\z"), "bad_fields")
        .when(F.isnull("_date"), "bad_date")
        .otherwise("bad_number")
    )

    def build_value_expr(name: str) -> str:
        field_expr = f"get(_fields, {schema.names.index(name)})"
        is_measure = schema[name].dataType == DOUBLE
        number_expr = f"nanvl(try_cast({field_expr} AS double), NULL)"
        value_expr = number_expr if is_measure else f"nullif({field_expr}, '')"
        return f"if(status = 'ok', {value_expr}, NULL) AS {name}"

    return (
        lines_df.transform(with_computed, "_fields", fields)
        .transform(with_computed, "_date", date)
        .transform(with_computed, "status", status)
        .selectExpr(
            *lines_df.columns,
            "status",
            "if(status = 'ok', _date, NULL) AS date",
            *map(build_value_expr, value_cols),
        )
    )


def filter_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed data lines with their raw text and rejection reason."""
    return parsed_df.filter("status NOT IN ('ok', 'blank', 'header')").selectExpr(
        "line_id", "series_id", "line_text", "status AS reason"
    )


def import_lines(
    lines_df: DataFrame,
    table_path: str,
    quarantine_path: str,
    value_cols: Sequence[str] = HISTORY_VALUES,
) -> DataFrame:
    """Write valid lines to a typed table, quarantine invalid ones, and return all parsed lines."""
    parsed_df = parse_lines(lines_df, value_cols)
    parsed_df = materialize(
        parsed_df.withColumn("line_text", F.expr("if(status = 'ok', '', line_text)"))
    )
    valid_df = with_utc_day(
        parsed_df.filter("status = 'ok'").drop("status", "line_text")
    )
    invalid_df = filter_invalid_lines(parsed_df)
    run_concurrently(
        lines_df.sparkSession,
        lambda: daily_table(valid_df, table_path).overwrite(valid_df),
        lambda: save(invalid_df, quarantine_path),
    )
    return parsed_df.drop("line_text")


def to_csv_records(
    hourly_df: DataFrame, value_cols: Sequence[str] = HISTORY_VALUES
) -> DataFrame:
    """Return `series_id` and the 25 CSV fields, with `date` formatted as a UTC-5 string."""
    date_text = F.concat(
        format_instant("date", FEATURE_ZONE), F.lit(_FEATURE_ZONE_OFFSET)
    )
    return (
        with_calendar(hourly_df)
        .withColumns({"date": date_text, "location": F.expr("nullif(location, '')")})
        .selectExpr("series_id", *csv_schema(value_cols).names, *CALENDAR_TYPES)
    )


def export_csv(
    hourly_df: DataFrame, path: str, value_cols: Sequence[str] = HISTORY_VALUES
) -> Table:
    """Write hourly rows and calendar columns as CSV with a header, overwriting any earlier export.

    `date` is formatted in UTC-5, e.g. `2025-03-09 05:00:00-05:00`, and each file is sorted by
    series and time. Nulls and empty strings are both written as empty fields. Call `data_folders`
    on the returned table to locate the files.
    """
    records_df = to_csv_records(
        repartition_by_block(hourly_df, SERIES_KEYS), value_cols
    )
    table = Table.like(records_df, path, order=SERIES_HOUR_KEYS, file_format="csv")
    table.overwrite(records_df)
    return table


def read_export(table: Table) -> DataFrame:
    """Read an export, parsing `date` as a timestamp and keeping the raw string in `date_text`."""
    date_text = F.col("date")
    return table.read().withColumns(
        {"date": parse_instant(date_text), "date_text": date_text}
    )


def read_series_files(
    spark: SparkSession, folder: str, value_cols: Sequence[str] = HISTORY_VALUES
) -> DataFrame:
    """Read all per-series CSV files in one scan, shaped like `stored_history` or `stored_forecast`.

    Each series has one file under `<folder>/series_id=<id>/`, with a header and the 25 export
    columns, excluding `series_id`. An unparseable date becomes null and is preserved in
    `date_text`. Any other malformed value or a missing header column fails the job. A missing
    folder yields an empty DataFrame.
    """
    field_types = {field.name: field.dataType for field in csv_schema(value_cols)}
    column_types = {**field_types, "date": STRING, **CALENDAR_TYPES}
    schema = struct(**column_types, series_id=BIGINT)
    if Folder(spark, folder).names():
        raw_df = create_reader(spark, "csv", schema).load(str(folder))
    else:
        raw_df = empty_dataframe(spark, schema)
    # Multi-line CSV files are not splittable, so these IDs follow line order even on task retries.
    records_df = nan_as_null(
        raw_df.withColumn("location", F.expr("nullif(location, '')"))
    ).select(
        F.monotonically_increasing_id().alias("row_id"),
        "series_id",
        parse_instant(F.col("date")).alias("date"),
        *value_cols,
        F.col("date").alias("date_text"),
    )
    try:
        return materialize(records_df)
    except Py4JJavaError as error:
        if path_match := _FAILED_FILE_PATTERN.search(str(error)):
            _validate_header(spark, unquote(path_match[1]), list(column_types))
        raise


def _validate_header(
    spark: SparkSession, path: str, expected_cols: Sequence[str]
) -> None:
    """Raise a `SchemaError` listing any missing header columns, which Spark's error omits."""
    header = spark.read.csv(path, header=True).columns
    if missing_cols := [name for name in expected_cols if name not in header]:
        raise SchemaError(
            f"{path}: the header lacks {', '.join(missing_cols)}"
        ) from None
