"""Supported file formats and the read and write options needed for lossless round trips."""

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_CSV_OPTIONS = {
    "timeZone": "UTC",
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS, "lineSep": "\n"},
    "json": {"timeZone": "UTC", **_TIMESTAMP_OPTIONS},
}
_READ_OPTIONS = {
    "parquet": {},
    # An empty field is null regardless of `nullValue`. Setting it keeps a quoted "" non-null.
    "csv": {**_CSV_OPTIONS, "enforceSchema": False, "nullValue": "\0null\0"},
    "json": {"timeZone": "UTC"},
}

FILE_FORMATS = tuple(_READ_OPTIONS)


def create_reader(
    spark: SparkSession, file_format: str, schema: StructType
) -> DataFrameReader:
    """Create a reader that fails on malformed values or a wrong CSV header. Times default to UTC."""
    options = _READ_OPTIONS[file_format]
    if file_format == "csv" and StringType() not in (
        field.dataType for field in schema
    ):
        # Only string columns can contain newlines. Without any, files can be split across tasks.
        options = {**options, "multiLine": False, "columnPruning": False}
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(mode="FAILFAST", **options)
    )


def create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Create a writer whose output round-trips losslessly through `create_reader`."""
    return df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])


def to_csv_line(*columns: str) -> Column:
    """Serialize columns as a newline-terminated CSV line, matching `create_writer` output."""
    options = _WRITE_OPTIONS["csv"]
    return F.concat(F.to_csv(F.struct(*columns), options), F.lit(options["lineSep"]))
