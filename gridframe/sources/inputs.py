"""Read input tables with their declared schemas."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridframe.schemas import DOUBLE, INPUT_SCHEMAS, validate_schema
from gridframe.session import run_concurrently
from gridframe.sources.files import Folder
from gridframe.sources.formats import FILE_FORMATS, create_reader

# Input tables keyed by name. Jobs with multiple inputs accept this type, regardless of the source.
Inputs = Mapping[str, DataFrame]


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since Spark's aggregates do not skip NaN."""
    return df.selectExpr(
        *(
            (
                f"nanvl(`{field.name}`, NULL) AS `{field.name}`"
                if field.dataType == DOUBLE
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or folder `<folder>/<name>.parquet`, `.csv` or `.json` without cleaning it.

    Spark would fill missing columns with nulls, so Parquet schemas are validated first, and CSV
    headers must list the declared columns in order. In JSON Lines, a missing key is read as null.
    """
    input_folder = Folder(spark, folder)
    expected_schema = INPUT_SCHEMAS[name]
    file_format = next(
        (fmt for fmt in FILE_FORMATS if input_folder.has(f"{name}.{fmt}")), None
    )
    if file_format is None:
        raise FileNotFoundError(f"there is no table {name} in {folder}")
    path = f"{input_folder.path}/{name}.{file_format}"
    if file_format == "parquet":
        parquet_df = spark.read.parquet(path)
        validate_schema(parquet_df.schema, expected_schema, name)
        if parquet_df.schema == expected_schema:
            return parquet_df
    return (
        create_reader(spark, file_format, expected_schema)
        .load(path)
        .select(*expected_schema.names)
    )


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table, replacing NaN with null."""
    return nan_as_null(read_raw(spark, folder, name))


def read_inputs(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read multiple input tables, listing their files concurrently."""
    names = list(names)
    dfs = run_concurrently(
        spark, *(partial(read_input, spark, folder, name) for name in names)
    )
    return dict(zip(names, dfs))
