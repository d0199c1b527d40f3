"""Weather responses stored one per file. Metadata comes from file names, not file timestamps."""

from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.sources.files import list_input_files

_FILE_NAME_PATTERN = (
    r"/(-?\d+)_(\d{4}-\d\d-\d\dT\d\d)(\d\d)(\d\d(?:\.\d+)?Z)_(-?\d+)_([^/]*)\.json$"
)


def response_file_name(
    response_id: int, series_id: int, kind: str, fetched_at: datetime
) -> str:
    """Build a response's file name, such as `7_2025-11-03T113000.000000Z_512_next7days.json`."""
    fetched_at_utc = fetched_at.astimezone(timezone.utc).replace(tzinfo=None)
    timestamp_str = fetched_at_utc.isoformat(timespec="microseconds").replace(":", "")
    return f"{series_id}_{timestamp_str}Z_{response_id}_{quote(kind, safe='')}.json"


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the JSON files under `folder` as `weather_responses` rows.

    File names that do not match the `response_file_name` format raise an error. Empty files produce
    a row with a null body.
    """
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.json"}
    files = spark.read.format("binaryFile").options(**options).load(str(folder))
    contents = files.selectExpr(
        "_metadata.file_path AS path", "string(content) AS body"
    )
    responses = contents.select(*_parse_file_name_columns(), "body")
    # Spark's file scan skips empty files, but an empty response must still supersede older ones.
    empty_files = (
        list_input_files(files)
        .select(_parse_file_name_columns())
        .join(responses, "response_id", "left_anti")
    )
    return responses.unionByName(empty_files, allowMissingColumns=True)


def _parse_file_name_columns() -> list[Column]:
    path = F.col("path")
    name_error = F.raise_error(
        F.concat(F.lit("not named like a weather response: "), path)
    )
    series_id, date_hour, minute, second, response_id, kind = (
        F.when(
            path.rlike(_FILE_NAME_PATTERN),
            F.regexp_extract(path, _FILE_NAME_PATTERN, group),
        ).otherwise(name_error)
        for group in range(1, 7)
    )
    return [
        response_id.cast("bigint").alias("response_id"),
        series_id.cast("bigint").alias("series_id"),
        # Decode twice: the name is URL-encoded on disk, and again in the URI that Spark reports.
        F.url_decode(F.url_decode(kind)).alias("request_kind"),
        F.concat_ws(":", date_hour, minute, second)
        .cast("timestamp")
        .alias("fetched_at"),
    ]
