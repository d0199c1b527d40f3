"""Parse weather responses, which are JSON documents of the form `{"days": [{"hours": [...]}]}`."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructType

from gridframe.functions.clock import LOCAL_ZONE, localize
from gridframe.functions.time_text import compose_wall_clock
from gridframe.operators.dedupe import deduplicate
from gridframe.operators.evaluation import with_computed
from gridframe.schemas import STRING, WEATHER_MEASURES, struct, value_types

# Request kinds: one day of observations, or a forecast for today and the next seven days.
OBSERVED_KIND = "yesterday"
FORECAST_KIND = "next7days"

HOUR_SCHEMA = struct(datetime=STRING, **value_types(WEATHER_MEASURES))
BODY_SCHEMA = struct(
    days=ArrayType(struct(datetime=STRING, hours=ArrayType(HOUR_SCHEMA)))
)
RESPONSE_COLUMNS = ("response_id", "series_id", "request_kind", "fetched_at")

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by `response_id`."""
    return deduplicate(responses, ["response_id"], ["response_id"])


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse `body` into a `document` column, which is null unless the body is a valid JSON object.

    Spark's parser ignores content after the first JSON value, so the body is wrapped in an envelope
    whose last field must be parsed. Trailing members could still be read as envelope fields, so the
    body must also parse as a single array element. On a schema mismatch, the body is syntax-checked
    and parsed one level at a time, so a mistyped value becomes null without affecting its siblings.
    """
    body = F.col("body")
    envelope = F.concat(F.lit('{"body":'), body, F.lit(',"closed":true}'))
    validation_fields = {"closed": BooleanType(), "mismatch": STRING}
    typed_envelope = _from_json(envelope, struct(body=BODY_SCHEMA, **validation_fields))
    syntax_check = _from_json(envelope, struct(**validation_fields))
    is_object = (
        body.rlike(r"\A\s*\{")
        & syntax_check["closed"]
        & syntax_check["mismatch"].isNull()
    )
    matches_schema = F.expr("_typed.closed AND _typed.mismatch IS NULL")
    is_single_value = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    document = F.when(
        is_single_value,
        F.when(matches_schema, F.col("_typed.body")).when(
            is_object, _parse_json_by_level(body)
        ),
    )
    return (
        responses.transform(with_computed, "_typed", typed_envelope)
        .transform(with_computed, "document", document)
        .drop("_typed")
    )


def explode_hours(
    parsed_df: DataFrame,
    keep_cols: tuple[str, ...],
    outer: bool = False,
    last_day: date | None = None,
) -> DataFrame:
    """Explode `days[].hours[]` into rows with `day_pos`, `hour_pos`, `wall_clock` and measures.

    If `outer` is true, a response with no days or a day with no hours still produces one row, with
    null positions from that level down. If `last_day` is set, only days on or before it are kept.
    """
    explode_fn = "posexplode_outer" if outer else "posexplode"
    wall_clock = compose_wall_clock(F.col("_day_text"), F.col("_hour.datetime"))
    day_filter = (
        F.lit(True) if last_day is None else F.col("_day_text") <= last_day.isoformat()
    )
    return (
        parsed_df.selectExpr(
            *keep_cols, f"{explode_fn}(document.days) AS (day_pos, _day)"
        )
        .selectExpr(
            *keep_cols, "day_pos", "_day.datetime AS _day_text", "_day.hours AS _hours"
        )
        .filter(day_filter)
        .selectExpr(
            *keep_cols,
            "day_pos",
            "_day_text",
            f"{explode_fn}(_hours) AS (hour_pos, _hour)",
        )
        .transform(with_computed, "wall_clock", wall_clock)
        .selectExpr(
            *keep_cols,
            "day_pos",
            "hour_pos",
            "wall_clock",
            *(f"_hour.{name}" for name in WEATHER_MEASURES),
        )
    )


def flatten(
    parsed_df: DataFrame, zone: str = LOCAL_ZONE, last_day: date | None = None
) -> DataFrame:
    """Flatten parsed responses into hourly rows, with `wall_clock` in `zone` and `date` in UTC.

    Rows with a missing, invalid or ambiguous local time are kept with a null `date`.
    """
    hourly_df = explode_hours(parsed_df, RESPONSE_COLUMNS, last_day=last_day)
    return with_utc_timestamp(hourly_df, zone).selectExpr(
        "response_id",
        "day_pos",
        "hour_pos",
        "series_id",
        "request_kind",
        "fetched_at",
        "wall_clock",
        "date",
        *WEATHER_MEASURES,
    )


def with_utc_timestamp(df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add a `date` column by converting `wall_clock` from local time in `zone` to UTC."""
    return with_computed(df, "date", localize(F.col("wall_clock"), zone))


def flatten_weather(responses: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Deduplicate, parse and flatten raw responses into hourly rows."""
    return flatten(parse_responses(deduplicate_responses(responses)), zone)


def _from_json(json_col: Column, schema: StructType) -> Column:
    return F.from_json(json_col, schema, _STRICT_JSON)


def _parse_json_by_level(body: Column) -> Column:
    def parse_day(day_json: Column) -> Column:
        return _from_json(day_json, struct(datetime=STRING, hours=ArrayType(STRING)))

    def parse_hours(day: Column) -> Column:
        hours = F.transform(
            day["hours"], lambda hour_json: _from_json(hour_json, HOUR_SCHEMA)
        )
        return F.struct(day["datetime"].alias("datetime"), hours.alias("hours"))

    raw_days = _from_json(body, struct(days=ArrayType(STRING)))["days"]
    return F.struct(
        F.transform(F.transform(raw_days, parse_day), parse_hours).alias("days")
    )
