"""Audit log of batch statistics and total row counts for each run, table and series."""

from collections.abc import Mapping
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.functions.clock import LOCAL_ZONE, from_micros, to_micros, local_date_at
from gridframe.operators.dedupe import union_by_name
from gridframe.schemas import BIGINT, DATE, STRING, TIMESTAMP, struct
from gridframe.sources.table import Step, Table

LOG_SCHEMA = struct(
    as_of=TIMESTAMP,
    table_name=STRING,
    series_id=BIGINT,
    batch_hours=BIGINT,
    first_date=TIMESTAMP,
    last_date=TIMESTAMP,
    total_rows=BIGINT,
    logged_at=STRING,
    utc_day=DATE,
)
SKIPPED_DAYS_SCHEMA = struct(as_of=TIMESTAMP, market_day=DATE, reason=STRING)

_REFRESH = "refresh"
_KEYS = ("table_name", "series_id")


class RunLog:
    """An append-only audit table. Jobs write to it last, so an entry also marks a run as complete.

    A second table, `skipped_days`, records the real-time price days that each run skipped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, f"{folder}/run_log", LOG_SCHEMA, "utc_day")
        self.skipped_days = Table(
            spark, f"{folder}/skipped_price_days", SKIPPED_DAYS_SCHEMA
        )

    def read(self) -> DataFrame:
        """Return all log entries."""
        return self.table.read().drop("utc_day")

    def last_run(self) -> datetime | None:
        """Return the as-of time of the last completed refresh, if any."""
        micros = self.table.version().steps.get(_REFRESH)
        return None if micros is None else from_micros(micros)

    def last_trigger(self) -> str | None:
        """Return the last trigger whose runs all completed, if any."""
        return self.table.version().notes.get("trigger")

    def record_refresh(
        self,
        as_of: datetime,
        batch_df: DataFrame,
        tables: Mapping[str, Table],
        trigger: str | None = None,
    ) -> None:
        """Log a refresh of `tables`, given its batch rows (`table_name`, `series_id`, `date`).

        Each as-of time is logged once, unless a `trigger` caused a rerun.
        """
        row_counts = union_by_name(
            self._sizes(name, table) for name, table in tables.items()
        )
        metadata = {name: table.version().stamp for name, table in tables.items()}
        metadata["before_refresh"] = self.table.version().stamp
        if trigger is not None:
            metadata["trigger"] = trigger
        is_rerun = trigger is not None and as_of == self.last_run()
        step = None if is_rerun else Step(_REFRESH, to_micros(as_of))
        self.table.append(
            _build_log_entries(as_of, batch_df, row_counts), step, **metadata
        )

    def record_skipped_days(self, as_of: datetime, reasons: Mapping[date, str]) -> None:
        """Record which real-time price days a run skipped and why, once per as-of time."""
        if reasons:
            spark = self.table.spark
            rows = [
                F.struct(*map(F.lit, (as_of, *skipped))) for skipped in reasons.items()
            ]
            entries = spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))
            step = Step(_REFRESH, to_micros(as_of))
            self.skipped_days.append(entries.toDF(*SKIPPED_DAYS_SCHEMA.names), step)

    def record_predictions(self, as_of: datetime, predictions: DataFrame) -> None:
        """Log a predictions write, unless its as-of time and hash match the last one logged."""
        hash_expr = "bit_xor(xxhash64(series_id, date, float(predicted_coast)))"
        fingerprint = (
            f"{to_micros(as_of)}:{predictions.selectExpr(hash_expr).first()[0]}"
        )
        if self.table.version().notes.get("predictions") != fingerprint:
            batch_df = predictions.withColumn("table_name", F.lit("predictions"))
            entries = _build_log_entries(
                as_of, batch_df, _to_row_counts(predictions, "predictions")
            )
            self.table.append(entries, predictions=fingerprint)

    def _sizes(self, name: str, table: Table) -> DataFrame:
        """Return partial counts that sum to each series' row count in a table.

        Where possible, counts are computed incrementally from the last refresh's totals and the
        rows added and removed since, to avoid rescanning years of data.
        """
        metadata = self.table.version().notes
        changes = table.changes_since(metadata.get(name))
        log_changes = self.table.changes_since(metadata.get("before_refresh"))
        if changes is None or log_changes is None or log_changes.removed is not None:
            return _to_row_counts(table.read(), name)
        last_entries = log_changes.added.filter(F.col("table_name") == name)
        count_dfs = [
            last_entries.select(*_KEYS, "total_rows"),
            _to_row_counts(changes.added, name),
        ]
        if changes.removed is not None:
            count_dfs.append(_to_row_counts(changes.removed, name, -1))
        return union_by_name(count_dfs)


def _to_row_counts(df: DataFrame, table_name: str, weight: int = 1) -> DataFrame:
    return df.selectExpr(
        f"'{table_name}' AS table_name", "series_id", f"{weight}L AS total_rows"
    )


def _build_log_entries(
    as_of: datetime, batch_df: DataFrame, row_counts: DataFrame
) -> DataFrame:
    run_columns = {
        "as_of": F.lit(as_of),
        "logged_at": F.lit(
            f"{as_of.astimezone(ZoneInfo(LOCAL_ZONE)):%Y-%m-%d %H:%M:%S %Z}"
        ),
        "utc_day": F.lit(local_date_at(as_of, "UTC")),
    }
    return (
        union_by_name([batch_df.select(*_KEYS, "date"), row_counts])
        .groupBy(*_KEYS)
        .agg(
            F.expr("count(date) AS batch_hours"),
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
            F.expr("sum(total_rows) AS total_rows"),
        )
        .filter("total_rows > 0")
        .withColumns(run_columns)
    )
