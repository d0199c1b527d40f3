"""Landing zone for raw feed files, with one folder per feed and day."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gridframe.functions.clock import utc_day
from gridframe.operators.dedupe import union_with_label
from gridframe.schemas import (
    EVENT_TIME_COLUMNS,
    FLAT_FEEDS,
    INPUT_SCHEMAS,
    RAW_FEEDS,
    REAL_TIME,
    STRING,
)
from gridframe.session import run_concurrently
from gridframe.sources.days import repartition_by_day
from gridframe.sources.inputs import Inputs, nan_as_null
from gridframe.sources.table import Step, Table, append_by_label

TEXT_FORMATS = {**dict.fromkeys(FLAT_FEEDS, "csv"), "weather_responses": "json"}
PARQUET_FORMATS = dict.fromkeys(RAW_FEEDS, "parquet")

# Partition value for rows with a null event time.
UNKNOWN_DAY = "unknown"
REAL_TIME_PRICES = "real_time_prices"

# Plain text is over ten times the size of Parquet. The fastest gzip level removes most of the excess.
_COMPRESSION_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Compressed and multi-line files are not splittable, so large partitions are written as many files.
_ROWS_PER_TEXT_FILE = {**dict.fromkeys(FLAT_FEEDS, 200_000), "weather_responses": 500}

# Expression summed for each feed's manifest checksum, to verify values as well as row counts.
_CHECKED_VALUES = {
    "load_forecasts": "coast",
    "hub_prices": "spp",
    "wind_solar_readings": "actual_wind_mw",
    "wind_solar_forecasts": "wind_forecast_mw",
    "weather_responses": "double(octet_length(body))",
}


class LandingZone:
    """Raw feeds under `folder`, partitioned by UTC day. `formats` sets each feed's file format."""

    partition = "utc_day"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        formats: Mapping[str, str] = PARQUET_FORMATS,
    ):
        self.spark = spark
        self.folder = folder
        self.formats = formats

    def table(self, name: str) -> Table:
        """Return the landing table for a feed."""
        feed = self._feed_in(name)
        schema = StructType([*INPUT_SCHEMAS[feed], StructField(self.partition, STRING)])
        layout = {"partition": self.partition, "file_format": self.formats[feed]}
        if self.formats[feed] != "parquet":
            layout["file_options"] = {
                **_COMPRESSION_OPTIONS,
                "maxRecordsPerFile": _ROWS_PER_TEXT_FILE[feed],
            }
        return Table(self.spark, f"{self.folder}/{name}", schema, **layout)

    def land(self, feeds: Inputs) -> None:
        """Write each feed, overwriting only the day partitions present in its data."""
        writes = (
            partial(self._replace, table, df) for table, df in self._by_day(feeds)
        )
        run_concurrently(self.spark, *writes)

    def add(self, feeds: Inputs, step: Step) -> None:
        """Append new rows to their day partitions. Idempotent per `step`."""
        writes = (partial(table.append, df, step) for table, df in self._by_day(feeds))
        run_concurrently(self.spark, *writes)

    def days(self, name: str, until: date = date.max) -> list[date]:
        """List a feed's landed days in order, up to and including `until`."""
        partitions = (
            day for day in self.table(name).partitions() if day <= until.isoformat()
        )
        return [date.fromisoformat(day) for day in partitions]

    def read(self, name: str, days: Iterable[date] | None = None) -> DataFrame:
        """Read a feed, optionally pruned to the partitions for `days`, replacing NaN with null."""
        partitions = None if days is None else [day.isoformat() for day in days]
        return nan_as_null(self.table(name).read(partitions))

    def manifest(self, feeds: Iterable[str] = RAW_FEEDS) -> DataFrame:
        """Return the row count, distinct ID and series counts, and checksum per feed and day."""
        manifests = {
            name: _build_manifest(self.read(name), self._feed_in(name), self.partition)
            for name in feeds
        }
        return union_with_label(manifests, "feed").selectExpr("feed", "* EXCEPT (feed)")

    def _replace(self, table: Table, df: DataFrame) -> None:
        if "row_id" in df.columns:
            table.replace(repartition_by_day(df, self.partition), gather=False)
        else:
            # Weather responses are few but large, so partition by size rather than row count.
            table.replace(df)

    def _by_day(self, feeds: Inputs) -> list[tuple[Table, DataFrame]]:
        return [
            (
                self.table(name),
                df.withColumn(self.partition, _day_partition_value(self._day(name))),
            )
            for name, df in feeds.items()
        ]

    def _day(self, name: str) -> Column:
        return utc_day(EVENT_TIME_COLUMNS[name])

    def _feed_in(self, name: str) -> str:
        return name


class RunLanding(LandingZone):
    """A landing zone for pipeline runs, which query prices by market and market day.

    Prices are partitioned by `market_day`. Real-time prices are stored in a separate table,
    `REAL_TIME_PRICES`, so that a run can skip a corrupt real-time partition.
    """

    partition = "day_folder"

    def add_stacked(self, df: DataFrame, step: Step) -> Inputs:
        """Like `add`, but for one DataFrame of all raw feeds labeled by `feed`, scanned only once.

        The landing zone must use Parquet. Returns each feed's rows, read back from the new files.
        """
        feed = F.col("feed")
        is_real_time = (feed == "hub_prices") & (F.col("market") == REAL_TIME)
        day = F.coalesce(*(F.when(feed == name, self._day(name)) for name in RAW_FEEDS))
        partition_exprs = {
            "feed": F.when(is_real_time, REAL_TIME_PRICES).otherwise(feed),
            self.partition: _day_partition_value(day),
        }
        tables = {name: self.table(name) for name in (*RAW_FEEDS, REAL_TIME_PRICES)}
        added_dfs = append_by_label(
            tables, df.withColumns(partition_exprs), "feed", step
        )
        added_dfs["hub_prices"] = added_dfs["hub_prices"].unionByName(
            added_dfs.pop(REAL_TIME_PRICES)
        )
        return added_dfs

    def _by_day(self, feeds: Inputs) -> list[tuple[Table, DataFrame]]:
        if "hub_prices" in feeds:
            prices_df = feeds["hub_prices"]
            is_real_time = F.col("market").eqNullSafe(REAL_TIME)
            market_filters = {
                REAL_TIME_PRICES: is_real_time,
                "hub_prices": ~is_real_time,
            }
            feeds = {
                **feeds,
                **{
                    name: prices_df.filter(predicate)
                    for name, predicate in market_filters.items()
                },
            }
        return super()._by_day(feeds)

    def _day(self, name: str) -> Column:
        return (
            F.col("market_day")
            if self._feed_in(name) == "hub_prices"
            else super()._day(name)
        )

    def _feed_in(self, name: str) -> str:
        return "hub_prices" if name == REAL_TIME_PRICES else name


def _build_manifest(df: DataFrame, feed: str, day_col: str) -> DataFrame:
    """Build a feed's manifest in a single scan.

    IDs are dense within a day, so they are counted using 64-bit bitmaps. This is exact and, unlike
    a distinct count, aggregates on the map side instead of shuffling every row.
    """
    id_col = INPUT_SCHEMAS[feed].names[0]
    grouping_sets = [[day_col, "word"], [day_col, "series_id"]]
    series_filter = "FILTER (WHERE word IS NULL)"
    return (
        df.withColumn("word", F.shiftright(id_col, 6))
        .groupingSets(grouping_sets, day_col, "word", "series_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"bit_or(shiftleft(1L, int({id_col} & 63))) AS ids"),
            F.expr(f"sum({_CHECKED_VALUES[feed]}) AS check_sum"),
        )
        .groupBy(day_col)
        .agg(
            F.expr(f"sum(n_rows) {series_filter} AS n_rows"),
            F.expr("sum(bit_count(ids)) FILTER (WHERE word IS NOT NULL) AS n_ids"),
            F.expr("count(series_id) AS n_series"),
            F.expr(f"coalesce(sum(check_sum) {series_filter}, 0D) AS check_sum"),
        )
    )


def _day_partition_value(day: Column) -> Column:
    return F.coalesce(day.cast("string"), F.lit(UNKNOWN_DAY))
