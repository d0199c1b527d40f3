"""Base class for streaming jobs: file sources, state tables and idempotent batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, StructType

from gridframe.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INPUT_SCHEMAS,
    STRING,
    TIMESTAMP,
    struct,
)
from gridframe.sources.inputs import Inputs, nan_as_null
from gridframe.sources.table import Step, Table

# Spark fills a column missing from a file with its default value. These sentinels never occur in a
# feed, so they distinguish missing columns from nulls without inspecting each Parquet footer.
_MISSING_COLUMN_SENTINELS = {
    BIGINT: "-9223372036854775801L",
    DOUBLE: "-1.2345678912345E308D",
    STRING: "'<column missing from file>'",
    DATE: "DATE '9876-05-04'",
    TIMESTAMP: "TIMESTAMP '9876-05-04 03:02:01.012345Z'",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `folder`.

    On restart, Spark retries the unfinished micro-batch with the same batch ID. Each table tracks
    its last committed batch, so the retry completes without writing duplicates.
    """

    inputs: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def select(self, streams: Inputs) -> DataFrame:
        """Transform the input streams into the streaming DataFrame to merge."""

    @abstractmethod
    def merge(self, batch: DataFrame, step: Step) -> None:
        """Merge one micro-batch of the `select` output into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self, inbox: str, every: str | None = None, max_batch_bytes: int | None = None
    ) -> StreamingQuery:
        """Start a streaming query over the Parquet files under `<inbox>/<input name>`.

        `every` is the trigger interval, such as "5 minutes". If omitted, the query processes all
        available data and stops. `max_batch_bytes` applies per input and splits a backlog into
        several batches. If a file is missing a column that the job uses, the query fails with an
        error naming the file and column.
        """
        streams = {
            name: self._read_stream(inbox, name, max_batch_bytes)
            for name in self.inputs
        }
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.select(streams)
            .writeStream.foreachBatch(
                lambda batch, batch_id: self.merge(batch, Step("stream", batch_id))
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _read_stream(
        self, inbox: str, name: str, max_batch_bytes: int | None
    ) -> DataFrame:
        """Read an input as a stream, replacing NaN with null."""
        schema, columns = StructType(), []
        for field in INPUT_SCHEMAS[name]:
            sentinel = _MISSING_COLUMN_SENTINELS[field.dataType]
            error_expr = f"raise_error(concat(_metadata.file_path, ': column {field.name} is missing'))"
            schema.add(
                field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel}
            )
            columns.append(
                f"if({field.name} = {sentinel}, {error_expr}, {field.name}) AS {field.name}"
            )
        # By default, Spark ignores files more than a week older than the newest file.
        reader = self.spark.readStream.options(
            maxFileAge="36500d", recursiveFileLookup=True
        )
        if max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        df = reader.schema(schema).parquet(f"{inbox}/{name}")
        return nan_as_null(df.selectExpr(*columns))

    def _daily_table(self, name: str, time_col: str, /, **columns: DataType) -> Table:
        """Define a table with `series_id`, `time_col` and `columns`, partitioned by `utc_day`."""
        schema = struct(
            series_id=BIGINT, **{time_col: TIMESTAMP}, **columns, utc_day=DATE
        )
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            "utc_day",
            ["series_id", time_col],
        )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch within the context, so multiple writes do not repeat expensive parsing."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
