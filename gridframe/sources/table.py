"""Versioned tables with atomic updates.

Overwriting files in place loses data if a job fails midway, and is impossible while the job reads
those files. Instead, each update is written to a new folder and committed with a small version
file that lists the table's data folders:

    <table>/_data/write=<id>/utc_day=2025-11-03/part-*.parquet
    <table>/_versions/0000000007.json

Readers use the latest version file and never see uncommitted writes. Nothing is deleted;
`unused_folders` lists what a retention job can remove. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridframe.schemas import validate_schema
from gridframe.sources.files import Folder
from gridframe.sources.formats import create_reader, create_writer

# Up to this many partitions, skip the shuffle and let each task write its own file per partition.
_SMALL_PARTITION_COUNT = 8


class Step(NamedTuple):
    """Idempotency key for a job's update, such as a micro-batch. A table applies each step once."""

    job: str
    number: int


class Changes(NamedTuple):
    """The rows added since a given version, and the rows removed from it, if any."""

    added: DataFrame
    removed: DataFrame | None


@dataclass(frozen=True)
class Version:
    """Snapshot metadata for one commit. Version 0 represents a table that does not exist yet.

    `stamp` uniquely identifies the version, even if the table is dropped and recreated.
    """

    number: int = 0
    stamp: str = ""
    folders: list[str] = field(default_factory=list)
    steps: dict[str, int] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)
    layout: dict = field(default_factory=dict)


class Table:
    """A table at `path` with a declared schema, optionally partitioned by one column.

    Partition values are simple words or dates, passed as strings. Rows are sorted by `order`
    within each file. `file_options` are additional options for Spark's writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: str | None = None,
        order: Sequence[str] = (),
        file_format: str = "parquet",
        file_options: Mapping[str, str | int] | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.partition = partition
        self.order = list(order)
        self.file_format = file_format
        self.file_options = dict(file_options or {})
        self._folder = Folder(spark, path)
        self._last_number = 0
        self._last_scan: tuple[list[str], DataFrame] | None = None

    @classmethod
    def like(cls, df: DataFrame, path: str, **layout) -> "Table":
        """Return a table at `path` with the schema of `df`."""
        return cls(df.sparkSession, path, df.schema, **layout)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table using its stored schema and layout."""
        layout = dict(_read_version(Folder(spark, path)).layout)
        if not layout:
            raise FileNotFoundError(f"there is no table at {path}")
        return cls(spark, path, StructType.fromJson(layout.pop("schema")), **layout)

    @property
    def path(self) -> str:
        """The table's root path."""
        return self._folder.path

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, or the latest by default."""
        if number is None:
            number = self._last_number = _find_latest_version_number(
                self._folder, self._last_number
            )
        version = _read_version(self._folder, number)
        if version.layout:
            validate_schema(
                StructType.fromJson(version.layout["schema"]), self.schema, self.path
            )
        return version

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self.version().number > 0

    def partitions(self) -> list[str]:
        """List the partition values in sorted order."""
        return sorted(
            {_parse_partition_value(folder) for folder in self.version().folders}
        )

    def data_folders(self) -> list[str]:
        """List the current version's data folders, for readers outside Spark."""
        return self._paths(self.version().folders)

    def unused_folders(self) -> list[str]:
        """List folders from replaced or uncommitted writes. Call only when no writer is active."""
        active_folders = set(self.version().folders)
        active_writes = {folder.partition("/")[0] for folder in active_folders}
        replaced = {
            folder for write in active_writes for folder in self._folders_of(write)
        } - active_folders
        orphaned = set(self._folder.names("_data")) - active_writes
        return self._paths(sorted(replaced | orphaned))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later updates."""
        folders = self.version().folders
        if partitions is not None:
            requested = set(partitions)
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in requested
            ]
        return self._scan(folders)

    def changes_since(self, stamp: str | None) -> Changes | None:
        """Return the changes since version `stamp`, or `None` if they cannot be determined."""
        latest = self.version()
        number = int(stamp.partition("-")[0]) if stamp else 0
        base = self.version(min(number, latest.number))
        if base.stamp != stamp:
            return None
        base_folders = set(base.folders)
        latest_folders = set(latest.folders)
        removed = sorted(base_folders - latest_folders)
        if not all(self._folder.has(f"_data/{folder}") for folder in removed):
            return None
        return Changes(
            self._scan(sorted(latest_folders - base_folders)),
            self._scan(removed) if removed else None,
        )

    def append(self, df: DataFrame, step: Step | None = None, **notes: str) -> None:
        """Append rows, creating the table if needed. `notes` are stored as version metadata."""
        if base := self._base_for(step):
            self._publish(base, base.folders + self._write(df), step, notes)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] = (),
        step: Step | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the partitions present in `df`, and clear any others listed in `partitions`.

        If `gather` is false, rows are written without rebalancing.
        """
        if base := self._base_for(step):
            added = self._write(
                df, gather and not 0 < len(partitions) <= _SMALL_PARTITION_COUNT
            )
            replaced = {*partitions, *map(_parse_partition_value, added)}
            retained = [
                folder
                for folder in base.folders
                if _parse_partition_value(folder) not in replaced
            ]
            self._publish(base, retained + added, step, {})

    def overwrite(self, df: DataFrame, **notes: str) -> None:
        """Overwrite all rows. `notes` are stored as version metadata."""
        self._publish(self.version(), self._write(df), None, notes)

    def consolidate(
        self,
        max_folders: int = 1,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact each partition that spans more than `max_folders`, applying `transform`."""
        folder_counts = Counter(map(_parse_partition_value, self.version().folders))
        if self.partition is None:
            self.overwrite(transform(self.read()))
        elif partitions := [
            name for name, count in folder_counts.items() if count > max_folders
        ]:
            self.replace(transform(self.read(partitions)), partitions)

    def commit(self, version: Version) -> None:
        """Write the version file atomically, making the version visible to readers."""
        self._folder.publish_text(
            _version_file(version.number), json.dumps(asdict(version))
        )

    def _base_for(self, step: Step | None) -> Version | None:
        """Return the base version for an update, or `None` if `step` is already committed."""
        base = self.version()
        is_committed = (
            step and step.job in base.steps and base.steps[step.job] >= step.number
        )
        return None if is_committed else base

    def _write(self, df: DataFrame, gather: bool = True) -> list[str]:
        """Write rows to new folders, first rebalancing by the partition column if `gather`."""
        validate_schema(df.schema, self.schema, f"rows for {self.path}")
        write_folder = _new_write_folder()
        partition_cols = [self.partition] if self.partition else []
        output_df = df.selectExpr(*(f"`{name}`" for name in self.schema.names))
        if partition_cols and gather:
            # Unlike a repartition, a rebalance splits a large partition across several tasks.
            output_df = output_df.hint("rebalance", *partition_cols)
        if self.order:
            output_df = output_df.sortWithinPartitions(*partition_cols, *self.order)
        writer = create_writer(output_df, self.file_format).options(**self.file_options)
        writer.partitionBy(*partition_cols).save(f"{self.path}/_data/{write_folder}")
        return self._folders_of(write_folder)

    def _publish(
        self,
        base: Version,
        folders: list[str],
        step: Step | None,
        notes: dict[str, str],
    ) -> None:
        number = base.number + 1
        steps = base.steps | ({step.job: step.number} if step else {})
        layout = {
            "schema": self.schema.jsonValue(),
            "partition": self.partition,
            "order": self.order,
            "file_format": self.file_format,
            "file_options": self.file_options,
        }
        stamp = f"{number}-{uuid.uuid4().hex}"
        self.commit(Version(number, stamp, folders, steps, base.notes | notes, layout))

    def _folders_of(self, write_folder: str) -> list[str]:
        if self.partition is None:
            return [write_folder]
        names = self._folder.names(f"_data/{write_folder}")
        return [
            f"{write_folder}/{name}"
            for name in names
            if name.startswith(f"{self.partition}=")
        ]

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.path}/_data/{folder}" for folder in folders]

    def _scan(self, folders: list[str]) -> DataFrame:
        """Read `folders`. They are immutable, so the last scan is reused to avoid relisting files."""
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        scan = self._last_scan
        if scan is None or scan[0] != folders:
            reader = create_reader(self.spark, self.file_format, self.schema)
            df = reader.load(self._paths(folders), basePath=f"{self.path}/_data")
            scan = folders, df.selectExpr(*(f"`{name}`" for name in self.schema.names))
            self._last_scan = scan
        return scan[1]


def save(df: DataFrame, path: str, **layout) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = Table.like(df, path, **layout)
    table.overwrite(df)
    return table.read()


def append_by_label(
    tables: Mapping[str, Table], df: DataFrame, label_col: str, step: Step
) -> dict[str, DataFrame]:
    """Append each row to the table named in `label_col`, in one pass and without a shuffle.

    The tables must use Parquet and share a file system and partition column. The new files contain
    all columns of `df`, and each table reads only those in its schema. Returns the rows routed to
    each table, even if it has already committed `step` and leaves the new files unreferenced.
    """
    first_table = next(iter(tables.values()))
    staging_name = _new_write_folder()
    for table in tables.values():
        validate_schema(df.schema, table.schema, f"rows for {table.path}")
        if (table.file_format, table.partition) != ("parquet", first_table.partition):
            raise ValueError(
                f"{table.path} is not Parquet partitioned by {first_table.partition}"
            )
    staging_folder = Folder(
        first_table.spark, f"{first_table.path}/_data/{staging_name}"
    )
    create_writer(df, "parquet").partitionBy(label_col, first_table.partition).save(
        staging_folder.path
    )

    dfs_by_table = {}
    for name, table in tables.items():
        write_folder = _new_write_folder()
        if staging_folder.has(f"{label_col}={name}"):
            table._folder.make("_data")
            staging_folder.move(
                f"{label_col}={name}", f"_data/{write_folder}", into=table._folder
            )
        folders = table._folders_of(write_folder)
        if base := table._base_for(step):
            table._publish(base, base.folders + folders, step, {})
        dfs_by_table[name] = table._scan(folders)
    return dfs_by_table


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_exprs = (
        f"CAST(NULL AS {col.dataType.simpleString()}) AS `{col.name}`" for col in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _new_write_folder() -> str:
    return f"write=w{uuid.uuid4().hex}"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _version_file(number: int) -> str:
    return f"_versions/{number:010d}.json"


def _read_version(folder: Folder, number: int | None = None) -> Version:
    number = _find_latest_version_number(folder) if number is None else number
    return (
        Version(**json.loads(folder.read_text(_version_file(number))))
        if number
        else Version()
    )


def _find_latest_version_number(folder: Folder, last_seen: int = 0) -> int:
    """Find the latest version by exponential search, relying on contiguous version numbers."""
    lower_bound = last_seen if last_seen and folder.has(_version_file(last_seen)) else 0
    stride = 1
    while folder.has(_version_file(lower_bound + stride)):
        stride *= 2
    candidates = range(lower_bound + 1, lower_bound + stride)
    return lower_bound + bisect_left(
        candidates, True, key=lambda n: not folder.has(_version_file(n))
    )
