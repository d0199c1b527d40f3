"""Merge-on-read tables that limit write amplification by appending only each batch's changes."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from gridframe.operators.dedupe import keep_last
from gridframe.operators.joins import join_lookup
from gridframe.schemas import BIGINT
from gridframe.sources.days import with_utc_day
from gridframe.sources.table import Step, Table

# Metadata columns that an `UpsertTable` stores alongside the data columns.
UPSERT_TYPES = {"batch": BIGINT, "is_deleted": BooleanType()}

# A day partition is compacted once more than this many batches have appended to it.
MAX_APPENDS = 32


class MergeOnReadTable:
    """A table partitioned by the UTC day of `time_col` and merged on read using `combine`.

    `combine` must give the same result whether or not subsets of the rows were already combined.
    """

    def __init__(
        self,
        table: Table,
        combine: Callable[[DataFrame], DataFrame],
        time_col: str = "date",
    ):
        self.table = table
        self.combine = combine
        self.time = time_col

    def add(self, df: DataFrame, step: Step) -> None:
        """Combine and append a batch's rows. Idempotent per step."""
        self._append(self.combine(df), step)

    def read(
        self, days: Collection[str] | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally pruned to `days` and semi-joined with `only`."""
        df = self.table.read(days)
        if only is not None:
            df = join_lookup(df, only.distinct(), only.columns, "left_semi")
        return self._current(df)

    def compact(self, max_appends: int = 1) -> None:
        """Rewrite partitions with more than `max_appends` appends, keeping only current rows."""
        self.table.consolidate(max_appends, self._current)

    def _append(self, df: DataFrame, step: Step) -> None:
        self.table.append(with_utc_day(df, self.time), step)
        self.compact(MAX_APPENDS)

    def _current(self, df: DataFrame) -> DataFrame:
        return with_utc_day(self.combine(df), self.time)


class UpsertTable(MergeOnReadTable):
    """A `MergeOnReadTable` keeping each key's last written row. `keys` must include `time_col`."""

    def __init__(self, table: Table, keys: Sequence[str], time_col: str = "date"):
        def get_current_rows(df: DataFrame) -> DataFrame:
            return keep_last(df, keys, ["batch"]).filter("NOT is_deleted")

        super().__init__(table, get_current_rows, time_col)

    def add(self, df: DataFrame, step: Step) -> None:
        """Upsert rows, which must be unique by key. A row with `is_deleted` set deletes its key."""
        default_cols = (
            {} if "is_deleted" in df.columns else {"is_deleted": F.lit(False)}
        )
        self._append(
            df.withColumns({"batch": F.lit(step.number).cast(BIGINT), **default_cols}),
            step,
        )

    def read(
        self, days: Collection[str] | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        return super().read(days, only).drop(*UPSERT_TYPES)
