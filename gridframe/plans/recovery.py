"""Failure recovery check: inject a failure between a run's writes, retry, and verify the store."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gridframe.plans.refresh import refresh
from gridframe.plans.store import Store
from gridframe.sources.inputs import Inputs
from gridframe.sources.table import Table, Version


class _SimulatedFailure(Exception):
    """Raised to abort a run during fault injection."""


class _FailingTable(Table):
    """A table whose writes fail after the data files are written but before they are committed."""

    def commit(self, version: Version) -> None:
        raise _SimulatedFailure


def simulate_forecast_write_failure(
    inputs: Inputs, store: Store, as_of: datetime
) -> None:
    """Run a refresh that fails with history written, forecast uncommitted and nothing logged."""
    store.adopt(inputs)
    table = store.forecast
    initial_fingerprint = _fingerprint(table)
    failing = _FailingTable(
        table.spark, table.path, table.schema, table.partition, table.order
    )
    try:
        refresh(inputs, replace(store, forecast=failing), as_of)
    except _SimulatedFailure:
        if _fingerprint(table) != initial_fingerprint or store.log.last_run() == as_of:
            raise RuntimeError("readers can see part of the stopped run") from None
    else:
        raise ValueError(
            f"there was no run to stop: the store is current as of {as_of}"
        )


def compute_store_checksums(store: Store, as_of: datetime) -> DataFrame:
    """Compute checksums per table and series to detect data loss and duplicate data or log rows."""
    keys = ["table_name", "series_id"]
    log_counts = store.log.read().filter(F.col("as_of") == as_of).groupBy(*keys).count()
    return (
        store.read()
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT date) AS n_hours"),
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
            F.expr("sum(coast) AS coast_sum"),
        )
        .join(log_counts, keys, "left")
        .withColumn("log_rows", F.coalesce("count", F.lit(0)))
        .drop("count")
    )


def _fingerprint(table: Table) -> Row:
    """Return the row count and content hash of the table's committed data."""
    return table.read().selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
