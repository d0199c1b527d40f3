"""The main refresh job: update the history and forecast tables from raw feeds and log the run."""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.calendar import CALENDAR_TYPES
from gridframe.operators.dedupe import union_with_label
from gridframe.plans.features import (
    BOTH_SIDES,
    FORECAST,
    PAST,
    RUN_INPUTS,
    SIDE_VALUES,
    LatestDays,
    find_latest_days_with_summary,
    build_run_batch,
)
from gridframe.plans.prices import get_real_time_days
from gridframe.plans.store import (
    BOOTSTRAP_INPUTS,
    Store,
    append_unseen,
    with_storage_columns,
    replace_from_start,
)
from gridframe.schemas import FORECAST_VALUES, HISTORY_VALUES, SERIES_HOUR_KEYS
from gridframe.session import run_concurrently, materialize
from gridframe.sources.days import with_utc_day
from gridframe.sources.inputs import Inputs

logger = logging.getLogger(__name__)

REFRESH_INPUTS = (*RUN_INPUTS, *BOOTSTRAP_INPUTS)

_MAX_PREPARED_RUNS = 4


@dataclass(frozen=True)
class Batch:
    """Rows to write to one table, unique per series and hour, and the day partitions they cover."""

    rows: DataFrame
    days: list[str]


def prepare_batches(
    inputs: Inputs,
    as_of: datetime,
    sides: Sequence[str] = BOTH_SIDES,
    latest: LatestDays | None = None,
) -> dict[str, Batch]:
    """Compute a run's batch for each side in a single pass over the feeds."""
    run_df = materialize(build_run_batch(inputs, as_of, sides, latest))
    side_days = with_utc_day(run_df).select("side", "utc_day").distinct().collect()

    def build_batch(side: str) -> Batch:
        df = run_df.filter(f"side = '{side}'").selectExpr(
            *SERIES_HOUR_KEYS, *SIDE_VALUES[side]
        )
        days = sorted(row.utc_day.isoformat() for row in side_days if row.side == side)
        return Batch(with_storage_columns(df, as_of), days)

    return {side: build_batch(side) for side in sides}


def refresh(inputs: Inputs, store: Store, as_of: datetime) -> bool:
    """Append new hours to history, overwrite the forecast from its new start, and log the run.

    Missing tables are created, and bootstrapped from `stored_history` or `stored_forecast` if
    present in `inputs`. Each write is atomic and idempotent, and the log is written last, so a run
    that fails at any point can be retried. A run at or before the last completed one is a no-op
    and returns `False`, since it would overwrite a newer forecast with stale data.
    """
    return bool(catch_up(inputs, store, [as_of]))


def catch_up(
    inputs: Inputs, store: Store, instants: Iterable[datetime]
) -> list[datetime]:
    """Execute the pending scheduled runs in chronological order and return their as-of times."""
    return list(execute_runs(inputs, store, instants))


def execute_runs(
    inputs: Inputs,
    store: Store,
    instants: Iterable[datetime],
    trigger: str | None = None,
    latest: Mapping[datetime, LatestDays] | None = None,
    skipped: Mapping[date, str] | None = None,
) -> Iterator[datetime]:
    """Execute the pending scheduled runs, yielding each as-of time when its run completes.

    Each run reads only data published by its as-of time. Batches do not depend on the store's
    state, so several runs are prepared concurrently before any of them writes.

    `trigger` identifies the data arrival that triggered the runs. A new trigger reruns the last
    as-of time even if it already completed; an already logged trigger is a no-op. `latest` supplies
    each run's precomputed latest days to avoid the lookup. `skipped` maps real-time price days
    missing from `inputs` to the reason, which is recorded by each run that needed that day.
    """
    pending = _get_pending_runs(store, sorted(set(instants)), trigger)
    if not pending:
        logger.info(
            "nothing to do: the store is current as of %s", store.log.last_run()
        )
        return
    latest = latest or find_latest_days_with_summary(inputs, pending)
    for offset in range(0, len(pending), _MAX_PREPARED_RUNS):
        runs = pending[offset : offset + _MAX_PREPARED_RUNS]
        tasks = [
            partial(prepare_batches, inputs, run, latest=latest[run]) for run in runs
        ]
        _, *run_batches = run_concurrently(
            store.history.spark, lambda: store.adopt(inputs), *tasks
        )
        for as_of, batches in zip(runs, run_batches):
            reasons = {
                day: skipped[day]
                for day in get_real_time_days(as_of)
                if day in (skipped or {})
            }
            store.log.record_skipped_days(as_of, reasons)
            _write_batches(
                store, batches, as_of, trigger if as_of == pending[-1] else None
            )
            yield as_of


def _get_pending_runs(
    store: Store, schedule: list[datetime], trigger: str | None
) -> list[datetime]:
    last_run = store.log.last_run()
    new_runs = [as_of for as_of in schedule if last_run is None or as_of > last_run]
    if trigger is None:
        return new_runs
    if trigger == store.log.last_trigger():
        return []
    return new_runs or [as_of for as_of in schedule if as_of == last_run]


def _write_batches(
    store: Store, batches: Mapping[str, Batch], as_of: datetime, trigger: str | None
) -> None:
    past, forecast = batches[PAST], batches[FORECAST]
    run_concurrently(
        store.history.spark,
        lambda: append_unseen(store.history, past.rows, past.days),
        lambda: replace_from_start(store.forecast, forecast.rows, forecast.days),
    )
    batch_df = union_with_label(
        {"history": past.rows, "forecast": forecast.rows}, "table_name"
    )
    tables = {"history": store.history, "forecast": store.forecast}
    store.log.record_refresh(as_of, batch_df, tables, trigger)
    logger.info(
        "refreshed as of %s: history %s, forecast %s", as_of, past.days, forecast.days
    )


def diff_history(history: DataFrame, batch: Batch) -> DataFrame:
    """Label each hour of `history` with an `action`, after `batch` has been appended.

    The action is `inserted` (added by the batch), `ignored` (in the batch but already stored) or
    `kept` (not in the batch).
    """
    batch_keys = batch.rows.selectExpr(*SERIES_HOUR_KEYS, "written_as_of AS _run")
    action_expr = """CASE WHEN _run IS NULL THEN 'kept'
        WHEN _run = written_as_of THEN 'inserted' ELSE 'ignored' END AS action"""
    on_batch_days = F.col("utc_day").cast("string").isin(batch.days)
    joined_df = history.filter(on_batch_days).join(
        batch_keys, list(SERIES_HOUR_KEYS), "left"
    )
    return joined_df.unionByName(
        history.filter(~on_batch_days), allowMissingColumns=True
    ).selectExpr(*SERIES_HOUR_KEYS, action_expr, *HISTORY_VALUES, *CALENDAR_TYPES)


def diff_forecast(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of the forecast and label each hour with an `action`.

    The action is `inserted`, `replaced`, `kept` or `deleted`. Deleted hours show their last values.
    """
    values = f"struct({', '.join([*FORECAST_VALUES, *CALENDAR_TYPES])})"
    old_df = before.selectExpr(
        *SERIES_HOUR_KEYS, f"{values} AS _old", "written_as_of AS _old_run"
    )
    new_df = after.selectExpr(
        *SERIES_HOUR_KEYS, f"{values} AS _new", "written_as_of AS _new_run"
    )
    action_expr = """CASE WHEN _old IS NULL THEN 'inserted' WHEN _new IS NULL THEN 'deleted'
        WHEN _old_run <=> _new_run THEN 'kept' ELSE 'replaced' END AS action"""
    return (
        old_df.join(new_df, list(SERIES_HOUR_KEYS), "full")
        .selectExpr(*SERIES_HOUR_KEYS, action_expr, "coalesce(_new, _old) AS _row")
        .select(*SERIES_HOUR_KEYS, "action", "_row.*")
    )
