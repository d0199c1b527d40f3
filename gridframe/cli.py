"""The command line: scheduled jobs over a store, and any query by name."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from gridframe.catalog import QUERIES
from gridframe.functions.clock import require_instant
from gridframe.models.load_model import LoadModel
from gridframe.models.lstm import ModelError, read_lstm
from gridframe.models.scoring_run import TooFewRowsError, predict_run, predict_run_with
from gridframe.models.trainable import TRAINABLE
from gridframe.plans.adoption import bootstrap_store_from_csv, land_weather_files
from gridframe.plans.features import PAST_INPUTS, RUN_INPUTS
from gridframe.plans.history import backfill
from gridframe.plans.refresh import catch_up
from gridframe.plans.run_inputs import refresh_from_landing
from gridframe.plans.store import BOOTSTRAP_INPUTS, Store
from gridframe.schemas import (
    FLAT_FEEDS,
    FORECAST_VALUES,
    HISTORY_VALUES,
    RAW_FEEDS,
    SchemaError,
)
from gridframe.session import build_session
from gridframe.sources.history_csv import export_csv
from gridframe.sources.inputs import read_input, read_inputs
from gridframe.sources.landing import RunLanding
from gridframe.sources.table import Table
from gridframe.streaming.refresh import ContinuousRefresh

_EXPORTED_VALUES = {"history": HISTORY_VALUES, "forecast": FORECAST_VALUES}
_FOLDERS = {
    "data": "folder of input tables, each as <name>.parquet, .csv or .json",
    "store": "folder of the stored tables",
    "inbox": "folder in which each feed's Parquet files arrive, under the feed's name",
    "csv": "folder of 25-column files, as <history or forecast>/series_id=<id>/<any name>",
    "to": "folder to write to",
    "table": "folder of one stored table",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridframe").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (FileNotFoundError, ModelError, SchemaError, TooFewRowsError) as error:
        raise SystemExit(f"gridframe: {error}") from error


def instant(text: str) -> datetime:
    """An ISO 8601 time with a zone, such as `2025-11-03T20:30Z`."""
    return require_instant(datetime.fromisoformat(text))


def _land(arguments: argparse.Namespace) -> None:
    """Land the raw feeds as Parquet, in one folder per day; a day landed before is replaced."""
    spark = build_session()
    landing = RunLanding(spark, arguments.to)
    feeds = RAW_FEEDS
    if arguments.weather_files:
        land_weather_files(landing, arguments.weather_files)
        feeds = FLAT_FEEDS
    landing.land(read_inputs(spark, arguments.data, feeds))


def _adopt(arguments: argparse.Namespace) -> None:
    """Start a store from every series' history and forecast CSV files."""
    bootstrap_store_from_csv(Store.at(build_session(), arguments.store), arguments.csv)


def _refresh(arguments: argparse.Namespace) -> None:
    """Update history, forecast and run log from the feeds."""
    spark = build_session()
    store = Store.at(spark, arguments.store)
    starting = BOOTSTRAP_INPUTS if arguments.adopt else ()
    if arguments.landing:
        landing = RunLanding(spark, arguments.landing)
        if missing := [feed for feed in RAW_FEEDS if not landing.table(feed).exists()]:
            raise SystemExit(f"not landed in {arguments.landing}: {', '.join(missing)}")
        others = read_inputs(spark, arguments.data, ["grid_series", *starting])
        refresh_from_landing(landing, others, store, arguments.as_of)
    else:
        inputs = read_inputs(spark, arguments.data, [*RUN_INPUTS, *starting])
        catch_up(inputs, store, arguments.as_of)


def _predict(arguments: argparse.Namespace) -> None:
    """Predict load for the forecast of the last refresh."""
    spark = build_session()
    store = Store.at(spark, arguments.store)
    as_of = store.log.last_run()
    if as_of is None:
        raise SystemExit(f"{arguments.store} has not been refreshed yet")
    if arguments.model:
        predict_run_with(store, as_of, _get_store_model(store, arguments.model))
    else:
        predict_run(store, as_of, read_lstm(spark, arguments.data))


def _train(arguments: argparse.Namespace) -> None:
    """Train a load model on the store's history, and keep it in the store."""
    store = Store.at(build_session(), arguments.store)
    if not store.history.exists():
        raise SystemExit(f"{arguments.store} has no history to learn from")
    _get_store_model(store, arguments.model).fit(store.history.read())


def _get_store_model(store: Store, name: str) -> LoadModel:
    return TRAINABLE[name](store.history.spark, f"{store.folder}/models/{name}")


def _backfill(arguments: argparse.Namespace) -> None:
    """Replace the days of history that the archived feeds cover."""
    spark = build_session()
    store = Store.at(spark, arguments.store)
    backfill(read_inputs(spark, arguments.data, PAST_INPUTS), store.history)


def _stream(arguments: argparse.Namespace) -> None:
    """Refresh the store whenever feed files arrive."""
    spark = build_session()
    grid_series = read_input(spark, arguments.data, "grid_series")
    job = ContinuousRefresh(
        spark,
        arguments.store,
        grid_series,
        lambda: arguments.as_of or datetime.now(timezone.utc),
    )
    job.start(
        arguments.inbox, arguments.every, arguments.max_batch_bytes
    ).awaitTermination()


def _export(arguments: argparse.Namespace) -> None:
    """Write history or forecast as CSV, and print the folder that holds the files."""
    table = getattr(Store.at(build_session(), arguments.store), arguments.which)
    export = export_csv(table.read(), arguments.to, _EXPORTED_VALUES[arguments.which])
    print(*export.data_folders(), sep="\n")


def _consolidate(arguments: argparse.Namespace) -> None:
    """Merge the many small appends to a table's days."""
    Table.open(build_session(), arguments.table).consolidate()


def _unused(arguments: argparse.Namespace) -> None:
    """Print the folders that a table no longer uses."""
    for folder in Table.open(build_session(), arguments.table).unused_folders():
        print(folder)


def _list(arguments: argparse.Namespace) -> None:
    """Print every query with its purpose."""
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {inspect.getdoc(query).splitlines()[0]}")


def _query(arguments: argparse.Namespace) -> None:
    """Run a query, and show its first rows or write them all as Parquet."""
    query = QUERIES[arguments.name]
    options = {} if arguments.as_of is None else {"as_of": arguments.as_of}
    if options and "as_of" not in inspect.signature(query).parameters:
        raise SystemExit(f"{arguments.name} takes no --as-of")
    result = query(build_session(), arguments.data, **options)
    if arguments.to:
        result.write.parquet(arguments.to)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridframe", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(run: Callable, *folders: str) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for folder in folders:
            subparser.add_argument(f"--{folder}", required=True, help=_FOLDERS[folder])
        return subparser

    land = command(_land, "data", "to")
    land.add_argument(
        "--weather-files", help="take weather from this folder, one response a file"
    )
    command(_adopt, "csv", "store")
    refresh = command(_refresh, "data", "store")
    refresh.add_argument(
        "--as-of", type=instant, nargs="+", required=True, help="run instants"
    )
    refresh.add_argument(
        "--adopt",
        action="store_true",
        help="start from stored_history and stored_forecast",
    )
    refresh.add_argument(
        "--landing", help="read the raw feeds from this folder, made by `land`"
    )
    model = command(_predict, "store").add_mutually_exclusive_group(required=True)
    model.add_argument(
        "--data", help="use the supplied model in this folder of input tables"
    )
    model.add_argument("--model", choices=TRAINABLE, help="use a model made by `train`")
    command(_train, "store").add_argument("model", choices=TRAINABLE)
    command(_backfill, "data", "store")
    stream = command(_stream, "data", "store", "inbox")
    stream.add_argument(
        "--every", help='such as "15 minutes"; without it, stop when caught up'
    )
    stream.add_argument(
        "--as-of", type=instant, help="run as of this instant instead of now"
    )
    stream.add_argument(
        "--max-batch-bytes", type=int, help="take a backlog in parts of this size"
    )
    command(_export, "store", "to").add_argument("which", choices=_EXPORTED_VALUES)
    command(_consolidate, "table")
    command(_unused, "table")
    command(_list)
    query = command(_query, "data")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--as-of", type=instant, help="the run's instant, if the query has one"
    )
    query.add_argument("--to", help="a new folder to write to")
    return parser
