"""End-to-end CLI tests, from an empty store through to export."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridframe.catalog import QUERIES
from gridframe.cli import main
from gridframe.plans.store import Store
from gridframe.schemas import FORECAST_VALUES, RAW_FEEDS
from gridframe.session import new_scratch_path, get_shared_folder
from gridframe.sources.formats import create_writer
from gridframe.sources.history_csv import to_csv_records
from gridframe.sources.inputs import read_input
from gridframe.sources.stored import read_forecast, read_history
from gridframe.sources.weather_files import response_file_name
from tests.support import assert_tables_equal, hour, collect_sorted_rows


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("gridframe.cli.build_session", lambda: spark)


def test_refresh_predict_and_export(spark, small, tmp_path, capsys):
    path_args = ["--data", small, "--store", str(tmp_path)]
    with pytest.raises(SystemExit, match="not been refreshed"):
        main(["predict", *path_args])
    main(["refresh", *path_args, "--adopt", "--as-of", "2025-11-03T14:30-06:00"])
    main(["predict", *path_args])
    store = Store.at(spark, tmp_path)
    n_sequences = store.predictions.read().count()
    main(["train", "pooled", "--store", str(tmp_path)])
    main(["predict", "--model", "pooled", "--store", str(tmp_path)])
    assert 0 < n_sequences < store.predictions.read().count()

    main(["export", "forecast", "--store", str(tmp_path), "--to", f"{tmp_path}/csv"])
    files = Path(capsys.readouterr().out.strip()).glob("*.csv")
    assert (
        sum(len(pd.read_csv(file)) for file in files) == store.forecast.read().count()
    )


def test_refresh_from_landing_zone_matches_refresh_from_full_tables(
    spark, small, tmp_path
):
    refresh_args = ["refresh", "--data", small, "--as-of", "2025-11-03T05:30Z"]
    landing_args = [
        *refresh_args,
        "--store",
        f"{tmp_path}/a",
        "--landing",
        f"{tmp_path}/in",
    ]
    with pytest.raises(SystemExit, match="not landed"):
        main(landing_args)
    main(["land", "--data", small, "--to", f"{tmp_path}/in"])
    main(landing_args)
    main([*refresh_args, "--store", f"{tmp_path}/b"])
    actual, expected = (
        Store.at(spark, tmp_path / name).read().toArrow() for name in "ab"
    )
    assert expected.num_rows > 0
    assert_tables_equal(actual, expected)


def test_refresh_bootstraps_from_csv_tables_and_weather_files(spark, small, tmp_path):
    history_df = to_csv_records(read_history(spark, small))
    forecast_df = to_csv_records(read_forecast(spark, small), FORECAST_VALUES)
    for name, df in {"history": history_df, "forecast": forecast_df}.items():
        create_writer(df.coalesce(1), "csv").partitionBy("series_id").save(
            f"{tmp_path}/csv/{name}"
        )
    (weather_dir := tmp_path / "weather").mkdir()
    for *name_parts, body in collect_sorted_rows(
        read_input(spark, small, "weather_responses")
    ):
        (weather_dir / response_file_name(*name_parts)).write_text(body or "")

    store_args = ["--store", f"{tmp_path}/store"]
    landing_dir = f"{tmp_path}/in"
    main(["adopt", "--csv", f"{tmp_path}/csv", *store_args])
    main(
        [
            "land",
            "--data",
            small,
            "--weather-files",
            str(weather_dir),
            "--to",
            landing_dir,
        ]
    )
    main(
        [
            "refresh",
            "--data",
            small,
            "--landing",
            landing_dir,
            *store_args,
            "--as-of",
            "2025-11-03T20:30Z",
        ]
    )
    actual_df = Store.at(spark, store_args[1]).read().drop("written_as_of")
    assert_tables_equal(
        actual_df.toArrow(), QUERIES["refresh_tables"](spark, small).toArrow()
    )


def test_backfill_stream_and_consolidate_share_one_store(
    spark, small, tmp_path, capsys
):
    for feed in RAW_FEEDS:
        (tmp_path / "inbox" / feed).mkdir(parents=True)
        shutil.copy(f"{small}/{feed}.parquet", tmp_path / "inbox" / feed)
    store = Store.at(spark, tmp_path / "store")
    path_args = ["--data", small, "--store", store.folder]
    main(["backfill", *path_args])
    main(
        [
            "stream",
            *path_args,
            "--inbox",
            f"{tmp_path}/inbox",
            "--as-of",
            "2025-11-03T20:30Z",
        ]
    )
    assert store.log.last_run() == hour(20.5)

    store.history.append(
        store.history.read().withColumn("series_id", -F.col("series_id"))
    )
    keys_before = collect_sorted_rows(store.history.read(), "series_id", "date")
    paths_before = set(map(str, Path(store.history.path, "_data").iterdir()))
    main(["consolidate", "--table", store.history.path])
    main(["unused", "--table", store.history.path])
    assert set(capsys.readouterr().out.splitlines()) == paths_before
    assert (
        collect_sorted_rows(store.history.read(), "series_id", "date")
        == keys_before
        == sorted(set(keys_before))
    )


def test_query_writes_result_to_new_directory(spark, small, tmp_path):
    output_dir = f"{tmp_path}/result"
    main(
        [
            "query",
            "load_feed",
            "--data",
            small,
            "--as-of",
            "2025-11-03T20:30Z",
            "--to",
            output_dir,
        ]
    )
    assert (
        spark.read.parquet(output_dir).count()
        == QUERIES["load_feed"](spark, small).count()
    )


def test_rejects_as_of_without_time_zone(small, capsys):
    with pytest.raises(SystemExit):
        main(["query", "load_feed", "--data", small, "--as-of", "2025-11-03T20:30"])
    assert "invalid instant" in capsys.readouterr().err


def test_lists_all_queries(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_scratch_paths_are_unique_and_under_shared_directory(spark):
    paths = {new_scratch_path(spark, "test") for _ in range(2)}
    assert len(paths) == 2 and all(
        path.startswith(get_shared_folder(spark)) for path in paths
    )


def test_cluster_does_not_fall_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
