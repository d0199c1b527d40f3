"""Test input readers, weather JSON, CSV history and the landing zone. Malformed data is synthetic."""

import gzip
from datetime import date
from pathlib import Path

import pytest

from gridframe.schemas import HISTORY_VALUES, REAL_TIME, TRADING_HUB, SchemaError
from gridframe.sources import history_csv
from gridframe.sources.formats import create_writer
from gridframe.sources.inputs import read_input, read_raw
from gridframe.sources.landing import TEXT_FORMATS, LandingZone
from gridframe.sources.price_days import scan_price_days
from gridframe.sources.stored import clean_history
from gridframe.sources.table import Table
from gridframe.sources.weather import flatten_weather, parse_responses
from gridframe.sources.weather_files import read_response_files
from tests.rough_tables import EDGE_CASE_LOCATIONS
from tests.support import (
    create_df,
    hour,
    create_input_df,
    collect_sorted_rows,
    parse_utc,
    write_input_table,
)


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    df = create_df(spark, "series_id string, hub string", [])
    df.write.parquet(f"{tmp_path}/grid_series.parquet")
    with pytest.raises(
        SchemaError, match="series_id is string, not bigint; .* city is missing"
    ):
        read_input(spark, tmp_path, "grid_series")


def test_narrower_types_and_extra_columns_are_accepted(spark, tmp_path):
    df = create_df(
        spark, "extra int, city string, hub string, series_id int", [(0, "c", "h", 7)]
    )
    df.write.parquet(f"{tmp_path}/grid_series.parquet")
    assert collect_sorted_rows(read_input(spark, tmp_path, "grid_series")) == [
        (7, "h", "c")
    ]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_read_input_supports_text_formats(spark, small, tmp_path, file_format):
    create_writer(read_raw(spark, small, "hub_prices"), file_format).save(
        f"{tmp_path}/hub_prices.{file_format}"
    )
    actual_df, expected_df = (
        read_input(spark, input_dir, "hub_prices") for input_dir in (tmp_path, small)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_read_input_raises_on_missing_file_or_csv_header_mismatch(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="grid_series"):
        read_input(spark, tmp_path, "grid_series")
    (tmp_path / "grid_series.csv").write_text("series_id,city,hub\n1,c,h\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_input(spark, tmp_path, "grid_series").collect()


def test_csv_input_without_string_columns_is_splittable(
    spark, small, settings, tmp_path
):
    name = "load_forecasts"
    create_writer(read_raw(spark, small, name).coalesce(1), "csv").save(
        f"{tmp_path}/{name}.csv"
    )
    settings({"spark.sql.files.maxPartitionBytes": "20k"})
    actual_df = read_input(spark, tmp_path, name)
    assert actual_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        read_input(spark, small, name)
    )


def test_reads_one_weather_response_per_file(spark, tmp_path):
    path = tmp_path / "monday" / "4_2025-11-03T020000Z_1_yesterday.json"
    path.parent.mkdir(parents=True)
    path.write_text(make_single_day_json('\n{"datetime":"00:00:00",\n"temp":50}\n'))
    weather_df = flatten_weather(read_response_files(spark, tmp_path))
    actual = collect_sorted_rows(
        weather_df, "series_id", "request_kind", "fetched_at", "temp"
    )
    assert actual == [(4, "yesterday", hour(2), 50)]


def create_responses_df(spark, bodies):
    rows = [
        {"request_kind": "yesterday", "fetched_at": hour(0), "body": body}
        for body in bodies
    ]
    return create_input_df(spark, "weather_responses", rows)


def make_single_day_json(hours_json):
    return f'{{"days":[{{"datetime":"2025-03-09","hours":[{hours_json}]}}]}}'


def test_parse_responses_accepts_only_a_single_complete_json_object(spark):
    valid_json = make_single_day_json('{"datetime":"01:00:00"}')
    malformed = [None, "", "null", "5", "text", f"[{valid_json}]"]
    malformed += [
        valid_json[:-1],
        valid_json + "}",
        valid_json + valid_json,
        valid_json + ",",
    ]
    malformed += [
        valid_json + ',"stations":{}',
        valid_json + ',"address":"x"',
        valid_json + ',"closed":true} junk',
    ]
    malformed += [valid_json + "]", valid_json + "] junk"]
    malformed += [
        valid_json.replace('"', "'"),
        make_single_day_json('{"temp":NaN}'),
        make_single_day_json('{"temp":1..2}'),
    ]
    well_formed = [
        valid_json,
        f"\n {valid_json}\n",
        "{}",
        '{"days":5}',
        make_single_day_json("5"),
        make_single_day_json('{"temp":"x"}'),
    ]
    parsed_df = parse_responses(
        create_responses_df(spark, malformed + well_formed)
    ).filter("document IS NOT NULL")
    assert sorted(body for (body,) in collect_sorted_rows(parsed_df, "body")) == sorted(
        well_formed
    )


def test_type_mismatch_does_not_affect_sibling_values(spark):
    body = make_single_day_json(
        '7,{"datetime":"02:30:00","temp":"12.5","Dew":1,"snow":2},null,{"temp":3}'
    )
    weather_df = flatten_weather(create_responses_df(spark, [body]))
    assert collect_sorted_rows(
        weather_df, "hour_pos", "date", "temp", "dew", "snow"
    ) == [
        (0, None, None, None, None),
        (1, parse_utc("2025-03-09 08:00"), None, None, 2),
        (2, None, None, None, None),
        (3, None, 3, None, None),
    ]


def make_csv_line(
    coast="1", when="2025-03-09 05:30:00-05:00", location="HUB", n_fields=18
):
    return ",".join([coast, "2", when, "3", location, *["4"] * (n_fields - 5)])


def test_import_assigns_first_matching_status_to_each_line(spark, tmp_path):
    cases = {
        "  ": ("blank", None, None),
        "coast,anything": ("header", None, None),
        make_csv_line(n_fields=17): ("bad_fields", None, None),
        make_csv_line(n_fields=19, when="never"): ("bad_fields", None, None),
        make_csv_line(location='st"ray'): ("bad_fields", None, None),
        make_csv_line(location='"open'): ("bad_fields", None, None),
        make_csv_line(location='"closed" early'): ("bad_fields", None, None),
        make_csv_line(when="2025-02-30 00:00:00", coast="x"): ("bad_date", None, None),
        make_csv_line(coast="Infinity"): ("bad_number", None, None),
        make_csv_line(coast="1d"): ("bad_number", None, None),
        make_csv_line(coast=" -1.5e2 ", location='" a, ""b"""'): (
            "ok",
            -150,
            ' a, "b"',
        ),
        make_csv_line(coast='".5"', location='""""'): ("ok", 0.5, '"'),
        make_csv_line(coast="NaN", location='""'): ("ok", None, None),
        make_csv_line(coast="", location='"' + 'x""' * 50_000 + '"'): (
            "ok",
            None,
            'x"' * 50_000,
        ),
    }
    lines_df = create_input_df(
        spark, "history_csv_lines", [{"line_text": line} for line in cases]
    )
    parsed_df = history_csv.import_lines(lines_df, tmp_path / "good", tmp_path / "bad")
    actual = collect_sorted_rows(parsed_df, "line_id", "status", "coast", "location")
    assert [row[1:] for row in actual] == list(cases.values())

    valid_df, quarantined_df = (
        Table.open(spark, tmp_path / name).read() for name in ("good", "bad")
    )
    assert (
        collect_sorted_rows(valid_df, "date") == [(parse_utc("2025-03-09 10:00"),)] * 4
    )
    expected_reasons = {
        line: status for line, (status, *_) in cases.items() if status.startswith("bad")
    }
    assert (
        dict(collect_sorted_rows(quarantined_df, "line_text", "reason"))
        == expected_reasons
    )


def history(spark, rows):
    return clean_history(create_input_df(spark, "stored_history", rows))


def test_csv_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    history_csv.export_csv(history(spark, [{"date": hour(-5)}]), tmp_path)
    rows = [
        {"date": hour(n), "location": location, "coast": 0.1 + n * 1e-17, "lmp": 1e300}
        for n, location in enumerate([None, *filter(None, EDGE_CASE_LOCATIONS)])
    ]
    export = history_csv.export_csv(history(spark, rows), tmp_path)
    columns = ["series_id", "date", *HISTORY_VALUES]
    actual_df = history_csv.read_export(export)
    assert collect_sorted_rows(actual_df, *columns) == collect_sorted_rows(
        history(spark, rows), *columns
    )


def test_csv_export_has_header_and_is_sorted_by_time(spark, tmp_path):
    rows = [{"date": hour(n), "coast": 1.5} for n in (7, 5, 6)]
    (data_dir,) = history_csv.export_csv(history(spark, rows), tmp_path).data_folders()
    (file,) = Path(data_dir).glob("*.csv")
    header, *lines = file.read_text().splitlines()
    assert (
        header.startswith("series_id,coast,system_total,date,")
        and header.count(",") == 25
    )
    expected_prefixes = [f"1,1.5,,2025-11-03 0{n}:00:00-05:00,," for n in range(3)]
    assert [line[: len(expected_prefixes[0])] for line in lines] == expected_prefixes


def test_reads_single_series_file_as_stored_history(spark, tmp_path):
    assert history_csv.read_series_files(spark, tmp_path).isEmpty()
    path = tmp_path / "series_id=9" / "history.csv"
    path.parent.mkdir()
    calendar_columns = "year,month,day,dayofweek,hour,is_weekend,hour_sin"
    lines = [
        make_csv_line(coast="10"),
        make_csv_line(coast="11"),
        make_csv_line(when="soon"),
    ]
    header = f"{','.join(history_csv.csv_schema().names)},{calendar_columns}"
    path.write_text(
        "\r\n".join([header, *(f"{line},2025,3,9,6,5,1,0.96" for line in lines)])
    )
    history_df = clean_history(history_csv.read_series_files(spark, tmp_path))
    assert collect_sorted_rows(history_df, "series_id", "date", "coast") == [
        (9, parse_utc("2025-03-09 10:00"), 10)
    ]


def test_feeds_round_trip_through_landing_zone(spark, tmp_path):
    timestamp = parse_utc("2025-11-02 06:30:00.000001")
    prices = [
        {
            "price_time": timestamp,
            "location": location,
            "market_day": date(2025, 11, 2),
            "spp": -0.1,
        }
        for location in EDGE_CASE_LOCATIONS
    ]
    feeds = {
        "hub_prices": create_input_df(spark, "hub_prices", [*prices, {}]),
        "weather_responses": create_responses_df(
            spark, [None, "", '{\n "é": "\\""\r\n}']
        ),
    }
    landing = LandingZone(spark, tmp_path, TEXT_FORMATS)
    landing.land(feeds)
    for name, feed_df in feeds.items():
        assert collect_sorted_rows(
            landing.read(name).drop("utc_day")
        ) == collect_sorted_rows(feed_df)


def create_single_day_prices_df(spark, n_rows):
    price = {
        "price_time": hour(1),
        "location": "two\nlines",
        "market_day": date(2025, 11, 3),
    }
    single_row_df = create_input_df(spark, "hub_prices", [price]).drop("row_id")
    return spark.range(0, n_rows, 1, 1).toDF("row_id").crossJoin(single_row_df)


def test_large_daily_partition_is_read_by_multiple_tasks(spark, settings, tmp_path):
    landing = LandingZone(spark, tmp_path, TEXT_FORMATS)
    landing.land({"hub_prices": create_single_day_prices_df(spark, 250_000)})
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    partition_ids_df = landing.read("hub_prices").selectExpr(
        "spark_partition_id() AS task"
    )
    row_counts = [
        count
        for (count,) in collect_sorted_rows(
            partition_ids_df.groupBy("task").count(), "count"
        )
    ]
    assert sum(row_counts) == 250_000 and max(row_counts) <= 200_000


def test_landed_text_files_are_gzip_compressed(spark, tmp_path):
    feeds = {
        "hub_prices": create_single_day_prices_df(spark, 1000),
        "weather_responses": create_responses_df(spark, ['{"days": []}'] * 100),
    }
    LandingZone(spark, tmp_path, TEXT_FORMATS).land(feeds)
    for name, prefix in {
        "hub_prices": b"row_id,",
        "weather_responses": b'{"response_id"',
    }.items():
        (file,) = (tmp_path / name).rglob("part-*")
        decompressed = gzip.decompress(file.read_bytes())
        assert (
            decompressed.startswith(prefix)
            and file.stat().st_size < len(decompressed) / 4
        )


def test_reads_mixed_compressed_and_uncompressed_partitions(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, TEXT_FORMATS)
    prices_df = create_single_day_prices_df(spark, 2)
    previous_day_df = prices_df.selectExpr("*", "'2025-11-02' AS utc_day")
    uncompressed_table = Table.like(
        previous_day_df, tmp_path / "hub_prices", partition="utc_day", file_format="csv"
    )
    uncompressed_table.append(previous_day_df)
    landing.land({"hub_prices": prices_df})
    assert collect_sorted_rows(
        landing.read("hub_prices").drop("utc_day")
    ) == collect_sorted_rows(prices_df.union(prices_df))


def test_large_daily_partition_is_written_by_multiple_tasks(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("gridframe.sources.days.ROWS_PER_TASK", 1000)
    landing = LandingZone(spark, tmp_path)
    prices_df = create_single_day_prices_df(spark, 10_000)
    landing.land({"hub_prices": prices_df})
    landed_df = landing.read("hub_prices").drop("utc_day")
    rows_per_file_df = (
        landed_df.selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert max(collect_sorted_rows(rows_per_file_df, "count")) < (1500,)
    assert collect_sorted_rows(landed_df) == collect_sorted_rows(prices_df)


def test_landing_overwrites_matching_partitions_and_filters_reads_by_day(
    spark, tmp_path
):
    def land_forecasts(*rows):
        rows = [
            {"interval_start_utc": timestamp, "coast": coast}
            for timestamp, coast in rows
        ]
        landing.land({"load_forecasts": create_input_df(spark, "load_forecasts", rows)})

    landing = LandingZone(spark, tmp_path, TEXT_FORMATS)
    land_forecasts((hour(-1), 1), (hour(0), 2), (hour(24), 3), (None, 4))
    land_forecasts((hour(5), 5))
    assert collect_sorted_rows(landing.read("load_forecasts"), "coast") == [
        (1,),
        (3,),
        (4,),
        (5,),
    ]
    days = (date(2025, 11, 3), date(2025, 11, 4))
    assert collect_sorted_rows(landing.read("load_forecasts", days), "coast") == [
        (3,),
        (5,),
    ]


def test_daily_partition_with_corrupt_file_is_skipped_and_reported(spark, tmp_path):
    price = {"location": "HUB", "location_type": TRADING_HUB, "market": REAL_TIME}
    for day in (1, 2, 4):
        rows = [
            {**price, "price_time": hour(n / 4), "spp": day * 10 + n} for n in (0, 2)
        ]
        write_input_table(tmp_path / f"market_day=2025-11-0{day}", "hub_prices", rows)
    (tmp_path / "market_day=2025-11-02" / "second.parquet").write_text(
        "not really Parquet"
    )

    scan = scan_price_days(spark, tmp_path, date(2025, 11, 4), days_back=2)
    assert collect_sorted_rows(scan.hourly, "market_day", "lmp") == [
        (date(2025, 11, 4), 41)
    ]
    assert scan.skipped.keys() == {date(2025, 11, 2), date(2025, 11, 3)}
    assert "second.parquet" in scan.skipped[date(2025, 11, 2)]
    assert scan.skipped[date(2025, 11, 3)] == "absent"
    assert scan_price_days(spark, tmp_path, date(2020, 1, 1)).hourly.isEmpty()
